"""Find the fingerprints that occur in more than one document of a large corpus.

A corpus has hundreds of fingerprints per document and most are unique, so they are shuffled as
arrays (one per map task and bucket) rather than as rows. A fingerprint that is frequent within one
task is known to be shared; its postings are salted across all buckets to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafline.llm.batches import HASH_INCREMENT, to_list_array, mix64, find_runs
from leafline.llm.frames import choose_num_partitions

# Equal-length arrays of 64-bit integers. ``key`` is a fingerprint, ``owner`` the document containing it,
# and ``tag`` a caller-defined payload returned with it.
Postings = dict[str, np.ndarray]

# Sentinel ``holders`` value for a fingerprint too frequent to count in a single task.
COMMON_KEY_MARKER = 2**62

_SHUFFLE_BATCH_SIZE = 1 << 20
_PER_BUCKET = 1 << 20
_COMMON_IN_SENDER = 16
_COMMON_IN_BUCKET = 4096


def find_shared_fingerprints(
    source: DataFrame,
    extract_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]],
    expected: float,
    fields: Sequence[str],
    describe: Callable[[Postings], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Find the postings whose key has multiple owners and return the columns ``describe`` builds from them.

    Rows of ``source`` with the same ``owner`` are duplicates. ``extract_postings`` yields about ``expected``
    postings in total. Each call to ``describe`` receives all shared postings for a subset of owners, sorted
    by ``owner`` and ``tag``. In addition to those two, ``fields`` can request ``key``, ``holders`` (the key's
    posting count), and ``first_owner`` and ``first_tag`` (its smallest posting, or the key and 0 for a common
    key; see ``COMMON_KEY_MARKER``). These fields are the same for all postings of a key.

    There are no false negatives, but a few false positives are possible: a key's lowest bit is ignored,
    and a key repeated often by a single owner is treated as common.
    """
    buckets = choose_num_partitions(source.sparkSession, expected, _PER_BUCKET)

    def partition_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _batch_postings(
            extract_postings(_deduplicate_by_owner(batches)), _SHUFFLE_BATCH_SIZE
        ):
            postings["key"] &= ~1
            salt_mask = _flag_common_keys(postings["key"], _COMMON_IN_SENDER)
            yield _partition_postings(
                postings,
                postings["key"] >> 1 ^ np.where(salt_mask, postings["owner"], 0),
                buckets,
            )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _flush_common_postings(map(_flatten_postings, batches)):
            shared = _find_shared_postings(postings)
            yield _partition_postings(
                {name: shared[name] for name in output_fields}, shared["owner"], buckets
            )

    def build_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _batch_postings(map(_flatten_postings, batches), np.inf):
            yield pa.record_batch(
                describe(
                    _select_postings(
                        postings, np.lexsort((postings["tag"], postings["owner"]))
                    )
                )
            )

    def bucketed_schema(array_cols: Iterable[str]) -> str:
        return ", ".join(
            ["bucket int", *(f"{name} array<long>" for name in array_cols)]
        )

    output_fields = ["owner", "tag", *fields]
    return (
        # Sort so that a retried task sees the same batches and flags the same keys as common.
        source.sortWithinPartitions("owner")
        .mapInArrow(partition_by_key, bucketed_schema(["key", "owner", "tag"]))
        .repartitionById(buckets, "bucket")
        .mapInArrow(filter_shared, bucketed_schema(output_fields))
        .repartitionById(buckets, "bucket")
        .mapInArrow(build_output, schema)
    )


def _deduplicate_by_owner(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep one row per owner from sorted input, so heavily duplicated documents emit postings once per task."""
    previous_owner = None
    for batch in batches:
        owners = batch["owner"].to_numpy()
        starts, _ = find_runs(owners)
        if len(starts := starts[owners[starts] != previous_owner]):
            previous_owner = owners[-1]
            yield batch if len(starts) == len(batch) else batch.take(starts)


def _select_postings(postings: Postings, indexer: np.ndarray) -> Postings:
    return {name: values[indexer] for name, values in postings.items()}


def _concat_postings(parts: list[Postings]) -> Postings:
    """Concatenate postings, emptying ``parts`` in place to avoid holding two copies in memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in sorted(parts[0])
    }


def _batch_postings(parts: Iterable[Postings], size: float) -> Iterator[Postings]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part["owner"])
        if count >= size:
            yield _concat_postings(buffer)
            buffer, count = [], 0
    if count:
        yield _concat_postings(buffer)


def _flatten_postings(batch: pa.RecordBatch) -> Postings:
    return {
        name: batch[name].flatten().to_numpy()
        for name in batch.schema.names
        if name != "bucket"
    }


def _partition_postings(
    postings: Postings, by: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = mix64(by.view(np.uint64)) % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    list_arrays = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in postings.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **list_arrays}
    )


def _flag_common_keys(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Set the lowest bit, in place, on keys that occur at least ``min_count`` times.

    Returns a mask of all but one posting per flagged key. The remaining one propagates the flag to the
    key's other postings.
    """
    # Counting by hash bin rules out nearly all keys and is much cheaper than sorting them.
    bins = (keys.view(np.uint64) >> 1) * HASH_INCREMENT >> (64 - len(keys).bit_length())
    order = (np.bincount(bins.view(np.int64)) >= min_count)[bins].nonzero()[0]
    order = order[np.argsort(keys[order])]
    starts, counts = find_runs(keys[order] >> 1)
    is_common = (counts >= min_count).repeat(counts)
    keys[order[is_common]] |= 1
    is_common[starts] = False
    repeat_mask = np.zeros(len(keys), bool)
    repeat_mask[order[is_common]] = True
    return repeat_mask


def _flush_common_postings(parts: Iterable[Postings]) -> Iterator[Postings]:
    """Yield a bucket's postings, flushing those of common keys early and buffering the rest until the end."""
    buffer: list[Postings] = []
    for batch in _batch_postings(parts, 2 * _PER_BUCKET):
        postings = _concat_postings([*buffer, batch])
        flush_mask = _flag_common_keys(postings["key"], _COMMON_IN_BUCKET)
        if flush_mask.any():
            yield _select_postings(postings, flush_mask)
            postings = _select_postings(postings, ~flush_mask)
        buffer = [postings]
    yield from buffer


def _find_shared_postings(postings: Postings) -> Postings:
    """Return the distinct postings of keys that are flagged or have multiple owners, with per-key aggregates."""
    order = np.argsort(postings["key"])
    keys = postings["key"][order]
    owners = postings["owner"][order]
    starts, counts = find_runs(keys >> 1)
    is_common = keys[starts + counts - 1] & 1 == 1
    is_shared = is_common | (
        np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
    )

    shared = _select_postings(postings, order[is_shared.repeat(counts)])
    shared["key"] &= ~1
    shared = _select_postings(
        shared, np.lexsort((shared["tag"], shared["owner"], shared["key"]))
    )
    shared = _select_postings(shared, find_runs(*shared.values())[0])
    (starts, counts), is_common = find_runs(shared["key"]), is_common[is_shared]
    return shared | {
        "holders": np.where(is_common, COMMON_KEY_MARKER, counts).repeat(counts),
        "first_owner": np.where(
            is_common, shared["key"][starts], shared["owner"][starts]
        ).repeat(counts),
        "first_tag": np.where(is_common, 0, shared["tag"][starts]).repeat(counts),
    }
