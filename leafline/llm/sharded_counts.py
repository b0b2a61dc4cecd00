"""Sharded counts for any number of hashed keys, for tasks that need to look up every key in their own rows.

Keys are range-partitioned into shards by hash, and the number of shards grows with the corpus. The shard
heads (see ``count_codes``) are broadcast, and their combined size never exceeds a given limit. If all counts fit,
the heads serve every lookup. Otherwise they hold the frequent keys, and lookups for rare keys are shuffled to the
tasks that read the tails. No count is ever dropped, and a hot key never reaches a tail.

Input rows are *key batches*: each row represents many keys and is identified in lookups by its ``lot`` column.
A key batch shuffles each of its distinct keys once, packed into one row per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from leafline.llm.batches import to_binary_array, bytes_of, find_runs
from leafline.llm.count_codes import CountCodec
from leafline.llm.frames import stored

# Extracts the uint64 keys from a key batch, which is passed as a single-row RecordBatch.
KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]

LOOKUP_RESULT_SCHEMA = "lot long, shard int, codes binary"

_MIN_SHARDS = 16
# Shard sizes vary slightly, so allocate extra head capacity for a small corpus.
_SPARE_SHARE, _SPARE_KEYS = 1.05, 256


@dataclass(frozen=True)
class ShardHeads:
    """Broadcast payload: the concatenated heads of all shards, and their cutoffs."""

    code: CountCodec
    words: np.ndarray
    cutoffs: np.ndarray

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's count code from the heads, and a mask of the keys that need a tail lookup."""
        shard_ids = _assign_shards(keys, len(self.cutoffs))
        codes = self.code.in_heads(
            self.words, self.cutoffs, shard_ids, keys.astype(self.code.key_type)
        )
        return codes, (codes == 0) & (self.cutoffs[shard_ids] > 1)

    def counts(self, keys: np.ndarray, tail_results: pa.Table) -> np.ndarray:
        """Return the count of each key in a key batch, given that batch's rows from ``ShardedCounts.answers``."""
        unique_keys, inverse = _unique_with_inverse(keys)
        codes, needs_tail_lookup = self.search(unique_keys)
        codes[needs_tail_lookup] = _unpacked(
            tail_results.sort_by("shard")["codes"], self.code.code_type
        )
        return self.code.counts_of(codes)[inverse]


@dataclass(frozen=True)
class ShardedCounts:
    """Counts over ``total`` keys, of which ``distinct`` are unique. ``tails`` is materialized in shared storage."""

    heads: Broadcast[ShardHeads]
    tails: DataFrame
    total: int
    distinct: int
    is_all_broadcast: bool

    def answers(
        self, key_batches: DataFrame, extract_keys: KeyExtractor, total_keys: int
    ) -> DataFrame:
        """Look up count codes in the tails for the keys that the heads cannot resolve.

        ``total_keys`` is the number of keys in ``key_batches``. If more keys are looked up than were counted,
        each tail is replicated across proportionally more tasks.
        """
        heads = self.heads
        num_replicas = max(math.ceil(total_keys / max(self.total, 1)) - 1, 1)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key_batch in _iter_single_row_batches(batches):
                keys = _unique_with_counts(extract_keys(key_batch))[0]
                requests = _partition_by_shard(
                    keys[heads.value.search(keys)[1]],
                    len(heads.value.cutoffs),
                    heads.value.code,
                )
                yield requests.append_column(
                    "lot", pa.repeat(key_batch["lot"][0], len(requests))
                )

        def lookup_in_tail(requests: pa.Table, shard: pa.Table) -> pa.Table:
            codec, (keys, offsets) = heads.value.code, bytes_of(
                requests["keys"].combine_chunks()
            )
            codes = codec.in_tail(
                _unpacked(shard["tail"], np.uint64), keys.view(codec.key_type)
            )
            packed = _pack_binary(codes, offsets // np.dtype(codec.key_type).itemsize)
            return requests.select(["lot", "shard"]).append_column("codes", packed)

        requests = key_batches.mapInArrow(
            build_requests, "shard int, keys binary, lot long"
        )
        requests = requests.withColumn("copy", pmod(F.hash("lot"), lit(num_replicas)))
        replicated_tails = self.tails.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        cogrouped = requests.groupBy("shard", "copy").cogroup(
            replicated_tails.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(lookup_in_tail, LOOKUP_RESULT_SCHEMA)


def count_keys(
    key_batches: DataFrame,
    extract_keys: KeyExtractor,
    total_keys: int,
    codec: CountCodec,
    keys_per_shard: int,
    broadcast_bytes: int,
) -> ShardedCounts:
    """Count the keys in all key batches. The result depends only on the keys, not on the input partitioning."""
    num_shards = max(_MIN_SHARDS, math.ceil(total_keys / keys_per_shard))
    head_bytes = int(
        min(
            broadcast_bytes / num_shards,
            (_SPARE_SHARE * total_keys / num_shards + _SPARE_KEYS)
            * codec.bytes_per_key,
        )
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_batch in _iter_single_row_batches(batches):
            keys, counts = _unique_with_counts(extract_keys(key_batch))
            yield _partition_by_shard(
                keys, num_shards, codec, counts=counts.astype(np.uint32)
            )

    def build_shard(group: pa.Table) -> pa.Table:
        keys, counts = _sum_by_key(
            _unpacked(group["keys"], codec.key_type),
            _unpacked(group["counts"], np.uint32),
        )
        head, cutoff, tail = codec.split(keys, counts, head_bytes)
        columns = {
            "n_keys": [len(keys)],
            "cutoff": [cutoff],
            "head": [head],
            "tail": [tail],
        }
        return pa.table({"shard": group["shard"][:1]} | columns)

    partial_counts = key_batches.mapInArrow(
        emit_partial_counts, "shard int, keys binary, counts binary"
    ).groupBy("shard")
    shards = stored(
        partial_counts.applyInArrow(
            build_shard, "shard int, n_keys long, cutoff long, head binary, tail binary"
        )
    )

    empty_head, _, _ = codec.split(
        np.zeros(0, codec.key_type), np.zeros(0, np.int64), head_bytes
    )
    heads = [empty_head] * num_shards
    cutoffs = np.ones(num_shards, int)
    num_distinct = 0
    for shard_id, n_keys, cutoff, head in shards.drop("tail").collect():
        heads[shard_id], cutoffs[shard_id], num_distinct = (
            head,
            cutoff,
            num_distinct + n_keys,
        )
    broadcast_heads = key_batches.sparkSession.sparkContext.broadcast(
        ShardHeads(codec, np.frombuffer(b"".join(heads), np.uint64), cutoffs)
    )
    tails = shards.filter("cutoff > 1").select("shard", "tail")
    return ShardedCounts(
        broadcast_heads,
        tails,
        total_keys,
        num_distinct,
        is_all_broadcast=bool(cutoffs.max() == 1),
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unique_with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    starts, counts = find_runs(keys)
    return keys[starts], counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. A 32-bit key and its count are sorted as one uint64."""
    if keys.dtype == np.uint32:
        pairs = np.stack([counts, keys], axis=1, dtype="<u4")
        pairs.view("<u8").ravel().sort()
        counts, keys = pairs.T
    else:
        order = keys.argsort()
        counts, keys = counts[order], keys[order]
    is_last = np.append(keys[1:] != keys[:-1], True)
    return keys[is_last], np.diff(counts.cumsum(dtype=np.int64)[is_last], prepend=0)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index among them.

    A direct sort is much faster than an argsort. Sorting the keys with their indices packed into the low bits
    leaves them nearly sorted, so the final stable argsort is very cheap.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    nearly_sorted = keys[order]
    final_order = nearly_sorted.argsort(kind="stable")
    (starts, counts), inverse = find_runs(nearly_sorted[final_order]), np.empty(
        len(keys), np.int32
    )
    inverse[order[final_order]] = np.arange(len(starts), dtype=np.int32).repeat(counts)
    return nearly_sorted[final_order[starts]], inverse


def _assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign shards by each key's upper 32 bits, so the lower 32 bits still distinguish keys within a shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _partition_by_shard(
    keys: np.ndarray, num_shards: int, codec: CountCodec, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the keys into one row per non-empty shard. ``keys`` must be sorted in ascending order."""
    shard_ids = _assign_shards(keys, num_shards)
    starts = find_runs(shard_ids)[0]
    columns = {"keys": keys.astype(codec.key_type)} | extra_columns
    offsets = np.append(starts, len(keys))
    packed = {name: _pack_binary(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"shard": shard_ids[starts].astype(np.int32)} | packed)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values, offsets * values.itemsize).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return bytes_of(column.combine_chunks())[0].view(dtype)
