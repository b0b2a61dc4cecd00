"""Exact substring deduplication with suffix arrays: remove long byte strings found in an earlier document.

A single suffix array over the whole corpus would not fit in memory, so the corpus is first sharded such
that identical windows of ``min_bytes`` are always compared:

1. A window's fingerprint is its minimizer, the smallest hash among the shorter substrings it contains.
   Identical windows have the same fingerprint, and adjacent windows usually do too.
2. A window whose fingerprint appears in no other document cannot be a duplicate. The rest are sharded by
   the fingerprint's first posting, so a copied passage is shuffled as one segment to the same shard as
   its original.
3. A suffix array is built per shard. Identical windows are adjacent in it and are compared byte by byte.
4. An oversized shard is split into parts. The first occurrences within each part are then compared
   across parts by aggregating on the window's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nvl2,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from leafline.llm.batches import (
    HASH_INCREMENT,
    to_binary_array,
    bytes_of,
    mix64,
    ranges,
    find_runs,
    slice_batches,
    slice_batches_by_group,
)
from leafline.llm.documents import DOC_KEY_COLUMNS, DocumentTable, join_doc_metadata
from leafline.llm.fingerprints import Postings, find_shared_fingerprints
from leafline.llm.frames import map_span_gaps, let, merged, stored, work_tables
from leafline.llm.suffix_array import build_suffix_arrays
from leafline.sources.shared import Materializer

_HASH_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 21
# A long document's windows map to one shard per 2**11 bytes, in segments split at every 2**13 bytes.
_SHARD_SPAN_BITS, _PIECE_SPAN_BITS = 11, 13


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Substrings are matched on the UTF-8 bytes of the input and never span documents. Duplicates within one
    document, or between rows with the same id, are kept. ``shard_bytes`` limits the size of each suffix
    array and does not affect the result.

    Returns every row, with ``n_bytes``, ``removed_spans`` (the maximal removed ranges as half-open byte
    offsets) and ``kept_bytes``. The text is replaced by those bytes, with U+FFFD for any split character.
    Null text is treated as empty and stays null; see ``documents`` for null ids and duplicate rows. Empty
    input returns no rows. A very long text is split across many shards, but its removed spans are
    collected into a single row.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise ValueError("min_bytes and shard_bytes must be positive")
    corpus = DocumentTable(docs, id_col, text_col)
    with work_tables(corpus.spark) as keep:
        segments = _assign_shards(
            keep(_find_candidate_segments(corpus, min_bytes)), shard_bytes, keep
        )
        classified_windows = keep(
            _extract_segments(corpus, segments)
            .repartition("shard")
            # Shards of similar size need a similar number of suffix sorting steps, so batch them together.
            .sortWithinPartitions("shard_size", "shard")
            .mapInArrow(
                partial(_find_duplicate_windows, width=min_bytes),
                "doc_order long, doc_key long, start int, stop int, undecided binary",
            )
        )
        cross_part_duplicates = _find_cross_part_duplicates(
            classified_windows.filter(isnotnull("undecided")), keep
        )
        duplicate_spans = classified_windows.filter(isnull("undecided")).unionByName(
            cross_part_duplicates
        )
        spans_by_doc = stored(
            duplicate_spans.groupBy(*DOC_KEY_COLUMNS).agg(
                merged(collect_set(struct("start", "stop"))).alias("cuts")
            )
        )

    def remove_spans(content: Column) -> Column:
        kept_parts = map_span_gaps(
            col("cuts"),
            F.length(content),
            lambda pos, length: substring(content, pos, length).cast("string"),
        )
        return array_join(kept_parts, "").cast("binary")

    text_bytes = coalesce("text", lit("")).cast("binary")
    result = (
        join_doc_metadata(corpus.rows, spans_by_doc, "left")
        .withColumns(
            {
                "n_bytes": F.length(text_bytes),
                "removed_spans": coalesce("cuts", array()),
            }
        )
        .withColumn(
            "kept_bytes", nvl2("cuts", let(text_bytes, remove_spans), text_bytes)
        )
        .withColumn(
            "text",
            nvl2("cuts", make_valid_utf8(col("kept_bytes").cast("string")), "text"),
        )
    )
    return corpus.restore(result, "n_bytes", "removed_spans", "kept_bytes")


def _find_candidate_segments(corpus: DocumentTable, width: int) -> DataFrame:
    """Return the ``start``, ``length`` and ``route`` (sharding key) of segments that may contain duplicate windows."""
    return find_shared_fingerprints(
        corpus.rows.select(col("doc_key").alias("owner"), "text"),
        partial(_minimizer_postings, width=width),
        expected=corpus.text_bytes() * 2 / (width - _anchor_length(width) + 2),
        fields=["first_owner", "first_tag"],
        describe=partial(_merge_into_segments, width=width),
        schema="doc_key long, route long, start int, length int",
    )


def _merge_into_segments(shared: Postings, width: int) -> dict[str, np.ndarray]:
    """Merge contiguous runs of windows with the same document and route into segments."""
    starts = (shared["tag"] >> 32).astype(np.int32)
    stops = shared["tag"].astype(np.int32)
    routes = shared["first_owner"] + (shared["first_tag"] >> (32 + _SHARD_SPAN_BITS))
    cumulative_gaps = np.append(0, starts[1:] != stops[:-1]).cumsum()
    run_starts, run_lengths = find_runs(
        shared["owner"], routes, cumulative_gaps, starts >> _PIECE_SPAN_BITS
    )
    lengths = stops[run_starts + run_lengths - 1] - starts[run_starts] + width - 1
    return {
        "doc_key": shared["owner"][run_starts],
        "route": routes[run_starts],
        "start": starts[run_starts],
        "length": lengths,
    }


def _assign_shards(
    segments: DataFrame, shard_bytes: int, keep: Materializer
) -> DataFrame:
    """Assign each segment a ``shard`` by route, salting routes larger than ``shard_bytes`` into several parts."""
    route_sizes = segments.groupBy("route").agg(F.sum("length").alias("route_size"))
    num_parts = ceil(col("route_size") / shard_bytes)
    return segments.join(keep(route_sizes), "route").withColumns(
        {
            "shard": xxhash64("route", pmod(xxhash64("doc_key", "start"), num_parts)),
            "shard_size": col("route_size") / num_parts,
            "is_part": num_parts > 1,
        }
    )


def _extract_segments(corpus: DocumentTable, segments: DataFrame) -> DataFrame:
    """Return each segment with its document key columns and bytes, reading each document only once."""

    def with_segment_bytes(content: Column) -> Column:
        # On a key collision, documents also get each other's segments, which is harmless if they are in bounds.
        in_bounds = F.filter(
            "pieces",
            lambda segment: segment["start"] + segment["length"] <= F.length(content),
        )
        return transform(
            in_bounds,
            lambda segment: segment.withField(
                "piece", content.substr(segment["start"] + 1, segment["length"])
            ),
        )

    segment_list = collect_list(
        struct("shard", "shard_size", "is_part", "start", "length")
    ).alias("pieces")
    segments_by_doc = segments.groupBy("doc_key").agg(segment_list).hint("shuffle_hash")
    joined = corpus.texts.join(segments_by_doc, "doc_key")
    return joined.select(
        *DOC_KEY_COLUMNS, inline(let(col("text").cast("binary"), with_segment_bytes))
    ).drop("length")


def _find_cross_part_duplicates(undecided: DataFrame, keep: Materializer) -> DataFrame:
    """Return windows that are first within their part of a shard but occur in an earlier document in another part."""
    window_stats = undecided.groupBy("undecided").agg(
        F.min("doc_order").alias("earliest"), count("*").alias("times")
    )
    duplicates = undecided.join(
        keep(window_stats.filter("times > 1")), "undecided"
    ).filter("doc_order > earliest")
    return duplicates.select(undecided.columns)


def _anchor_length(width: int) -> int:
    """Return the minimizer k-gram length. Longer anchors give fewer chance matches but more minimizers per document."""
    return (width + 1) // 2


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` by combining two overlapping windows of at least half that width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left * HASH_INCREMENT
    product ^= product >> 29
    product += right
    return product


def _minimizer_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Postings]:
    """Yield one posting per run of windows with the same minimizer, tagged with the run's start and stop."""
    anchor_length = _anchor_length(width)
    for batch in slice_batches(batches, "text", _SORT_BATCH_SIZE):
        (data, offsets), owners = bytes_of(batch["text"]), batch["owner"].to_numpy()
        for chunk_start in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
            chunk = data[
                chunk_start : chunk_start + _HASH_BATCH_SIZE + width - 1
            ].astype(np.uint64)
            minimizers = _sliding_reduce(
                _sliding_reduce(chunk, anchor_length, _hash_pair) * HASH_INCREMENT,
                width - anchor_length + 1,
                np.minimum,
            )
            is_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_start[
                offsets[
                    (offsets >= chunk_start) & (offsets < chunk_start + len(minimizers))
                ]
                - chunk_start
            ] = True
            starts = is_start.nonzero()[0] + chunk_start
            rows = offsets.searchsorted(starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], chunk_start + len(minimizers)),
                offsets[rows + 1] - width + 1,
            )
            starts, stops, rows = (
                values[starts < stops] for values in (starts, stops, rows)
            )
            yield {
                "key": mix64(minimizers[starts - chunk_start]).view(np.int64),
                "owner": owners[rows],
                "tag": (starts - offsets[rows]) << 32 | (stops - offsets[rows]),
            }


def _sliding_window_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the bytes in which element i is the window starting at offset i."""
    return np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))


def _find_earliest_owners(
    data: np.ndarray,
    offsets: np.ndarray,
    shards: np.ndarray,
    owner_ranks: np.ndarray,
    width: int,
):
    """For each position in ``data``, return the lowest document rank in its shard containing the window starting there."""
    lengths = np.diff(offsets)
    suffixes = build_suffix_arrays(data, np.add.reduceat(lengths, find_runs(shards)[0]))
    is_window_start = np.ones(len(data), bool)
    is_window_start[
        ranges(offsets[1:] - width + 1, np.full(len(lengths), width - 1))
    ] = False
    suffixes = suffixes[is_window_start[suffixes]]

    is_run_start = np.ones(len(suffixes), bool)
    for chunk_start in range(0, len(suffixes), _HASH_BATCH_SIZE):
        windows = _sliding_window_view(data, width)[
            suffixes[chunk_start : chunk_start + _HASH_BATCH_SIZE + 1]
        ]
        is_run_start[chunk_start + 1 : chunk_start + len(windows)] = (
            windows[1:] != windows[:-1]
        )
    run_starts = is_run_start.nonzero()[0]
    earliest_ranks = owner_ranks.repeat(lengths)
    earliest_ranks[suffixes] = np.minimum.reduceat(
        earliest_ranks[suffixes], run_starts
    ).repeat(np.diff(run_starts, append=len(suffixes)))
    return earliest_ranks


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans found in an earlier document of the same shard, plus the ``undecided`` windows of split shards."""
    for batch in slice_batches_by_group(batches, "shard", "piece", _SORT_BATCH_SIZE):
        doc_ranks = np.unique(batch["doc_order"].to_numpy(), return_inverse=True)[
            1
        ].astype(np.int32)
        # Deduplicate segments per shard before building the suffix array, keeping the earliest document as owner.
        _, rows_per_shard = find_runs(batch["shard"].to_numpy())
        keys = (
            np.arange(len(rows_per_shard)).repeat(rows_per_shard) << 32
            | batch["piece"].dictionary_encode().indices.to_numpy()
        )
        keys, unique_indices, inverse_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
        owner_ranks = doc_ranks[unique_indices]
        np.minimum.at(owner_ranks, inverse_indices, doc_ranks)
        data, offsets = bytes_of(batch["piece"].take(unique_indices))
        earliest_ranks = _find_earliest_owners(
            data, offsets, keys >> 32, owner_ranks, width
        )

        row_offset = 0
        for segments in slice_batches([batch], "piece", 4 * _HASH_BATCH_SIZE):
            row_slice = slice(row_offset, row_offset := row_offset + len(segments))
            yield from _classify_segment_windows(
                segments,
                doc_ranks[row_slice],
                offsets[inverse_indices[row_slice]],
                data,
                earliest_ranks,
                width,
            )


def _classify_segment_windows(
    segments: pa.RecordBatch,
    doc_ranks: np.ndarray,
    data_offsets: np.ndarray,
    data: np.ndarray,
    earliest_ranks: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Compare each segment's document rank with its windows' earliest ranks; ``data_offsets`` locates it in ``data``."""
    window_counts = np.diff(bytes_of(segments["piece"])[1]) - width + 1
    rows = np.arange(len(segments)).repeat(window_counts)
    positions = ranges(data_offsets, window_counts)
    is_duplicate = earliest_ranks[positions] < doc_ranks[rows]
    data_to_doc_shift = segments["start"].to_numpy() - data_offsets

    def build_span_batch(
        first_windows: np.ndarray, num_windows: np.ndarray | int, undecided: pa.Array
    ) -> pa.RecordBatch:
        start = (
            positions[first_windows] + data_to_doc_shift[rows[first_windows]]
        ).astype(np.int32)
        stop = (start + num_windows + width - 1).astype(np.int32)
        key_columns = {
            name: segments[name].take(rows[first_windows]) for name in DOC_KEY_COLUMNS
        }
        return pa.record_batch(
            {
                **key_columns,
                "start": start,
                "stop": stop,
                "undecided": undecided.cast(pa.binary()),
            }
        )

    run_starts, run_lengths = find_runs(rows, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    yield build_span_batch(run_starts, run_lengths, pa.nulls(len(run_starts)))
    first_in_part = (
        ~is_duplicate & segments["is_part"].to_numpy(zero_copy_only=False)[rows]
    ).nonzero()[0]
    window_bytes = _sliding_window_view(data, width)[positions[first_in_part]].tobytes()
    yield build_span_batch(
        first_in_part,
        1,
        to_binary_array(window_bytes, np.arange(len(first_in_part) + 1) * width),
    )
