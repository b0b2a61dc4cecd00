"""Deduplication of blocks of lines that recur across a corpus, such as menus, footers and licence texts.

Fixed-size chunking would miss a block that begins one line later in another document, so this module uses
content-defined chunking. A boundary follows each line at which a rolling hash of the line hashes is a local
minimum. The same lines are therefore split the same way at any offset, and duplicate chunks are removed.
Near a block's edges the boundaries also depend on the surrounding lines, so a second pass compares the short
sliding windows not contained in a removed chunk. This finds short blocks and the edges of long ones.
Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    nvl2,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from leafline.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    DocumentTable,
    join_doc_metadata,
)
from leafline.llm.frames import (
    map_span_gaps,
    total_span_length,
    index_range,
    let,
    merged,
    stored,
    work_tables,
)
from leafline.sources.shared import Materializer


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    min_lines: int = 2,
    hash_window: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence by id and then position.

    Texts are split on line feeds. A block is ``min_lines`` or more consecutive non-blank lines, regardless of
    chunk boundaries. Candidates are found by hash and confirmed by comparing those lines byte for byte. A blank
    line is kept or removed with the preceding line, and leading blank lines with the line that follows them.

    Returns every row with its remaining lines as the text, plus ``lines_removed``, which is the sum of
    ``in_chunks`` (removed as duplicate chunks) and ``at_edges`` (removed by the second pass). A text may become
    empty. Null and empty texts are unchanged, and empty input returns no rows; see ``documents`` for null ids,
    duplicate rows and other columns. A very long text's blocks are held in one row, at about 60 bytes per line.
    """
    if min_lines < 2 or not 1 <= hash_window <= 64:
        raise ValueError("min_lines must be at least 2, and hash_window from 1 to 64")
    corpus = DocumentTable(docs, id_col, text_col)
    lines = split("text", "\n")
    non_blank_lines = F.filter(lines, _is_non_blank)
    span = struct("start", "stop")
    is_chunk = col("is_chunk")
    block_keys = ["is_chunk", "block_hash"]
    with work_tables(corpus.spark) as materialize:
        blocks = let(
            non_blank_lines,
            lambda doc_lines: _blocks(doc_lines, min_lines, hash_window),
        )
        blocks_df = materialize(corpus.texts.select(*DOC_KEY_COLUMNS, inline(blocks)))
        duplicate_hashes_df = materialize(
            blocks_df.groupBy(block_keys).count().filter("count > 1")
        )
        candidate_cols = {
            "chunks": when(is_chunk, span),
            "windows": when(~is_chunk, col("start")),
        }
        candidates = blocks_df.join(
            duplicate_hashes_df, block_keys, "left_semi"
        ).groupBy(*DOC_KEY_COLUMNS)
        candidates = candidates.agg(
            *(
                collect_set(column).alias(name)
                for name, column in candidate_cols.items()
            )
        )
        candidate_lines_df = materialize(
            join_doc_metadata(corpus.texts, candidates)
            .withColumn("lines", non_blank_lines)
            .drop("text")
        )

        chunk_cuts_df = materialize(
            _find_duplicate_spans(
                candidate_lines_df, col("chunks"), "chunk_cuts", materialize
            )
        )
        windows = _windows_outside_chunks(col("windows"), col("chunk_cuts"), min_lines)
        edge_cuts_df = _find_duplicate_spans(
            join_doc_metadata(candidate_lines_df, chunk_cuts_df, "left"),
            windows,
            "edge_cuts",
            materialize,
        )
        merged_cuts = merged(
            flatten(array_compact(array("chunk_cuts", "edge_cuts")))
        ).alias("cuts")
        cuts_df = stored(
            chunk_cuts_df.join(edge_cuts_df, DOC_KEY_COLUMNS, "full").select(
                *DOC_KEY_COLUMNS, "chunk_cuts", merged_cuts
            )
        )

    def expand_spans(name: str) -> Column:
        return when(
            isnotnull(name),
            let(lines, lambda doc_lines: _include_blank_lines(col(name), doc_lines)),
        )

    remaining_lines = let(
        lines,
        lambda doc_lines: flatten(
            map_span_gaps(
                col("cuts"),
                size(doc_lines),
                lambda start, n: F.slice(doc_lines, start, n),
            )
        ),
    )
    lines_removed = total_span_length(col("cuts"))
    in_chunks = total_span_length(col("chunk_cuts"))
    count_cols = {
        "lines_removed": lines_removed,
        "in_chunks": in_chunks,
        "at_edges": lines_removed - in_chunks,
    }
    annotated_df = join_doc_metadata(corpus.rows, cuts_df, "left").withColumns(
        {name: expand_spans(name) for name in ("cuts", "chunk_cuts")}
    )
    result_df = annotated_df.withColumns(
        {"text": nvl2("cuts", array_join(remaining_lines, "\n"), "text"), **count_cols}
    )
    return corpus.restore(result_df, *count_cols)


def _find_duplicate_spans(
    texts: DataFrame, spans: Column, output_col: str, keep: Materializer
) -> DataFrame:
    """Collect, per text, the spans of its ``lines`` that exactly duplicate an earlier span in any text."""

    def with_content(span: Column) -> Column:
        return span.withField(
            "content", array_join(_slice_by_span(col("lines"), span), "\n")
        )

    location = struct(*DOC_KEY_COLUMNS, "start", "stop")
    contents_df = keep(
        texts.select(*DOC_KEY_COLUMNS, inline(transform(spans, with_content)))
    )
    first_occurrences_df = keep(
        contents_df.groupBy("content").agg(F.min(location).alias("first"))
    )
    duplicates_df = contents_df.join(first_occurrences_df, "content").filter(
        location != col("first")
    )
    # Where lines repeat back to back, a window can overlap its own first occurrence, which must stay intact.
    is_same_doc = struct(*DOC_KEY_COLUMNS) == struct(
        *(f"first.{key_col}" for key_col in DOC_KEY_COLUMNS)
    )
    start = greatest("start", when(is_same_doc, col("first.stop")))
    return duplicates_df.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(_make_span(start, col("stop"))).alias(output_col)
    )


def _windows_outside_chunks(starts: Column, chunks: Column, length: int) -> Column:
    """Build the window spans at ``starts``, excluding those fully contained in one of the chunks."""
    covered_starts = flatten(
        transform(
            chunks, lambda chunk: sequence(chunk["start"], chunk["stop"] - length)
        )
    )
    return transform(
        coalesce(array_except(starts, covered_starts), starts),
        lambda start: _make_span(start, start + length),
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(WORD_PATTERN)


def _include_blank_lines(spans: Column, lines: Column) -> Column:
    """Convert spans indexed over the non-blank lines to spans indexed over all ``lines``."""

    def to_boundaries(non_blank_indices: Column) -> Column:
        return array_append(
            transform(
                non_blank_indices,
                lambda line_index, n: when(n > 0, line_index).otherwise(0),
            ),
            size(lines),
        )

    def remap_spans(boundaries: Column) -> Column:
        return transform(
            spans,
            lambda span: _make_span(
                get(boundaries, span["start"]), get(boundaries, span["stop"])
            ),
        )

    return let(
        to_boundaries(
            F.filter(index_range(size(lines)), lambda i: _is_non_blank(get(lines, i)))
        ),
        remap_spans,
    )


def _make_span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_by_span(items: Column, span: Column) -> Column:
    return F.slice(items, span["start"] + 1, span["stop"] - span["start"])


def _rolling_hash(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the ``window`` lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))

    def hash_window_at(line_hash: Column, i: Column) -> Column:
        previous_hashes = (
            rotate_left(zeroifnull(get(hashes, i - lag)), lag)
            for lag in range(1, window)
        )
        return reduce(
            lambda left, right: left.bitwiseXOR(right), previous_hashes, line_hash
        )

    return transform(hashes, hash_window_at)


def _chunk_starts(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the chunk start indices: line 0 and each line after a strict local minimum of the rolling hash.

    No boundary creates a chunk shorter than ``min_lines``.
    """

    def is_chunk_start(i: Column) -> Column:
        condition = i.between(min_lines, size(rolling_hashes) - min_lines)
        for distance in range(1, min_lines):
            neighbour_min = least(
                get(rolling_hashes, i - 1 - distance),
                get(rolling_hashes, i - 1 + distance),
            )
            condition &= get(rolling_hashes, i - 1) < neighbour_min
        return (i == 0) | condition

    return F.filter(index_range(size(rolling_hashes)), is_chunk_start)


def _blocks(lines: Column, min_lines: int, window: int) -> Column:
    """Return ``start``, ``stop``, ``is_chunk`` and ``block_hash`` for every chunk and ``min_lines``-line window."""

    def build_chunks(starts: Column) -> Column:
        chunks = transform(
            starts,
            lambda start, n: _make_span(
                start, coalesce(get(starts, n + 1), size(lines))
            ),
        )
        return F.filter(chunks, lambda span: span["stop"] - span["start"] >= min_lines)

    def build_blocks(hashes: Column) -> Column:
        chunks = let(
            let(_rolling_hash(hashes, window), lambda r: _chunk_starts(r, min_lines)),
            build_chunks,
        )
        windows = transform(
            index_range(size(lines) - min_lines + 1),
            lambda start: _make_span(start, start + min_lines),
        )

        def with_block_fields(spans: Column, is_chunk: bool) -> Column:
            flagged_spans = transform(
                spans, lambda span: span.withField("is_chunk", lit(is_chunk))
            )
            return transform(
                flagged_spans,
                lambda span: span.withField(
                    "block_hash", xxhash64(_slice_by_span(hashes, span))
                ),
            )

        return concat(
            with_block_fields(chunks, True), with_block_fields(windows, False)
        )

    return let(transform(lines, lambda line: xxhash64(line)), build_blocks)
