"""Passage deduplication using a sliding window of sentences, as in the C4 corpus (Raffel et al., JMLR 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    nvl2,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from leafline.llm.documents import DOC_KEY_COLUMNS, DocumentTable, join_doc_metadata
from leafline.llm.frames import (
    map_span_gaps,
    total_span_length,
    index_range,
    let,
    merged,
    stored,
    work_tables,
)

_TERMINAL, _CLOSERS = ".!?…", "\"')\\]»”’"
_FULLWIDTH_TERMINAL = "。！？"
# Matches a sentence and its trailing whitespace. A sentence ends at a line feed, a full-width terminator, or
# other terminal punctuation followed by whitespace. The matches cover the text without gaps.
SENTENCE_PATTERN = (
    rf"(?=[\s\S])\s*+(?:[^{_TERMINAL}{_FULLWIDTH_TERMINAL}\n]++|[{_TERMINAL}]++[{_CLOSERS}]*+(?=\S))*+"
    rf"(?:[{_FULLWIDTH_TERMINAL}]++|[{_TERMINAL}]*+)[{_CLOSERS}]*+\s*+"
)
_ASCII_WHITESPACE = " \t\n\v\f\r"


def remove_repeated_spans(
    docs: DataFrame,
    *,
    span_sentences: int = 3,
    long_passage_bytes: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove sentences covered by a duplicate span, keeping the first occurrence by document id and position.

    Every window of ``span_sentences`` consecutive sentences is a span, regardless of byte length. Spans are compared
    by a 128-bit hash of their whitespace-trimmed sentences. Duplicates within a single document are also removed.

    Fixed windows miss passages made of fewer, longer sentences, and passages that start or end mid-sentence.
    ``long_passage_bytes`` enables a second rule: a shorter run of sentences is also removed if that many bytes are
    duplicated, either in the run alone or together with the adjacent part of one neighbouring sentence. This rule
    only adds to what the first rule removes.

    Returns every row with its text reduced to the remaining sentences. ``sentences_removed`` is the sum of
    ``in_repeated_runs`` (first rule) and ``in_long_passages`` (second rule only). ``removed_spans`` lists the
    maximal removed ranges as half-open sentence indices. Null and empty texts are unchanged, and empty input
    returns no rows; see ``documents`` for the handling of null ids, duplicate rows and other columns. All spans of
    a document are held in one row, at about 50 bytes each, even for very long texts.
    """
    if span_sentences < 1:
        raise ValueError("span_sentences must be positive")
    corpus = DocumentTable(docs, id_col, text_col)
    sentences = regexp_extract_all("text", lit(SENTENCE_PATTERN), 0)
    hash_cols = ["hash", "second_hash"]
    position = struct(*DOC_KEY_COLUMNS, "start")
    trimmed = transform(
        sentences,
        lambda sentence: btrim(sentence, lit(_ASCII_WHITESPACE)).cast("binary"),
    )

    def hash_spans(doc_sentences: Column) -> Column:
        sizes = transform(doc_sentences, lambda sentence: octet_length(sentence))
        span_bounds = let(
            sizes,
            lambda sentence_sizes: _build_span_bounds(
                sentence_sizes, span_sentences, long_passage_bytes
            ),
        )
        return transform(span_bounds, lambda bounds: _hash_span(doc_sentences, bounds))

    with work_tables(corpus.spark) as keep:
        spans = keep(
            corpus.texts.select(*DOC_KEY_COLUMNS, inline(let(trimmed, hash_spans)))
        )
        span_counts = spans.groupBy(*hash_cols).agg(
            F.min(position).alias("first"), count("*").alias("occurrences")
        )
        duplicates = spans.join(
            keep(span_counts.filter("occurrences > 1")), hash_cols
        ).filter(position != col("first"))
        span = struct("start", "stop")
        full_windows = collect_set(
            when(col("stop") - col("start") == span_sentences, span)
        )
        agg_exprs = merged(collect_set(span)).alias("cuts"), total_span_length(
            merged(full_windows)
        ).alias("in_repeated_runs")
        removals = stored(duplicates.groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs))

    def rebuild_text(doc_sentences: Column) -> Column:
        return array_join(
            flatten(
                map_span_gaps(
                    col("cuts"),
                    size(doc_sentences),
                    lambda start, n: F.slice(doc_sentences, start, n),
                )
            ),
            "",
        )

    result_cols = {
        "sentences_removed": total_span_length(col("cuts")),
        "in_repeated_runs": zeroifnull("in_repeated_runs"),
        "in_long_passages": total_span_length(col("cuts"))
        - zeroifnull("in_repeated_runs"),
        "removed_spans": coalesce("cuts", array()),
    }
    text = nvl2("cuts", let(sentences, rebuild_text), "text")
    return corpus.restore(
        join_doc_metadata(corpus.rows, removals, "left").withColumns(
            {"text": text, **result_cols}
        ),
        *result_cols,
    )


def _build_span_bounds(
    sizes: Column, span_sentences: int, long_passage_bytes: int | None
) -> Column:
    """Build the bounds of all candidate spans from the sentence sizes in bytes.

    Each span has ``start`` and ``stop`` indices, plus the bytes included from the sentences ``before`` and ``after``.
    """

    def build_spans_at(start: Column) -> Column:
        def make_bounds(
            length: int, before: Column | int = 0, after: Column | int = 0
        ) -> Column:
            margins = lit(before).alias("before"), lit(after).alias("after")
            return struct(
                start.alias("start"), (start + length).alias("stop"), *margins
            )

        candidates = [
            when(start + span_sentences <= size(sizes), make_bounds(span_sentences))
        ]
        bytes_needed = lit(long_passage_bytes)
        for length in range(1, span_sentences) if long_passage_bytes else ():
            was_short = bytes_needed > 0
            bytes_needed = bytes_needed - get(sizes, start + length - 1)
            candidates.append(
                when(was_short & (bytes_needed <= 0), make_bounds(length))
            )
            candidates.append(
                when(
                    bytes_needed.between(1, get(sizes, start - 1)),
                    make_bounds(length, before=bytes_needed),
                )
            )
            candidates.append(
                when(
                    bytes_needed.between(1, get(sizes, start + length)),
                    make_bounds(length, after=bytes_needed),
                )
            )
        return F.filter(array(*candidates), lambda bounds: bounds.isNotNull())

    return flatten(transform(index_range(size(sizes)), build_spans_at))


def _hash_span(sentences: Column, bounds: Column) -> Column:
    start, stop, before, after = (
        bounds[name] for name in ("start", "stop", "before", "after")
    )
    parts = (
        when(
            before > 0, substring(get(sentences, start - 1), -before, before)
        ).otherwise(lit(b"")),
        F.slice(sentences, start + 1, stop - start),
        when(after > 0, substring(get(sentences, stop), 1, after)).otherwise(lit(b"")),
    )
    hashes = xxhash64(*parts).alias("hash"), xxhash64(stop - start, *parts).alias(
        "second_hash"
    )
    return struct(start.alias("start"), stop.alias("stop"), *hashes)
