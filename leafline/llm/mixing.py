"""Upsampling and downsampling of documents so that each source makes up its target share of a training mix.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    nvl2,
    octet_length,
    pmod,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from leafline.llm.documents import WORD_PATTERN, DocumentTable
from leafline.llm.frames import index_range, stored, work_tables
from leafline.operators.ordering import with_row_number
from leafline.sources.shared import Materializer

# A weight per source name, or weights assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_BROADCAST_BYTES = 32 << 20
_NUM_SALTS = 64


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_factor: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    source_col: str = "source",
    size_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_factor`` times the corpus size is split across the sources by weight. Each target is
    capped at ``max_repeats`` times its source's size and the excess is redistributed to the other sources; if
    all are capped, the mix falls short of the budget. A document gets ``floor(rate)`` copies, plus one more with
    probability equal to the rate's fractional part, sampled with a hash of the seed, its id and its text.

    A document's size is its word count, or the token count in ``size_col``; null and negative sizes count as 0.
    Null is treated as a separate source. A source that is missing from a weight mapping, or whose size is 0,
    contributes nothing. Duplicate rows are each counted and get the same number of copies. Empty input returns
    no rows, and a very long text needs only a single pass.

    Returns every row with ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_factor, max_repeats) < 0:
        raise ValueError("Give at least one weight, and no negative weights or factors")
    corpus = DocumentTable(docs, id_col, text_col)
    size = (
        corpus.carried(size_col)
        if size_col
        else regexp_count("text", lit(WORD_PATTERN))
    )
    sized_df = corpus.rows.withColumns(
        {
            "source": corpus.carried(source_col).cast("string"),
            "size": greatest(size.cast("long"), lit(0)),
        }
    )
    with work_tables(corpus.spark) as materialize:
        sources_df = _with_source_weights(
            materialize(
                sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            weights,
            materialize,
        )
        target_size = _compute_target_size(sources_df, total_factor, max_repeats)
        targets_df = stored(
            sources_df.select("source", "source_size", target_size.alias("target"))
        )

    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_key"), 11) / 2**53
    plan_df = (
        _join_targets(sized_df, targets_df)
        .withColumn("rate", zeroifnull(try_divide("target", "source_size")))
        .withColumn(
            "copies",
            (floor("rate") + (uniform_hash < col("rate") % 1).cast("int")).cast("int"),
        )
    )
    return corpus.restore(plan_df, "size", "source_size", "target", "rate", "copies")


def emit_copies(plan_df: DataFrame) -> DataFrame:
    """Explode each row of a ``plan_mix`` result into ``copies`` rows, each with a zero-based ``copy`` index."""
    return plan_df.withColumn("copy", explode(index_range(col("copies"))))


def _with_source_weights(
    sources_df: DataFrame, weights: Weights, keep: Materializer
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = [name for name in weights if name is not None]
        weight_by_name = map_from_arrays(
            lit(names).cast("array<string>"),
            lit([float(weights[name]) for name in names]).cast("array<double>"),
        )
        source_weight = zeroifnull(try_element_at(weight_by_name, "source"))
        return sources_df.withColumn(
            "weight", nvl2("source", source_weight, lit(float(weights.get(None, 0))))
        )
    ranked_df = with_row_number(
        sources_df.withColumn("is_null", isnull("source")),
        ["is_null", "source"],
        keep=keep,
    )
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _compute_target_size(
    sources_df: DataFrame, total_factor: float, max_repeats: float
) -> Column:
    """Compute each source's target size by water-filling.

    The size per unit of weight is increased until the excess from capped sources has been redistributed.
    """
    max_size = col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_size
        remaining_budget = F.sum("source_size") * float(total_factor) - F.sum(
            when(is_capped, max_size).otherwise(0.0)
        )
        next_size_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return least(max_size, col("weight") * size_per_weight)
        size_per_weight = next_size_per_weight


def _join_targets(sized_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join the targets on source, using a broadcast join if their measured size allows and a salted join otherwise."""
    row_bytes = zeroifnull(octet_length("source")) + 64
    can_broadcast = (
        targets_df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= _BROADCAST_BYTES
    )
    targets_df = targets_df.withColumnRenamed("source", "target_source")
    join_condition = col("source").eqNullSafe(col("target_source"))
    if can_broadcast:
        return sized_df.join(broadcast(targets_df), join_condition)
    salted_df = targets_df.withColumn("salt", explode(index_range(lit(_NUM_SALTS))))
    return sized_df.join(
        salted_df, join_condition & (pmod("doc_key", lit(_NUM_SALTS)) == col("salt"))
    )
