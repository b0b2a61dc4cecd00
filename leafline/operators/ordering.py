"""Distributed row numbers, running totals and medians for data too large to sort in one task.

An unpartitioned window runs in a single task. These functions instead range-partition the rows by
the sort order, which Spark balances by sampling. Totals are computed within each range and then
offset by the totals of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from leafline.operators.keyed import aggregate_by_key
from leafline.sources.shared import Materializer, as_table, get_target_parallelism

RANGE_ID_COL = "sort_range"
# ``monotonically_increasing_id`` starts each partition's ids at a multiple of this value.
_IDS_PER_TASK = 1 << 33


def with_range_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID_COL``, with at most one range per shuffle partition.

    Range boundaries are resampled on every action, so materialize the result before reusing it.
    Sampling scans ``df`` an extra time, so materialize an expensive input as well.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COL, spark_partition_id()
    )


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Repartition by ``RANGE_ID_COL`` before a window, whose hash partitioning would put several ranges in one task."""
    return ranged_df.repartitionById(
        get_target_parallelism(ranged_df.sparkSession), RANGE_ID_COL
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    increments: Mapping[str, Column | int],
    keep: Materializer = as_table,
) -> DataFrame:
    """Add a running total of each increment, including the current row. Increments must be non-negative integers.

    If all increments are ``int`` constants, the rows are shuffled once instead of twice.
    """
    local_totals_df = keep(
        _with_range_running_totals(with_range_id(df, order_by), order_by, increments)
    )
    totals_by_range = {
        row[RANGE_ID_COL]: row
        for row in local_totals_df.groupBy(RANGE_ID_COL)
        .max(*increments)
        .toDF(RANGE_ID_COL, *increments)
        .collect()
    }

    def add_range_offset(name: str) -> Column:
        range_totals = (
            totals_by_range[range_id][name] if range_id in totals_by_range else 0
            for range_id in range(max(totals_by_range, default=0))
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(range_totals, initial=0)
        )
        return expr(f"{name} + array({offsets_sql})[{RANGE_ID_COL}]")

    return local_totals_df.withColumns(
        {name: add_range_offset(name) for name in increments}
    ).drop(RANGE_ID_COL)


def _with_range_running_totals(
    ranged_df: DataFrame,
    order_by: Sequence[str],
    increments: Mapping[str, Column | int],
) -> DataFrame:
    if all(isinstance(increment, int) for increment in increments.values()):
        local_row_number = monotonically_increasing_id() % _IDS_PER_TASK + 1
        running_totals = {
            name: local_row_number * increment for name, increment in increments.items()
        }
        return ranged_df.sortWithinPartitions(*order_by).withColumns(running_totals)
    running_window = (
        Window.partitionBy(RANGE_ID_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(lit(increment)).over(running_window)
        for name, increment in increments.items()
    }
    return repartition_by_range_id(ranged_df).withColumns(running_totals)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "position",
    *,
    after: int = 0,
    keep: Materializer = as_table,
) -> DataFrame:
    """Add consecutive row numbers in ascending order, starting at ``after + 1``."""
    return with_running_totals(df, order_by, {name: 1}, keep).withColumn(
        name, col(name) + after
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return df.agg(zeroifnull(F.max(id_col))).first()[0]


def exact_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for an even count.

    Avoids Spark's built-in exact ``median``, which buffers all of a group's values in one task's memory.
    """
    value_counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(group_col, value_col)
        .agg(count("*").alias("copies"))
    )
    cumulative_df = with_running_totals(
        value_counts_df, [group_col, value_col], {"reached": col("copies")}
    )
    midpoints_df = aggregate_by_key(
        cumulative_df,
        [group_col],
        expr("min(reached - copies) + max(reached) AS twice_middle"),
    )
    middle_values_df = cumulative_df.join(midpoints_df, group_col).filter(
        "twice_middle BETWEEN 2 * (reached - copies) AND 2 * reached"
    )
    return aggregate_by_key(
        middle_values_df, [group_col], avg(value_col).alias("median")
    )
