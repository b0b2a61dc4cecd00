"""Aggregations and lookups by key that tolerate data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use directly before or after a potentially skewed join on the same keys.

    Adaptive query execution only splits a skewed join that has its own shuffles, and a plain
    ``groupBy`` would share them. Grouping by a struct of the keys forces a separate shuffle.
    """
    key_struct = struct(*keys).alias("whole_key")
    aggregated_df = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return aggregated_df.select("whole_key.*", "*").drop("whole_key")


def latest(order_by: Sequence[str], *columns: Column | str) -> Column:
    """Return an aggregate that selects the last row by ``order_by`` as a struct. Nulls sort first.

    Unlike a ranking window, this supports partial aggregation, so a hot key shuffles only one row per task.
    """
    return F.max(struct(*order_by, *columns))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_filename(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``filename`` by joining on ``file_id``; unmatched rows get null."""
    return df.join(files_df.select("file_id", "filename"), "file_id", "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, replacing null sums with 0."""
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*totals)


def with_grand_total(per_run_df: DataFrame) -> DataFrame:
    """Append a grand total row with a null ``run_id``, even if the input is empty."""
    return union_all([per_run_df, sum_by_key(per_run_df.drop("run_id"))])
