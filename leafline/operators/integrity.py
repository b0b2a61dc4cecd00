"""Key constraint and cross-table consistency checks for the lineage tables.

Parquet does not enforce constraints, so they are validated after writing and violations are returned as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from leafline.operators.keyed import union_all
from leafline.schemas import FILES, PROCESSED, RUNS, Lineage, Table
from leafline.session import run_concurrently
from leafline.sources.shared import as_table

# Maps each constraint name to its foreign key column and the parent table whose primary key it references.
FOREIGN_KEYS = {"fk_run": ("run_id", RUNS), "fk_file": ("file_id", FILES)}


def lineage_rows(lineage: Lineage) -> DataFrame:
    """Return ``table_name``, ``run_id`` and ``row_id`` (null for runs) for every row of the five lineage tables."""
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            "run_id",
            (col(*table.key) if table.numbered else lit(None)).alias("row_id"),
        )
        for table, df in lineage.tables()
    )


def count_rows_by_run(lineage: Lineage) -> DataFrame:
    """Return the row count and id range per table and run, for reconciling a load."""
    aggregates = (
        count("*").alias("row_count"),
        F.min("row_id").alias("min_id"),
        F.max("row_id").alias("max_id"),
    )
    return lineage_rows(lineage).groupBy("table_name", "run_id").agg(*aggregates)


def integrity_violations(lineage: Lineage) -> DataFrame:
    """Return one row per ``primary_key``, ``not_null``, ``fk_run`` or ``fk_file`` constraint violation."""
    keys_df = union_all(_project_keys(table, df) for table, df in lineage.tables())
    return union_all(_find_violations(keys_df, dict(lineage.whole.tables())))


def _project_keys(table: Table, df: DataFrame) -> DataFrame:
    """Project a table's keys onto a schema common to all five tables, so each check is planned only once."""
    fk_columns = [
        column
        for column, parent in FOREIGN_KEYS.values()
        if column in table.columns and parent != table
    ]
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key[0]).alias("row_id" if table.numbered else "row_name"),
        *fk_columns,
        expr(
            " OR ".join(f"{name} IS NULL" for name in (*table.key, *fk_columns))
        ).alias("has_null"),
    )


def _find_violations(
    keys_df: DataFrame, tables: dict[Table, DataFrame]
) -> Iterator[DataFrame]:
    row_key = coalesce("row_name", col("row_id").cast("string"))

    def to_violations(df: DataFrame, constraint: str, bad_value: Column) -> DataFrame:
        return df.select(
            "table_name",
            row_key.alias("row_key"),
            lit(constraint).alias("constraint_name"),
            bad_value.cast("string").alias("bad_value"),
        )

    key_counts_df = (
        keys_df.filter("row_id IS NOT NULL OR row_name IS NOT NULL")
        .groupBy("table_name", "row_id", "row_name")
        .count()
    )
    yield to_violations(key_counts_df.filter(col("count") > 1), "primary_key", row_key)
    yield to_violations(keys_df.filter("has_null"), "not_null", lit(None))
    # Orphaned keys are rare, so find them among the distinct values before joining back to the rows.
    fk_checks = [
        partial(_find_missing_parent_keys, keys_df, column, tables[parent])
        for column, parent in FOREIGN_KEYS.values()
    ]
    for constraint, missing_df in zip(
        FOREIGN_KEYS, run_concurrently(keys_df.sparkSession, fk_checks), strict=True
    ):
        yield to_violations(
            keys_df.join(missing_df, missing_df.columns, "left_semi"),
            constraint,
            col(*missing_df.columns),
        )


def _find_missing_parent_keys(
    children: DataFrame, column: str, parents: DataFrame
) -> DataFrame:
    return as_table(
        children.select(column)
        .filter(isnotnull(column))
        .distinct()
        .join(parents, column, "left_anti")
    )


def audit_run_counters(runs_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per finding for runs whose recorded counters are missing or inconsistent.

    A run may have fewer successes than processed files, because a file that fails to move keeps its processed status.
    """
    file_counts_df = files_df.groupBy("run_id").agg(
        count("*").alias("files"),
        count_if(col("status") == PROCESSED).alias("processed"),
    )
    total, successful, failed = map(
        col, ("total_files", "successful_files", "failed_files")
    )
    file_count = zeroifnull("files")
    processed_count = zeroifnull("processed")
    is_incomplete = (
        isnull("finished_at") | total.isNull() | successful.isNull() | failed.isNull()
    )
    null_count = lit(None).cast("bigint")

    def build_finding(
        name: str, condition: Column, recorded: Column, expected: Column
    ) -> Column:
        fields = (
            lit(name).alias("finding"),
            recorded.alias("recorded"),
            expected.alias("expected"),
        )
        return when(condition, struct(*fields))

    findings = array(
        build_finding("incomplete", is_incomplete, null_count, null_count),
        build_finding("file_count", total != file_count, total, file_count),
        build_finding("sum", total != successful + failed, total, successful + failed),
        build_finding(
            "too_many_successes",
            successful > processed_count,
            successful,
            processed_count,
        ),
    )
    return runs_df.join(file_counts_df, "run_id", "left").select(
        "run_id", inline(array_compact(findings))
    )
