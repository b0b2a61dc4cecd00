"""Partition layout of the store. A table is partitioned by run date, by id range, by both, or not at all.

A partition is named ``<day>_<first id>``, with ``all`` for a component that the table is not partitioned by.
Retention drops whole days, and a decision rewrites one id range regardless of the number of flags. Within a
partition, single-run writes get their own subfolder, so reading one run does not list other runs' files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    str_to_map,
    when,
    year,
)

from leafline.operators.keyed import aggregate_by_key
from leafline.schemas import Table
from leafline.session import SMALL_PARTITION_CONFIG, defaults
from leafline.sources import filesystem
from leafline.sources.lookups import get_bloom_filter_options
from leafline.sources.shared import get_target_parallelism
from leafline.sources.tables import empty_table

PARTITION_COLUMN = "part"
# Optional input column with the start date of each row's run. It is not persisted.
RUN_DATE_COLUMN = "run_start_date"
IDS_PER_RANGE = 10_000
# Placeholder date for runs with no start time and for rows stored without their run. It sorts after all real dates.
UNDATED = "undated"
_ALL_RUNS = "all"
_MAX_FILES_PER_TASK_PARTITION = 3
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def format_run_date(started_at: datetime) -> str:
    """Return the UTC date of a run's start time in ISO format. Naive datetimes are treated as UTC."""
    return (
        (started_at.astimezone(UTC) if started_at.tzinfo else started_at)
        .date()
        .isoformat()
    )


def parse_run_id_date(run_id: str) -> str:
    """Extract the creation date from a standard run id, or return an empty string for any other format."""
    return (
        "-".join(match.groups())
        if (match := re.match(r"run_(\d{4})(\d\d)(\d\d)T", run_id))
        else ""
    )


def get_partition_date(partition: str) -> str:
    return partition.partition("_")[0]


def prune_partitions_by_date(partitions: Iterable[str], run_date: str) -> list[str]:
    """Return the partitions that may contain rows from runs on ``run_date``."""
    return [
        name for name in partitions if get_partition_date(name) in (run_date, UNDATED)
    ]


def prune_partitions_by_ids(
    partitions: Iterable[str], table: Table, ids: DataFrame
) -> list[str]:
    """Return the partitions whose id range may contain any of the ids."""
    range_by_partition = {name: name.partition("_")[2] for name in partitions}
    if len(candidate_ranges := set(range_by_partition.values())) > 1:
        ranges_df = ids.select(_id_range_start(table).alias("range")).filter(
            col("range").isin(candidate_ranges)
        )
        candidate_ranges = {
            range_start for (range_start,) in ranges_df.distinct().collect()
        }
    return [
        name
        for name, range_start in range_by_partition.items()
        if range_start in candidate_ranges
    ]


def with_partition_column(
    table: Table, rows: DataFrame, runs: DataFrame | str | None
) -> DataFrame:
    """Conform rows to the table's schema and add ``PARTITION_COLUMN``.

    ``runs`` is either a DataFrame of run start times or a single date shared by all rows. The join to ``runs``
    is skipped if the rows already include ``RUN_DATE_COLUMN``.
    """
    has_run_date = RUN_DATE_COLUMN in rows.columns
    rows = (add_run_date_to_schema(table) if has_run_date else table).conform(rows)
    partition_date = lit(_ALL_RUNS)
    if table.by_run_day and isinstance(runs, str):
        partition_date = lit(runs)
    elif table.by_run_day:
        if not has_run_date and "started_at" not in table.columns:
            rows = rows.join(
                aggregate_by_key(
                    runs, ["run_id"], F.min("started_at").alias("started_at")
                ),
                "run_id",
                "left",
            )
        run_date = col(RUN_DATE_COLUMN if has_run_date else "started_at").cast("date")
        partition_date = when(
            year(run_date).between(1, 9999), run_date.cast("string")
        ).otherwise(UNDATED)
    return rows.select(
        *table.columns,
        concat_ws("_", partition_date, _id_range_start(table)).alias(PARTITION_COLUMN),
    )


def add_run_date_to_schema(table: Table) -> Table:
    """Return a copy of the table definition with ``RUN_DATE_COLUMN`` added to its schema."""
    return replace(table, columns={**table.columns, RUN_DATE_COLUMN: "date"})


def is_clustered_by_partition(rows: DataFrame) -> bool:
    """Return whether writing by ``PARTITION_COLUMN`` without a shuffle yields few files per task and partition."""
    files_df = rows.select(
        PARTITION_COLUMN, spark_partition_id().alias("task")
    ).distinct()
    max_files = _MAX_FILES_PER_TASK_PARTITION * (
        count_distinct("task") + count_distinct(PARTITION_COLUMN)
    )
    return files_df.agg(count("*") <= max_files).first()[0]


def subfolder(partition: str, run_id: str | None) -> str:
    """Return the relative path for one run's rows in a partition, or for multi-run writes if ``run_id`` is None."""
    return f"{PARTITION_COLUMN}={partition}/run={_hash_run_id(run_id)}"


def read(
    spark: SparkSession,
    table: Table,
    folder: str,
    since: Mapping[str, int],
    until: int,
    run_id: str | None,
) -> DataFrame:
    """Read the partitions in ``since``, each from its own minimum version through version ``until``.

    The result includes ``PARTITION_COLUMN``.
    """
    paths = [f"{folder}/{PARTITION_COLUMN}={name}" for name in since]
    if run_id is not None:
        candidate_paths = (
            f"{folder}/{subfolder(name, writer_run_id)}"
            for name in since
            for writer_run_id in (run_id, None)
        )
        paths = list(filter(filesystem.exists, candidate_paths))
    if not paths:
        return empty_table(spark, table).withColumn(PARTITION_COLUMN, lit(_ALL_RUNS))
    reader = spark.read.schema(
        f"{table.schema}, {PARTITION_COLUMN} string, run string, version bigint"
    )
    with defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(get_target_parallelism(spark))}
    ):
        df = reader.option("basePath", folder).parquet(*paths)
    min_versions = str_to_map(
        lit(",".join(f"{name}:{min_version}" for name, min_version in since.items()))
    )
    df = df.filter(
        col("version").between(
            min_versions[col(PARTITION_COLUMN)].cast("bigint"), until
        )
    ).drop("run", "version")
    return df if run_id is None else df.filter(col("run_id") == run_id)


def write(table: Table, rows: DataFrame, folder: str, run_id: str | None) -> list[str]:
    """Write rows that include ``PARTITION_COLUMN`` as Parquet, and return the names of the partitions written."""
    with defaults(rows.sparkSession, SMALL_PARTITION_CONFIG):
        writer = rows.withColumn("run", lit(_hash_run_id(run_id))).write.options(
            **get_bloom_filter_options(table)
        )
        writer.parquet(folder, partitionBy=[PARTITION_COLUMN, "run"])
    return list(list_partition_dirs(folder))


def list_partition_dirs(folder: str) -> dict[str, str]:
    """Return the paths of a folder's ``<column>=<value>`` subfolders, keyed by value."""
    return {
        name.partition("=")[2]: f"{folder}/{name}"
        for name, _ in filesystem.scan(folder)
        if "=" in name
    }


def list_partition_versions(partition_folder: str) -> dict[int, str]:
    """Return the paths of all versions written to a partition, keyed by version."""
    run_dirs = list_partition_dirs(partition_folder).values()
    return {
        int(version): path
        for run_dir in run_dirs
        for version, path in list_partition_dirs(run_dir).items()
    }


def _hash_run_id(run_id: str | None) -> str:
    return (
        _ALL_RUNS
        if run_id is None
        else hashlib.sha256(run_id.encode()).hexdigest()[:16]
    )


def _id_range_start(table: Table) -> Column:
    if not table.by_id_range:
        return lit(_ALL_RUNS)
    return expr(
        f"string(coalesce({table.key[0]}, 0) div {IDS_PER_RANGE} * {IDS_PER_RANGE})"
    )
