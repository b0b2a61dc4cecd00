"""Load, query and purge the lineage history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from leafline.functions.times import time_literal
from leafline.operators.keyed import aggregate_by_key, union_all
from leafline.operators.lineage import MOVES, OCCUPIED_PATHS
from leafline.schemas import (
    ERRORS,
    FAILED_STATUSES,
    FILES,
    FLAGS,
    LINEAGE_TABLES,
    PREDICTIONS,
    RUNS,
    Lineage,
    Table,
)
from leafline.session import run_concurrently
from leafline.sources import filesystem
from leafline.sources.changes import TableChange
from leafline.sources.partitions import (
    format_run_date,
    get_partition_date,
    list_partition_dirs,
    prune_partitions_by_date,
    list_partition_versions,
)
from leafline.sources.shared import as_table, temporary_tables
from leafline.sources.store import TableStore, retry_on_conflict

# Short aliases for two of the tables, available in SQL alongside their full names.
_ALIASES = {FILES.name: "files", ERRORS.name: "errors"}


@retry_on_conflict
def load_history(store: TableStore, tables: Mapping[Table, DataFrame]) -> TableStore:
    """Insert historical rows into the store unchanged, skipping keys that already exist."""
    snapshot = store.snapshot()

    def build_insert(table: Table) -> TableChange:
        if snapshot.is_empty(table):
            return TableChange(table, tables[table])
        new_rows = tables[table].join(
            snapshot.read(table), list(table.key), "left_anti"
        )
        # The emptiness check shuffles only the keys, so a repeated load is much cheaper than the first.
        return TableChange(table, None if new_rows.isEmpty() else new_rows)

    store.commit(
        snapshot,
        run_concurrently(
            store.spark, [partial(build_insert, table) for table in tables]
        ),
    )
    return store


@retry_on_conflict
def compact(
    store: TableStore,
    tables: Sequence[Table] = (*LINEAGE_TABLES, MOVES, OCCUPIED_PATHS),
) -> None:
    """Rewrite each partition that spans multiple commits as a single version. Other partitions are untouched."""
    snapshot = store.snapshot()

    def build_rewrite(table: Table) -> TableChange:
        partition_dirs = list_partition_dirs(f"{store.root}/data/{table.name}")
        min_versions = snapshot.since.get(table.name, {})
        fragmented = [
            name
            for name, min_version in min_versions.items()
            if max(list_partition_versions(partition_dirs[name])) > min_version
        ]
        return TableChange(
            table,
            snapshot.read(table, fragmented) if fragmented else None,
            drop=fragmented,
        )

    store.commit(snapshot, list(map(build_rewrite, tables)))


def unused_folders(store: TableStore) -> list[str]:
    """List folders that hold replaced or purged rows, or leftovers from failed commits.

    They are safe to delete only while no job is reading from or writing to the store.
    """
    min_versions_by_table = store.snapshot().since
    unused = [
        f"{store.root}/staged/{name}"
        for name, _ in filesystem.scan(f"{store.root}/staged")
    ]
    for table, min_versions in min_versions_by_table.items():
        for name, folder in list_partition_dirs(f"{store.root}/data/{table}").items():
            if name in min_versions:
                unused += [
                    location
                    for version, location in list_partition_versions(folder).items()
                    if version < min_versions[name]
                ]
            else:
                unused.append(folder)
    return sorted(unused)


def run_sql(
    lineage: Lineage, sql: str, parameters: Sequence[Any] | Mapping[str, Any] = ()
) -> DataFrame:
    """Run a Spark SQL query against the five lineage tables without changing the session's existing views.

    ``parameters`` fill the ``?`` or ``:name`` markers. They are bound as values, never as SQL text.
    """

    def to_sql_parameter(value: Any) -> Any:
        return time_literal(value) if isinstance(value, datetime) else value

    tables = {
        name: df
        for table, df in lineage.tables()
        for name in (table.name, _ALIASES.get(table.name, table.name))
    }
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    query = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    is_named = isinstance(parameters, Mapping)
    args = (
        {name: to_sql_parameter(value) for name, value in parameters.items()}
        if is_named
        else list(map(to_sql_parameter, parameters))
    )
    return lineage.runs.sparkSession.sql(f"WITH {ctes} (\n{query}\n)", args, **tables)


@retry_on_conflict
def purge_runs(store: TableStore, started_before: datetime) -> None:
    """Delete runs that started before the cutoff, cascading to all dependent rows.

    This includes predictions and flags that later runs added to the purged files. The delete is one atomic
    commit, so readers never see orphaned rows. Partitions before the cutoff date are dropped entirely. Only
    partitions for the cutoff date and those containing such later predictions or flags are rewritten.
    """
    snapshot = store.snapshot()
    cutoff_date = format_run_date(started_before)
    is_expired = col("started_at") < time_literal(started_before)

    def get_expired_partitions(table: Table) -> list[str]:
        return [
            name
            for name in snapshot.partitions(table)
            if get_partition_date(name) < cutoff_date
        ]

    def get_cutoff_partitions(table: Table) -> list[str]:
        return prune_partitions_by_date(snapshot.partitions(table), cutoff_date)

    def read_through_cutoff(table: Table) -> DataFrame:
        return snapshot.read(
            table, get_expired_partitions(table) + get_cutoff_partitions(table)
        )

    def read_recent_references(table: Table) -> DataFrame:
        return snapshot.read(
            table,
            set(snapshot.partitions(table)).difference(get_expired_partitions(table)),
        ).select("run_id", "file_id")

    with temporary_tables(store.spark) as materialize:
        expired_runs = materialize(
            read_through_cutoff(RUNS).filter(is_expired).select("run_id")
        )
        # Retained runs reference few expired files; finding those by id avoids shuffling full rows.
        references = union_all(map(read_recent_references, (PREDICTIONS, FLAGS)))
        still_referenced = aggregate_by_key(
            references.join(expired_runs, "run_id", "left_anti"), ["file_id"]
        )
        expired_files = (
            read_through_cutoff(FILES)
            .join(expired_runs, "run_id", "left_semi")
            .select("file_id")
        )
        referenced_files = materialize(
            expired_files.join(still_referenced, "file_id", "left_semi")
        )
        changes = [
            TableChange(
                table,
                remove=[expired_runs, referenced_files],
                drop=get_expired_partitions(table),
            )
            for table in (PREDICTIONS, FLAGS)
        ]
        for table, delete_filter in {
            RUNS: is_expired,
            FILES: expired_runs,
            ERRORS: expired_runs,
            MOVES: expired_runs,
        }.items():
            changes.append(
                TableChange(
                    table,
                    remove=[delete_filter],
                    drop=get_expired_partitions(table),
                    within=get_cutoff_partitions(table),
                )
            )
        store.commit(snapshot, changes)


@retry_on_conflict
def purge_files(store: TableStore, condition: Column) -> DataFrame:
    """Delete file records matching ``condition``, cascading to their predictions and flags.

    Runs, run counters and the error log are retained. Returns one row per deleted lineage row.
    """
    snapshot = store.snapshot()
    files = as_table(snapshot.read(FILES).filter(condition).select("file_id", "run_id"))
    file_ids = files.select("file_id")
    cascade_deletes = [
        TableChange(table, remove=[file_ids]) for table in (PREDICTIONS, FLAGS, MOVES)
    ]
    store.commit(snapshot, [TableChange(FILES, remove=[condition]), *cascade_deletes])

    child_rows = {
        table: snapshot.read(table).join(file_ids, "file_id", "left_semi")
        for table in (PREDICTIONS, FLAGS)
    }
    return union_all(
        df.select(
            lit(table.name).alias("table_name"),
            col(*table.key).alias("row_id"),
            "run_id",
            "file_id",
        )
        for table, df in {FILES: files, **child_rows}.items()
    )


def purge_failed_files(store: TableStore) -> DataFrame:
    """Delete the records of files that failed validation or prediction."""
    return purge_files(store, col("status").isin(*FAILED_STATUSES))
