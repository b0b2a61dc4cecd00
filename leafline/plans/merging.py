"""Merge another site's history into a store. Ids start at 1 on both sites, so incoming rows get new ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from leafline.operators.keyed import union_all
from leafline.operators.ordering import with_running_totals
from leafline.schemas import ERRORS, FILES, FLAGS, PREDICTIONS, RUNS, Lineage, Table
from leafline.session import SHUFFLED_HASH_JOIN_CONFIG, run_concurrently, defaults
from leafline.sources.changes import TableChange, filter_by_selection
from leafline.sources.partitions import RUN_DATE_COLUMN, add_run_date_to_schema
from leafline.sources.shared import as_table, temporary_tables
from leafline.sources.store import Snapshot, TableStore, retry_on_conflict
from leafline.sources.tables import read_lineage

KNOWN = "known"
NO_RUN = "no_run"
NO_FILE = "no_file"
MERGED = "merged"

# One quarantine table per child table, holding unmodified incoming rows whose parent run or file is missing.
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        {**table.columns, "outcome": "string"},
        ("run_id", *table.key),
    )
    for table in (FILES, PREDICTIONS, ERRORS, FLAGS)
}


def read_history(spark: SparkSession, location: str) -> Lineage:
    """Read the history from another store, or from a folder containing the five ``<table>.parquet`` datasets."""
    snapshot = TableStore(spark, location).snapshot()
    return snapshot.lineage() if snapshot.version else read_lineage(spark, location)


@retry_on_conflict
def merge_history(store: TableStore, incoming: Lineage) -> DataFrame:
    """Insert new runs and their child rows in a single commit. The merge is idempotent.

    New ids continue from each table's last id in their original order, and predictions and flags are remapped to
    the new file ids. Returns ``outcome``, ``new_id`` and ``new_file_id`` for every incoming row except runs.
    """
    snapshot = store.snapshot()
    incoming_tables = dict(incoming.tables())
    existing_runs = snapshot.read(RUNS).select("run_id", lit(KNOWN).alias("outcome"))
    new_runs = as_table(incoming.runs.join(existing_runs, "run_id", "left_anti"))
    # Include the run date so that a single join yields both a row's outcome and its partition date.
    run_date = (
        F.min("started_at")
        .over(Window.partitionBy("run_id"))
        .cast("date")
        .alias(RUN_DATE_COLUMN)
    )
    merged_runs = RUNS.conform(new_runs).select(
        "run_id", lit(MERGED).alias("outcome"), run_date
    )
    run_outcomes = as_table(union_all([existing_runs, merged_runs]))

    def classify_rows(table: Table, file_id_map: DataFrame | None) -> DataFrame:
        df = (
            incoming_tables[table]
            .join(run_outcomes, "run_id", "left")
            .fillna(NO_RUN, "outcome")
        )
        if file_id_map is None:
            return _reassign_ids(
                snapshot, table, df.withColumn("new_file_id", lit(None).cast("bigint"))
            )
        is_merged = col("outcome") == MERGED
        new_file_id = col("new_file_id")
        outcome = when(is_merged & new_file_id.isNull(), NO_FILE).otherwise(
            col("outcome")
        )
        remapped = df.join(file_id_map, "file_id", "left").withColumns(
            {"outcome": outcome, "new_file_id": when(is_merged, new_file_id)}
        )
        with temporary_tables(store.spark) as materialize:
            return _reassign_ids(snapshot, table, materialize(remapped))

    def classify_concurrently(
        *tables: Table, file_id_map: DataFrame | None = None
    ) -> dict[Table, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    store.spark,
                    [partial(classify_rows, table, file_id_map) for table in tables],
                ),
                strict=True,
            )
        )

    with defaults(store.spark, SHUFFLED_HASH_JOIN_CONFIG):
        classified = classify_concurrently(FILES, ERRORS)
        classified |= classify_concurrently(
            PREDICTIONS,
            FLAGS,
            file_id_map=classified[FILES].selectExpr(
                "file_id", "new_id AS new_file_id"
            ),
        )
    changes = [TableChange(RUNS, new_runs)]
    for table, df in classified.items():
        quarantine = QUARANTINE_TABLES[table]
        orphans = df.filter(col("outcome").isin(NO_RUN, NO_FILE))
        id_columns = {"file_id": "new_file_id", table.key[0]: "new_id"}
        changes.append(
            TableChange(
                table,
                add_run_date_to_schema(table).conform(
                    df.filter(col("outcome") == MERGED), **id_columns
                ),
            )
        )
        changes.append(
            TableChange(
                quarantine,
                filter_by_selection(
                    orphans,
                    snapshot.read(quarantine).select(*quarantine.key),
                    keep=False,
                ),
            )
        )
    store.commit(snapshot, changes)
    return union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key[0]} AS old_id",
            "run_id",
            "outcome",
            "new_id",
            "new_file_id",
        )
        for table, df in classified.items()
    )


def _reassign_ids(snapshot: Snapshot, table: Table, classified: DataFrame) -> DataFrame:
    """Assign ``new_id`` to merged rows, sorting them first so that skipped rows leave no gaps in the sequence."""
    is_merged = col("outcome") == MERGED
    numbered = with_running_totals(
        classified.withColumn("refused", ~is_merged),
        ["refused", *table.key],
        {"new_id": 1},
    )
    return numbered.withColumn(
        "new_id", when(is_merged, col("new_id") + snapshot.last_id(table))
    ).drop("refused")
