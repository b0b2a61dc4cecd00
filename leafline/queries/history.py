"""Jobs that create, validate, query, update and purge a lineage store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leafline.operators import integrity
from leafline.operators.keyed import sum_by_key, union_all
from leafline.plans import history, model_outputs
from leafline.queries.sql_parts import WITH_OUTPUTS
from leafline.queries.workspace import create_store, create_store_with_tables
from leafline.schemas import (
    ERRORS,
    FILES,
    FLAGS,
    LINEAGE_TABLES,
    MODEL_OUTPUTS,
    PREDICTIONS,
)
from leafline.sources.tables import read_lineage, read_table

_WITH_LINEAGE_ROWS = """
WITH lineage_rows AS (
    SELECT 'run_files' AS table_name, file_id AS row_id, run_id, NULL AS parent_file FROM run_files
    UNION ALL SELECT 'runs', NULL, run_id, NULL FROM runs
    UNION ALL SELECT 'predictions', prediction_id, run_id, file_id FROM predictions
    UNION ALL SELECT 'run_errors', error_id, run_id, NULL FROM run_errors
    UNION ALL SELECT 'review_flags', review_id, run_id, file_id FROM review_flags
)"""


def init_lineage_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a store twice to exercise idempotency, and return row counts per table and run."""
    tables = dict(read_lineage(spark, data_dir).tables())
    store = history.load_history(create_store(spark), tables)
    return integrity.count_rows_by_run(
        history.load_history(store.create(), tables).lineage()
    )


INIT_LINEAGE_STORE_SQL = f"""{_WITH_LINEAGE_ROWS}
SELECT table_name, run_id, count(*) AS row_count, min(row_id) AS min_id, max(row_id) AS max_id
FROM lineage_rows GROUP BY ALL"""


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage rows that violate a primary key, NOT NULL or foreign key constraint."""
    return integrity.integrity_violations(read_lineage(spark, data_dir))


INTEGRITY_VIOLATIONS_SQL = f"""{_WITH_LINEAGE_ROWS}
SELECT table_name, row_id::VARCHAR AS row_key, 'fk_run' AS constraint_name, run_id AS bad_value
FROM lineage_rows ANTI JOIN runs USING (run_id)
UNION ALL
SELECT table_name, row_id::VARCHAR, 'fk_file', parent_file::VARCHAR
FROM lineage_rows ANTI JOIN run_files ON file_id = parent_file WHERE parent_file IS NOT NULL"""


def purge_old_runs(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 4, 15)
) -> DataFrame:
    """Purge runs started before ``cutoff`` from a copy of the lineage tables.

    Return the deleted and retained row counts per table and run.
    """
    store = create_store_with_tables(spark, data_dir, *LINEAGE_TABLES)
    before = integrity.lineage_rows(store.lineage()).withColumn("rows_before", lit(1))
    history.purge_runs(store, cutoff)
    after = integrity.lineage_rows(store.lineage()).withColumn("rows_kept", lit(1))
    counts = sum_by_key(
        union_all([before, after]).drop("row_id"), "table_name", "run_id"
    )
    rows_deleted = (col("rows_before") - col("rows_kept")).alias("rows_deleted")
    return counts.select("table_name", "run_id", rows_deleted, "rows_kept")


PURGE_OLD_RUNS_SQL = f"""{_WITH_LINEAGE_ROWS},
old_runs AS (SELECT run_id FROM runs WHERE started_at < TIMESTAMP '2026-04-15'),
old_files AS (SELECT file_id FROM run_files SEMI JOIN old_runs USING (run_id))
SELECT table_name, run_id,
    count(*) FILTER (run_id IN (FROM old_runs) OR parent_file IN (FROM old_files)) AS rows_deleted,
    count(*) - rows_deleted AS rows_kept
FROM lineage_rows GROUP BY table_name, run_id"""


def purge_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge failed files and their predictions and flags from a copy of the tables, and return the deleted rows."""
    return history.purge_failed_files(
        create_store_with_tables(spark, data_dir, FILES, PREDICTIONS, FLAGS)
    )


PURGE_FAILED_FILES_SQL = f"""{_WITH_LINEAGE_ROWS}
SELECT table_name, row_id, lineage_rows.run_id, file_id
FROM lineage_rows JOIN run_files ON file_id = if(table_name = 'run_files', row_id, parent_file)
WHERE status IN ('validation_failed', 'prediction_failed')"""


def model_output_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw model outputs into a copy of the lineage tables and return each output's ingestion outcome."""
    store = create_store_with_tables(spark, data_dir, FILES, PREDICTIONS, ERRORS, FLAGS)
    model_outputs.ingest_model_outputs(
        store, read_table(spark, data_dir, MODEL_OUTPUTS)
    )
    return model_outputs.ingested_outputs(store)


MODEL_OUTPUT_INGEST_SQL = f"""{WITH_OUTPUTS},
matched AS (
    SELECT outputs.*, run_id, run_id IS NOT NULL AND NOT failed AS is_stored,
        first(failed) OVER (PARTITION BY file_id ORDER BY output_id DESC) AS last_failed
    FROM outputs LEFT JOIN run_files USING (file_id)
)
SELECT output_id, file_id, run_id,
    CASE WHEN run_id IS NULL THEN 'quarantined' WHEN failed THEN 'error' WHEN confidence < 0.6 THEN 'flagged'
        ELSE 'accepted' END AS outcome,
    CASE WHEN is_stored THEN (SELECT coalesce(max(prediction_id), 0) FROM predictions)
        + row_number() OVER (PARTITION BY is_stored ORDER BY output_id) END AS prediction_id,
    CASE WHEN is_stored THEN coalesce(payload.predicted_class, 'unknown') END AS predicted_class,
    CASE WHEN is_stored THEN confidence END AS confidence,
    CASE WHEN run_id IS NOT NULL THEN if(last_failed, 'prediction_failed', 'processed') END AS file_status
FROM matched"""


# Example of a user-supplied Spark SQL query.
CONFIDENT_PREDICTIONS_BY_MODEL = """
SELECT p.model_version,
    count(*) AS prediction_count,
    count(DISTINCT p.run_id) AS run_count,
    count(flagged.file_id) AS flagged_count,
    count(failed.filename) AS with_error_count
FROM predictions p
JOIN run_files f ON f.file_id = p.file_id
JOIN runs r ON r.run_id = p.run_id
LEFT JOIN (SELECT /*+ REBALANCE */ DISTINCT run_id, file_id FROM review_flags) flagged
    ON flagged.run_id = p.run_id AND flagged.file_id = p.file_id
LEFT JOIN (SELECT /*+ REBALANCE */ DISTINCT run_id, filename FROM run_errors) failed
    ON failed.run_id = p.run_id AND failed.filename = f.filename
WHERE f.extension = ? AND p.confidence >= ? AND r.started_at >= ?
GROUP BY p.model_version"""


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query that counts PNG predictions per model with confidence >= 0.5 since April 2026."""
    parameters = [".png", 0.5, datetime(2026, 4, 1)]
    return history.run_sql(
        read_lineage(spark, data_dir), CONFIDENT_PREDICTIONS_BY_MODEL, parameters
    )


CONFIDENT_PREDICTIONS_BY_MODEL_SQL = """
SELECT model_version, count(*) AS prediction_count, count(DISTINCT p.run_id) AS run_count,
    count(*) FILTER (EXISTS (FROM review_flags WHERE run_id = p.run_id AND file_id = p.file_id)) AS flagged_count,
    count(*) FILTER (EXISTS (FROM run_errors e WHERE run_id = p.run_id AND e.filename = f.filename))
        AS with_error_count
FROM predictions p JOIN run_files f USING (file_id) JOIN runs ON runs.run_id = p.run_id
WHERE extension = '.png' AND confidence >= 0.5 AND started_at >= TIMESTAMP '2026-04-01'
GROUP BY model_version"""
