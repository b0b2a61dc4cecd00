"""Queries over file records and processing failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import files
from leafline.queries.sql_parts import strip_whitespace
from leafline.queries.workspace import create_outputs_dir
from leafline.schemas import ERRORS, FILES
from leafline.sources import exports
from leafline.sources.tables import read_lineage, read_table


def file_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file record with a summary of its run, predictions, review flags and errors."""
    return files.file_audit_trail(read_lineage(spark, data_dir))


FILE_AUDIT_TRAIL_SQL = """
SELECT file_id, run_id, filename, status,
    (SELECT started_at FROM runs WHERE run_id = f.run_id) AS run_started_at,
    (SELECT count(*) FROM predictions WHERE file_id = f.file_id) AS prediction_count,
    (SELECT count(*) FROM review_flags WHERE file_id = f.file_id) AS flag_count,
    (SELECT last(predicted_class ORDER BY prediction_id) FROM predictions WHERE file_id = f.file_id) AS last_class,
    (SELECT last(status ORDER BY review_id) FROM review_flags WHERE file_id = f.file_id) AS last_flag_status,
    (SELECT count(*) FROM run_errors WHERE run_id = f.run_id AND filename = f.filename) AS name_error_count
FROM run_files f"""


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths whose latest attempt failed, so they can be retried."""
    return files.retry_candidates(read_table(spark, data_dir, FILES))


RETRY_CANDIDATES_SQL = """
WITH attempts AS (
    SELECT *, bool_and(coalesce(status IN ('validation_failed', 'prediction_failed'), false))
        OVER (PARTITION BY original_path ORDER BY file_id DESC) AS failing_since
    FROM run_files WHERE original_path IS NOT NULL
)
SELECT original_path, max(file_id) AS last_file_id, last(run_id ORDER BY file_id) AS last_run_id,
    last(status ORDER BY file_id) AS last_status, count(*) AS attempts,
    count(*) FILTER (failing_since) AS failures_in_a_row
FROM attempts GROUP BY original_path HAVING failures_in_a_row > 0"""


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the file count, total bytes, failure rate and median processing latency per day."""
    return files.compute_daily_throughput(read_table(spark, data_dir, FILES))


DAILY_THROUGHPUT_SQL = """
SELECT discovered_at::DATE AS discovery_date, count(*) AS file_count,
    coalesce(sum(file_size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (status IN ('validation_failed', 'prediction_failed')) / count(*) AS failure_rate,
    median(epoch_us(processed_at) - epoch_us(discovered_at)) / 1e6 AS median_seconds
FROM run_files WHERE discovered_at IS NOT NULL GROUP BY ALL"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the error log by stage and error type."""
    return files.summarize_errors(read_table(spark, data_dir, ERRORS))


ERROR_BREAKDOWN_SQL = f"""
SELECT stage, nullif({strip_whitespace("split_part(error_message, ':', 1)")}, '') AS kind, count(*) AS error_count,
    count(DISTINCT run_id) AS run_count, count(DISTINCT filename) AS filename_count,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM run_errors GROUP BY stage, kind"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the error log to CSV and read it back, preserving special characters in messages."""
    destination = f"{create_outputs_dir(spark)}/{ERRORS.name}.csv"
    exports.export_table(read_table(spark, data_dir, ERRORS), destination)
    return exports.read_csv(spark, destination, ERRORS.schema)


EXPORT_CSV_SQL = """
SELECT error_id, nullif(run_id, '') AS run_id, nullif(filename, '') AS filename, nullif(stage, '') AS stage,
    nullif(error_message, '') AS error_message, created_at
FROM run_errors"""


def approx_distinct_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct filenames per day and over a trailing seven-day window."""
    return files.distinct_filenames(read_table(spark, data_dir, FILES))


def frequent_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filenames that account for at least 0.2% of attempts and so often collide when moved."""
    frequent = files.frequent_filenames(read_table(spark, data_dir, FILES))
    return frequent.withColumnRenamed("count", "estimated_count")


FREQUENT_FILENAMES_SQL = """
SELECT filename, count(*) AS estimated_count FROM run_files WHERE filename IS NOT NULL
GROUP BY filename HAVING count(*) * 500 >= (SELECT count(filename) FROM run_files)"""
