"""Run-level summary and audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import integrity, runs
from leafline.queries.sql_parts import NEWEST_RUN_FIRST
from leafline.schemas import ERRORS, FILES, PREDICTIONS, RUNS
from leafline.sources.tables import read_lineage, read_table, read_tables


def overview_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of runs, predictions and review flags."""
    return runs.overview_totals(read_lineage(spark, data_dir))


OVERVIEW_TOTALS_SQL = """
SELECT (SELECT count(*) FROM runs) AS total_runs, (SELECT count(*) FROM predictions) AS total_predictions,
    (SELECT count(*) FROM review_flags) AS total_review_flags"""


def run_level_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs, newest first, with actual file, prediction, error and low-confidence counts."""
    return runs.run_level_summaries(read_lineage(spark, data_dir))


RUN_LEVEL_SUMMARIES_SQL = f"""
SELECT *,
    (SELECT count(*) FROM run_files WHERE run_id = r.run_id) AS files_discovered,
    (SELECT count(*) FROM predictions WHERE run_id = r.run_id) AS predictions_generated,
    (SELECT count(*) FROM run_errors WHERE run_id = r.run_id) AS errors_logged,
    (SELECT count(*) FROM predictions WHERE run_id = r.run_id AND is_low_confidence) AS low_confidence_predictions
FROM runs r
ORDER BY {NEWEST_RUN_FIRST}"""


def latest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run with its prediction counts."""
    return runs.latest_run_summary(*read_tables(spark, data_dir, RUNS, PREDICTIONS))


LATEST_RUN_SUMMARY_SQL = f"""
SELECT * EXCLUDE (notes, files_discovered, errors_logged) FROM ({RUN_LEVEL_SUMMARIES_SQL} LIMIT 1)"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent runs with formatted display columns."""
    return runs.recent_runs(read_table(spark, data_dir, RUNS))


RECENT_RUNS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {NEWEST_RUN_FIRST})::INT AS position,
    coalesce(replace(strftime(started_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''), '—') AS started_text,
    coalesce(replace(strftime(finished_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''), '—') AS finished_text,
    coalesce(printf('%.2f%%', avg_confidence * 100), '—') AS avg_confidence_text
FROM runs
ORDER BY position LIMIT 20"""


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed file and logged error counts per run, plus a grand total row with a null ``run_id``."""
    return runs.failure_counts(*read_tables(spark, data_dir, RUNS, ERRORS))


FAILURE_COUNTS_SQL = """
SELECT run_id, coalesce(sum(failed_files), 0)::BIGINT AS failed_files, coalesce(sum(n), 0)::BIGINT AS errors_logged
FROM (FROM runs FULL JOIN (SELECT run_id, count(*) AS n FROM run_errors GROUP BY ALL) USING (run_id))
GROUP BY ROLLUP (run_id)"""


def run_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs whose recorded counters are inconsistent with each other or with their file records."""
    return integrity.audit_run_counters(*read_tables(spark, data_dir, RUNS, FILES))


RUN_COUNTER_AUDIT_SQL = """
WITH counted AS (
    SELECT *, successful_files + failed_files AS summed,
        (SELECT count(*) FROM run_files WHERE run_id = r.run_id) AS files,
        (SELECT count(*) FROM run_files WHERE run_id = r.run_id AND status = 'processed') AS processed
    FROM runs r
)
SELECT run_id, 'file_count' AS finding, total_files AS recorded, files AS expected
FROM counted WHERE total_files <> files
UNION ALL SELECT run_id, 'sum', total_files, summed FROM counted WHERE total_files <> summed
UNION ALL SELECT run_id, 'too_many_successes', successful_files, processed
FROM counted WHERE successful_files > processed
UNION ALL SELECT run_id, 'incomplete', NULL, NULL
FROM counted WHERE finished_at IS NULL OR total_files IS NULL OR summed IS NULL"""
