"""Queries and jobs for the human review workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import review_outcomes, review_queue
from leafline.operators.review_queue import LABELLING_SHEET
from leafline.plans import review
from leafline.queries.sql_parts import label, strip_whitespace
from leafline.queries.workspace import (
    create_outputs_dir,
    create_store,
    create_store_with_tables,
)
from leafline.schemas import DECISIONS, FILES, FLAGS, PREDICTIONS
from leafline.sources import exports
from leafline.sources.tables import empty_table, read_lineage, read_table, read_tables


def recent_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most recent review flags per status, with filenames."""
    return review_queue.get_recent_review_queue(
        *read_tables(spark, data_dir, FLAGS, FILES)
    )


RECENT_REVIEW_QUEUE_SQL = """
SELECT review_id,
    row_number() OVER (PARTITION BY r.status ORDER BY created_at DESC NULLS LAST, review_id DESC)::INT AS position,
    r.run_id, file_id, filename, reason, suggested_label, human_label, r.status, created_at, reviewed_at
FROM review_flags r LEFT JOIN run_files USING (file_id) WHERE r.status IS NOT NULL QUALIFY position <= 25
ORDER BY r.status, position"""


def pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pending review flags with filenames and predictions, newest first."""
    return review_queue.pending_reviews(read_lineage(spark, data_dir))


PENDING_REVIEWS_SQL = """
SELECT review_id, prediction_id, r.run_id, r.file_id, filename, predicted_class, confidence, reason,
    suggested_label, human_label, r.status, created_at, reviewed_at
FROM review_flags r
LEFT JOIN predictions USING (run_id, file_id) LEFT JOIN run_files f ON f.file_id = r.file_id
WHERE r.status = 'pending'
ORDER BY created_at DESC NULLS LAST, review_id DESC, prediction_id DESC"""


def unflagged_low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-confidence predictions that have no review flag, newest first."""
    return review_queue.unflagged_low_confidence(read_lineage(spark, data_dir))


UNFLAGGED_LOW_CONFIDENCE_SQL = """
SELECT prediction_id, p.run_id, p.file_id, filename, predicted_class, confidence, p.processed_at
FROM predictions p ANTI JOIN review_flags USING (run_id, file_id) LEFT JOIN run_files f ON f.file_id = p.file_id
WHERE is_low_confidence
ORDER BY p.processed_at DESC NULLS LAST, prediction_id DESC"""


def review_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelling sheet to CSV and read it back."""
    destination = f"{create_outputs_dir(spark)}/review_template.csv"
    if not review.export_labelling_sheet(read_lineage(spark, data_dir), destination):
        return empty_table(spark, LABELLING_SHEET)
    return exports.read_csv(spark, destination, LABELLING_SHEET.schema)


REVIEW_TEMPLATE_SQL = f"""
WITH queue AS ({PENDING_REVIEWS_SQL}),
missed AS (SELECT *, 'pending' AS status FROM ({UNFLAGGED_LOW_CONFIDENCE_SQL}) WHERE NOT EXISTS (FROM queue))
SELECT review_id, nullif(run_id, '') AS run_id, file_id, nullif(filename, '') AS filename,
    nullif(predicted_class, '') AS predicted_class, confidence, nullif(human_label, '') AS human_label, status
FROM (FROM queue UNION ALL BY NAME FROM missed)"""


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the submitted decisions into a copy of the review flags table and return the updated table."""
    store = create_store_with_tables(spark, data_dir, FLAGS)
    review.apply_decisions(store, read_table(spark, data_dir, DECISIONS))
    return store.read(FLAGS)


APPLY_REVIEW_DECISIONS_SQL = f"""
WITH winners AS (
    SELECT DISTINCT ON (review_id) review_id, {strip_whitespace("d.human_label")} AS human_label, d.status,
        date_trunc('second', d.reviewed_at) AS reviewed_at
    FROM review_decisions d JOIN review_flags f USING (review_id)
    WHERE d.status IN ('reviewed', 'rejected') AND {strip_whitespace("d.human_label")} <> '' AND f.status = 'pending'
    ORDER BY d.reviewed_at NULLS LAST, decision_id
)
SELECT f.* REPLACE (w.human_label AS human_label, w.status AS status, w.reviewed_at AS reviewed_at)
FROM review_flags f JOIN winners w USING (review_id)
UNION ALL FROM review_flags ANTI JOIN winners USING (review_id)"""


def backfill_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the review flags table using the current threshold and return the new flags."""
    store = create_store_with_tables(spark, data_dir, FLAGS)
    new_flags = review.backfill_flags(store, read_table(spark, data_dir, PREDICTIONS))
    columns = [
        "review_id",
        "prediction_id",
        "run_id",
        "file_id",
        "reason",
        "suggested_label",
        "status",
        "created_at",
    ]
    return new_flags.select(columns)


BACKFILL_REVIEW_FLAGS_SQL = """
WITH missed AS (
    SELECT DISTINCT ON (run_id, file_id) * FROM predictions ANTI JOIN review_flags USING (run_id, file_id)
    WHERE confidence < 0.6 ORDER BY prediction_id DESC
)
SELECT (SELECT coalesce(max(review_id), 0) FROM review_flags) + row_number() OVER (ORDER BY prediction_id)
        AS review_id,
    prediction_id, run_id, file_id, printf('low confidence (%.4f < 0.6000)', confidence) AS reason,
    predicted_class AS suggested_label, 'pending' AS status
FROM missed"""


def corrected_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of final labels per file, preferring human labels over model predictions."""
    return review.publish_corrected_labels(
        read_lineage(spark, data_dir), create_store(spark)
    )


CORRECTED_LABELS_SQL = f"""
WITH labels AS (
    SELECT file_id,
        (SELECT first(predicted_class ORDER BY processed_at DESC NULLS LAST, prediction_id DESC)
            FROM predictions WHERE file_id = f.file_id) AS predicted_class,
        (SELECT any_value({label("human_label")} ORDER BY reviewed_at DESC NULLS LAST, review_id DESC)
            FROM review_flags WHERE file_id = f.file_id AND status = 'reviewed') AS human_label
    FROM run_files f
)
SELECT *, coalesce(human_label, predicted_class) AS final_label,
    CASE WHEN final_label IS NULL THEN 'none' WHEN human_label IS NULL THEN 'model' ELSE 'human' END AS label_source
FROM labels"""


def review_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of suggested labels against human labels."""
    return review_outcomes.review_confusion(read_table(spark, data_dir, FLAGS))


REVIEW_CONFUSION_SQL = f"""
WITH pairs AS (
    SELECT {label("suggested_label")} AS suggested_label, {label("human_label")} AS human_label
    FROM review_flags WHERE status = 'reviewed'
)
SELECT suggested_label, human_label, count(*) AS flag_count,
    count(*) / sum(count(*)) OVER (PARTITION BY suggested_label) AS share_of_suggested,
    count(*) / sum(count(*)) OVER (PARTITION BY human_label) AS share_of_human
FROM pairs WHERE suggested_label IS NOT NULL AND human_label IS NOT NULL GROUP BY suggested_label, human_label"""


def review_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opened and closed flag counts, running backlog and median wait time per day."""
    return review_outcomes.review_backlog(read_table(spark, data_dir, FLAGS))


REVIEW_BACKLOG_DAILY_SQL = """
WITH events AS (
    SELECT created_at AS happened, NULL AS hours FROM review_flags WHERE created_at IS NOT NULL
    UNION ALL
    SELECT greatest(reviewed_at, created_at) AS closed_at, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9
    FROM review_flags
    WHERE status IN ('reviewed', 'rejected') AND created_at IS NOT NULL AND reviewed_at IS NOT NULL
),
days AS (
    SELECT happened::DATE AS review_date, count(*) - count(hours) AS opened, count(hours) AS closed,
        median(hours) AS median_wait_hours
    FROM events GROUP BY review_date
)
SELECT review_date, opened, closed, (sum(opened - closed) OVER (ORDER BY review_date))::BIGINT AS backlog,
    median_wait_hours
FROM days"""
