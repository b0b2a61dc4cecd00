"""Queries for the human review queue and for predictions that are missing from it.

Flags join to predictions on run and file, so other runs of the same file never match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from leafline.functions.confidence import is_low_confidence
from leafline.functions.times import time_literal
from leafline.operators.keyed import (
    latest,
    aggregate_by_key,
    top_n_per_group,
    union_all,
    with_filename,
)
from leafline.operators.lineage import to_pending_flags
from leafline.operators.ordering import with_row_number
from leafline.operators.predictions import sort_newest_first
from leafline.schemas import FLAGS, PENDING, Lineage, Table
from leafline.sources.shared import as_table, materialize

QUEUE_PAGE_SIZE = 25
RUN_FILE_KEYS = ["run_id", "file_id"]

LABELLING_SHEET = Table(
    "labelling_sheet",
    {
        "review_id": "bigint",
        "run_id": "string",
        "file_id": "bigint",
        "filename": "string",
        "predicted_class": "string",
        "confidence": "double",
        "human_label": "string",
        "status": "string",
    },
)

_FLAG_DETAIL_COLUMNS = [
    name for name in FLAGS.columns if name not in ("review_id", *RUN_FILE_KEYS)
]


def pending(flags: DataFrame) -> DataFrame:
    """Return the flags awaiting a decision. The status must match ``PENDING`` exactly."""
    return flags.filter(col("status") == PENDING)


def get_queue_sort_order() -> list[Column]:
    """Return the queue's sort order: newest first, with null timestamps last."""
    return [desc("created_at"), desc("review_id")]


def get_recent_review_queue(
    flags: DataFrame,
    files: DataFrame,
    limit: int = QUEUE_PAGE_SIZE,
    status: str | None = None,
) -> DataFrame:
    """Return the newest flags for ``status``, or for each status, with their ``position`` and filename."""
    filtered_flags = flags.filter(
        col("status").isNotNull() if status is None else col("status") == status
    )
    page = top_n_per_group(filtered_flags, ["status"], get_queue_sort_order(), limit)
    # Tell Spark how small the page is, so it filters the files during the scan instead of shuffling them all.
    page = as_table(page) if status is None else page.limit(limit)
    page_with_filenames = with_filename(
        page, files.join(page.select("file_id"), "file_id", "left_semi")
    )
    result = page_with_filenames.select(
        "review_id", "position", *RUN_FILE_KEYS, "filename", *_FLAG_DETAIL_COLUMNS
    )
    return result.orderBy("status", "position")


def pending_reviews(lineage: Lineage) -> DataFrame:
    """Return pending flags left-joined to their predictions, newest first."""
    pending_flags = pending(lineage.flags)
    predictions = lineage.predictions.select(
        *RUN_FILE_KEYS, "prediction_id", "predicted_class", "confidence"
    )
    # Spark cannot split skewed partitions on the right of a left join, so use an inner join plus an anti join.
    matched = materialize(pending_flags.join(predictions, RUN_FILE_KEYS))
    unmatched = pending_flags.join(
        matched.select("review_id").distinct(), "review_id", "left_anti"
    )
    output_cols = [
        "review_id",
        "prediction_id",
        *RUN_FILE_KEYS,
        "filename",
        "predicted_class",
        "confidence",
    ]
    return (
        with_filename(union_all([matched, unmatched]), lineage.whole.files)
        .select(*output_cols, *_FLAG_DETAIL_COLUMNS)
        .orderBy(*get_queue_sort_order(), desc("prediction_id"))
    )


def filter_unflagged(predictions: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the predictions that have no flag of any status."""
    return predictions.join(
        aggregate_by_key(flags, RUN_FILE_KEYS), RUN_FILE_KEYS, "left_anti"
    )


def unflagged_low_confidence(lineage: Lineage) -> DataFrame:
    """Return low-confidence predictions that were never flagged for review, newest first."""
    unflagged = filter_unflagged(
        lineage.predictions.filter("is_low_confidence"), lineage.flags
    )
    output_cols = [
        "prediction_id",
        *RUN_FILE_KEYS,
        "filename",
        "predicted_class",
        "confidence",
        "processed_at",
    ]
    return sort_newest_first(
        with_filename(unflagged, lineage.whole.files).select(output_cols)
    )


def labelling_sheet(lineage: Lineage) -> DataFrame | None:
    """Return pending reviews to label, falling back to unflagged low-confidence predictions, then to ``None``."""
    if not pending(lineage.flags).isEmpty():
        return LABELLING_SHEET.conform(pending_reviews(lineage))
    unflagged = unflagged_low_confidence(lineage)
    defaults = {
        "review_id": lit(None),
        "human_label": lit(None),
        "status": lit(PENDING),
    }
    return (
        None
        if unflagged.isEmpty()
        else LABELLING_SHEET.conform(unflagged.withColumns(defaults))
    )


def get_latest_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return ``prediction_id`` and ``columns`` of the most recently stored prediction per run and file."""
    latest_prediction = latest(["prediction_id"], *columns).alias("last")
    return aggregate_by_key(predictions, RUN_FILE_KEYS, latest_prediction).select(
        *RUN_FILE_KEYS, "last.*"
    )


def with_latest_prediction(
    flags: DataFrame, predictions: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from each flag's latest prediction; null if it has no prediction."""
    flagged = predictions.join(
        aggregate_by_key(flags, RUN_FILE_KEYS), RUN_FILE_KEYS, "left_semi"
    )
    return flags.join(get_latest_predictions(flagged, *columns), RUN_FILE_KEYS, "left")


def build_missing_flags(
    predictions: DataFrame,
    flags: DataFrame,
    threshold: float,
    last_review_id: int,
    now: datetime,
) -> DataFrame:
    """Build flags to backfill for unflagged predictions below ``threshold``, each with its ``prediction_id``."""
    low_confidence = predictions.filter(is_low_confidence(col("confidence"), threshold))
    unflagged = filter_unflagged(
        get_latest_predictions(low_confidence, "predicted_class", "confidence"), flags
    )
    numbered = with_row_number(
        unflagged, ["prediction_id"], "review_id", after=last_review_id
    )
    return to_pending_flags(numbered, threshold, time_literal(now))
