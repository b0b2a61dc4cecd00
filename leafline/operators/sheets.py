"""Validate the labelling sheets that reviewers have filled in.

Each line refers to an *item*: the pending flag with its ``review_id`` or, if that is null, an unflagged
low-confidence file in a run. Lines have no IDs or timestamps, so none takes precedence over another: a
decision is applied only if all valid lines for the item agree.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from leafline.functions.text import strip_to_null
from leafline.functions.times import time_literal
from leafline.operators.decisions import APPLIED, refusal
from leafline.operators.keyed import aggregate_by_key, union_all
from leafline.operators.ordering import with_row_number
from leafline.operators.review_queue import (
    LABELLING_SHEET,
    RUN_FILE_KEYS,
    get_latest_predictions,
    filter_unflagged,
)
from leafline.schemas import FLAGS, PENDING, Table

CONFLICT = "conflict"
MANUAL_FLAG_REASON = "labelled without a flag"

SHEET_LINES = Table(
    "sheet_lines",
    {**LABELLING_SHEET.columns, "outcome": "string", "suggested_label": "string"},
)


def filter_edited_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines that a reviewer has edited."""
    is_edited = isnotnull("human_label") | ~col("status").eqNullSafe(PENDING)
    return LABELLING_SHEET.conform(lines).filter(is_edited).distinct()


def validate_sheet_lines(
    lines: DataFrame, flags: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return ``SHEET_LINES`` rows whose outcome is the first match among ``unknown_flag``, ``not_pending``,
    ``not_listed``, ``blank_label``, ``bad_status`` and ``conflict``, or ``applied`` if none matches.
    """
    flag_states = flags.select(
        "review_id", col("status").eqNullSafe(PENDING).alias("is_open")
    )
    flag_lines = lines.filter("review_id IS NOT NULL").join(
        flag_states, "review_id", "left"
    )
    flag_error = when(isnull("is_open"), "unknown_flag").when(
        ~col("is_open"), "not_pending"
    )

    unflagged = filter_unflagged(
        get_latest_predictions(
            predictions.filter("is_low_confidence"), "predicted_class"
        ),
        flags,
    )
    unflagged = unflagged.withColumnRenamed("predicted_class", "suggested_label")
    file_lines = lines.filter("review_id IS NULL").join(
        unflagged, RUN_FILE_KEYS, "left"
    )
    file_error = when(isnull("prediction_id"), "not_listed")

    branches = [
        (flag_lines, flag_error, ["review_id"]),
        (file_lines, file_error, RUN_FILE_KEYS),
    ]
    validated = (
        _with_outcome(df.withColumn("refusal", coalesce(error, refusal())), keys)
        for df, error, keys in branches
    )
    return SHEET_LINES.conform(union_all(validated))


def _with_outcome(lines: DataFrame, keys: list[str]) -> DataFrame:
    decision = struct(strip_to_null("human_label"), "status")
    agreement = aggregate_by_key(
        lines.filter(isnull("refusal")),
        keys,
        (F.min(decision) == F.max(decision)).alias("agree"),
    )
    outcome = coalesce("refusal", when(col("agree"), APPLIED).otherwise(CONFLICT))
    return lines.join(agreement, keys, "left").withColumn("outcome", outcome)


def closed_flags(validated_lines: DataFrame, now: datetime) -> DataFrame:
    """Return the new label, status and review time for each flag with an applied decision."""
    return _extract_decisions(
        validated_lines.filter("review_id IS NOT NULL"), ["review_id"], now
    )


def build_manual_flags(
    validated_lines: DataFrame, last_review_id: int, now: datetime
) -> DataFrame:
    """Build a closed flag for each unflagged file with an applied decision, assigning IDs by file, then run."""
    decisions = _extract_decisions(
        validated_lines.filter("review_id IS NULL"),
        [*RUN_FILE_KEYS, "suggested_label"],
        now,
    )
    numbered = with_row_number(
        decisions, ["file_id", "run_id"], "review_id", after=last_review_id
    )
    return FLAGS.conform(
        numbered, reason=lit(MANUAL_FLAG_REASON), created_at="reviewed_at"
    )


def _extract_decisions(
    validated_lines: DataFrame, keys: list[str], now: datetime
) -> DataFrame:
    decisions = validated_lines.filter(col("outcome") == APPLIED).select(
        *keys, strip_to_null("human_label").alias("human_label"), "status"
    )
    return decisions.distinct().withColumn(
        "reviewed_at", time_literal(now.replace(microsecond=0))
    )
