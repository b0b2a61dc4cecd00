"""Apply reviewer decisions to review flags.

A decision requires a label and a closed status, and applies only to a pending flag. If a flag has
several decisions, the earliest is applied, just as if they had been processed sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from leafline.functions.text import strip_to_null
from leafline.functions.times import floor_time
from leafline.operators.review_queue import pending
from leafline.schemas import CLOSED_STATUSES, DECISIONS, PENDING

APPLIED = "applied"


def refusal() -> Column:
    """Return a decision's rejection reason, ``blank_label`` or ``bad_status``, or null if it is valid."""
    has_closed_status = col("status").isin(*CLOSED_STATUSES).eqNullSafe(True)
    return when(strip_to_null("human_label").isNull(), "blank_label").when(
        ~has_closed_status, "bad_status"
    )


def select_earliest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the earliest valid decision per ``review_id``. Null timestamps sort last; ``decision_id`` breaks ties."""
    sort_key = struct(
        isnull("reviewed_at").alias("undated"),
        "reviewed_at",
        "decision_id",
        strip_to_null("human_label").alias("label"),
        "status",
    )
    earliest = (
        decisions.filter(refusal().isNull())
        .groupBy("review_id")
        .agg(F.min(sort_key).alias("winner"))
    )
    return earliest.select("review_id", "winner.*").drop("undated")


def build_flag_updates(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the new label, status and review time (truncated to seconds) for each flag the decisions close."""
    return _to_flag_updates(
        select_earliest_decisions(decisions).join(
            pending(flags), "review_id", "left_semi"
        )
    )


def validate_decisions(flags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate decisions and add the stripped ``label``, the ``outcome`` and ``times_sent``.

    The outcome is the first match among ``unknown_flag``, ``not_pending``, ``blank_label`` and
    ``bad_status``; otherwise it is ``applied`` or ``superseded``.
    """
    deduplicated = decisions.groupBy(*DECISIONS.columns).agg(
        count("*").alias("times_sent")
    )
    flag_states = flags.select(
        "review_id", col("status").eqNullSafe(PENDING).alias("is_open")
    )
    earliest = select_earliest_decisions(deduplicated).select(
        "review_id", "decision_id", lit(True).alias("won")
    )
    outcome = coalesce(
        when(isnull("is_open"), "unknown_flag").when(~col("is_open"), "not_pending"),
        refusal(),
        when(col("won"), APPLIED).otherwise("superseded"),
    )
    return (
        deduplicated.join(flag_states, "review_id", "left")
        .join(earliest, ["review_id", "decision_id"], "left")
        .select(
            *DECISIONS.columns,
            strip_to_null("human_label").alias("label"),
            outcome.alias("outcome"),
            "times_sent",
        )
    )


def get_applied_updates(validated_decisions: DataFrame) -> DataFrame:
    """Return the same updates as ``build_flag_updates``, given the output of ``validate_decisions``."""
    return _to_flag_updates(validated_decisions.filter(col("outcome") == APPLIED))


def _to_flag_updates(applied_decisions: DataFrame) -> DataFrame:
    reviewed_at = floor_time(col("reviewed_at")).alias("reviewed_at")
    return applied_decisions.select(
        "review_id", col("label").alias("human_label"), "status", reviewed_at
    )
