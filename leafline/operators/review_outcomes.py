"""Human review metrics: corrected labels, confusion matrix, backlog and wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, lit, when

from leafline.functions.text import normalize_label
from leafline.functions.times import MICROS_PER_SECOND, micros_between
from leafline.operators.keyed import latest, aggregate_by_key, sum_by_key, union_all
from leafline.operators.ordering import exact_median
from leafline.schemas import CLOSED_STATUSES, REVIEWED, Lineage


def get_labelled_flags(flags_df: DataFrame) -> DataFrame:
    """Return the reviewed flags that have a human label, with the suggested and human labels normalized."""
    normalized_labels = {
        name: normalize_label(name) for name in ("suggested_label", "human_label")
    }
    return (
        flags_df.filter(col("status") == REVIEWED)
        .withColumns(normalized_labels)
        .filter(isnotnull("human_label"))
    )


def get_latest_human_labels(flags_df: DataFrame) -> DataFrame:
    """Return the latest ``human_label`` for each ``file_id`` labelled in review."""
    latest_label = latest(["reviewed_at", "review_id"], "human_label")["human_label"]
    return (
        get_labelled_flags(flags_df)
        .groupBy("file_id")
        .agg(latest_label.alias("human_label"))
    )


def corrected_labels(lineage: Lineage) -> DataFrame:
    """Return each file's final label: the latest human label, falling back to the latest prediction."""
    latest_class = latest(["processed_at", "prediction_id"], "predicted_class")[
        "predicted_class"
    ]
    label_source = (
        when(isnotnull("human_label"), "human")
        .when(isnotnull("predicted_class"), "model")
        .otherwise("none")
    )
    return (
        lineage.files.select("file_id")
        .join(
            lineage.predictions.groupBy("file_id").agg(
                latest_class.alias("predicted_class")
            ),
            "file_id",
            "left",
        )
        .join(get_latest_human_labels(lineage.flags), "file_id", "left")
        .withColumns(
            {
                "final_label": coalesce("human_label", "predicted_class"),
                "label_source": label_source,
            }
        )
    )


def review_confusion(flags_df: DataFrame) -> DataFrame:
    """Build a confusion matrix of suggested and human labels. On the diagonal, the shares are precision and recall."""
    labelled_df = get_labelled_flags(flags_df).filter(isnotnull("suggested_label"))
    pair_counts_df = labelled_df.groupBy("suggested_label", "human_label").agg(
        count("*").alias("flag_count")
    )
    confusion_df = pair_counts_df
    for label_col, share_col in (
        ("suggested_label", "share_of_suggested"),
        ("human_label", "share_of_human"),
    ):
        totals_df = aggregate_by_key(
            pair_counts_df, [label_col], F.sum("flag_count").alias("total")
        )
        confusion_df = confusion_df.join(totals_df, label_col).withColumn(
            share_col, col("flag_count") / col("total")
        )
        confusion_df = confusion_df.drop("total")
    return confusion_df.select(
        *pair_counts_df.columns, "share_of_suggested", "share_of_human"
    )


def review_backlog(flags_df: DataFrame) -> DataFrame:
    """Compute daily opened and closed flag counts, the end-of-day backlog and the median wait of closed flags.

    A flag whose ``reviewed_at`` precedes its ``created_at`` is treated as closed at creation.
    """
    is_closed = col("status").isin(*CLOSED_STATUSES) & isnotnull("reviewed_at")
    closed_at = greatest("reviewed_at", "created_at")
    dated_df = flags_df.filter(isnotnull("created_at"))
    opened_df = dated_df.select(
        col("created_at").cast("date").alias("review_date"), lit(1).alias("opened")
    )
    closed_df = dated_df.filter(is_closed).select(
        closed_at.cast("date").alias("review_date"),
        lit(1).alias("closed"),
        micros_between(col("created_at"), closed_at).alias("wait"),
    )
    daily_df = sum_by_key(union_all([opened_df, closed_df.drop("wait")]), "review_date")
    # An unpartitioned window is safe here because its input has only one row per day.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("review_date"))
    return (
        daily_df.join(
            exact_median(closed_df, "review_date", "wait"), "review_date", "left"
        )
        .withColumns(
            {
                "backlog": backlog,
                "median_wait_hours": col("median") / (3600 * MICROS_PER_SECOND),
            }
        )
        .drop("median")
    )
