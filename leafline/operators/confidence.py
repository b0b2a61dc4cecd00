"""Model confidence statistics and their impact on the review workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from leafline.functions.confidence import is_low_confidence
from leafline.functions.numbers import ratio_or_zero
from leafline.operators.keyed import latest, aggregate_by_key, with_grand_total
from leafline.operators.tallies import (
    HISTOGRAM_BINS,
    mean_confidence,
    aggregate_measures,
    with_confidence_bin,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def average_confidence_by_class(predictions: DataFrame) -> DataFrame:
    """Return the mean of the non-null confidences and the total prediction count for each class."""
    class_measures = aggregate_measures(
        predictions.dropna(subset="predicted_class"), "predicted_class"
    )
    return class_measures.select(
        "predicted_class", mean_confidence().alias("avg_confidence"), "prediction_count"
    )


def low_confidence_rate(predictions: DataFrame) -> DataFrame:
    """Return the low-confidence rate and mean confidence per run, plus a grand total with a null ``run_id``.

    Uses the stored ``is_low_confidence`` value, which reflects the threshold at scoring time, not the current one.
    """
    return with_grand_total(aggregate_measures(predictions, "run_id")).select(
        "run_id",
        col("prediction_count").alias("total_predictions"),
        "low_confidence_predictions",
        ratio_or_zero("low_confidence_predictions", "prediction_count").alias(
            "low_confidence_rate"
        ),
        zeroifnull(mean_confidence()).alias("mean_confidence"),
    )


def confidence_histogram(
    predictions: DataFrame, bins: int = HISTOGRAM_BINS, by: Sequence[str] = ()
) -> DataFrame:
    """Count predictions per class in equal-width bins from 0 to 1, excluding null and out-of-range confidences."""
    return (
        aggregate_measures(
            with_confidence_bin(predictions, bins), *by, "predicted_class", "bin"
        )
        .filter(isnotnull("bin"))
        .withColumns(
            {"lower_edge": (col("bin") - 1) / bins, "upper_edge": col("bin") / bins}
        )
        .select(
            *by,
            "predicted_class",
            "bin",
            "lower_edge",
            "upper_edge",
            "prediction_count",
        )
    )


def confidence_quantiles(
    predictions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``QUANTILES`` per model version and class, using sketches that merge across tasks."""
    percentiles = percentile_approx(
        "confidence", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        predictions.filter(col("confidence").isNotNull())
        .groupBy("model_version", "predicted_class")
        .agg(
            count("*").alias("n"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def threshold_sweep(
    predictions: DataFrame, percents: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Count the predictions that each candidate threshold would send to review, per model version.

    ``newly_flagged`` excludes those already marked as low confidence. All thresholds are counted in
    one aggregation, which avoids duplicating each prediction per threshold.
    """

    def count_below_threshold(percent: int) -> Column:
        flagged_count = count_if(is_low_confidence(col("confidence"), percent / 100))
        return struct(
            lit(percent).alias("threshold_percent"), flagged_count.alias("below")
        )

    marked_low = col("is_low_confidence").eqNullSafe(True).alias("marked_low")
    return (
        predictions.filter(col("confidence").isNotNull())
        .groupBy("model_version", marked_low)
        .agg(
            count("*").alias("rows"),
            array(*map(count_below_threshold, percents)).alias("outcomes"),
        )
        .select("model_version", "marked_low", "rows", inline("outcomes"))
        .groupBy("model_version", "threshold_percent")
        .agg(
            F.sum("rows").alias("scored"),
            F.sum("below").alias("flagged"),
            (F.sum("below") / F.sum("rows")).alias("flagged_rate"),
            F.sum(when(col("marked_low"), 0).otherwise(col("below"))).alias(
                "newly_flagged"
            ),
        )
    )


def compare_model_versions(predictions: DataFrame) -> DataFrame:
    """Measure agreement between the latest predictions of each pair of model versions on the files both scored.

    Most files are scored only once and are filtered out first. The rest are deduplicated to one prediction
    per version, so a file counts at most once per version pair, however often it was scored.
    """
    rescored_files = aggregate_by_key(
        predictions, ["file_id"], count("*").alias("times")
    ).filter("times > 1")
    comparable = predictions.dropna(subset=["model_version", "predicted_class"]).join(
        rescored_files, "file_id", "left_semi"
    )
    latest_prediction = latest(
        ["processed_at", "prediction_id"], "predicted_class", "confidence"
    )
    latest_by_version = aggregate_by_key(
        comparable, ["file_id", "model_version"], latest_prediction.alias("answer")
    )
    agreement_count = count_if(col("a.predicted_class") == col("b.predicted_class"))
    return (
        latest_by_version.toDF("file_id", "version_a", "a")
        .join(latest_by_version.toDF("file_id", "version_b", "b"), "file_id")
        .filter(col("version_a") < col("version_b"))
        .groupBy("version_a", "version_b")
        .agg(
            count("*").alias("shared_files"),
            agreement_count.alias("agreeing_files"),
            (agreement_count / count("*")).alias("agreement_rate"),
            avg(F.abs(col("a.confidence") - col("b.confidence"))).alias(
                "mean_confidence_gap"
            ),
        )
    )
