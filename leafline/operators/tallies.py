"""Additive partial aggregates (counts and sums) of predictions.

The class, confidence and trend statistics are built on these. Each therefore accepts either raw
predictions or the output of ``pre_aggregate``, so a job that needs several scans the predictions only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from leafline.functions.confidence import confidence_bin

HISTOGRAM_BINS = 20

# SQL expression for a single prediction's contribution to each measure.
_MEASURES = {
    "prediction_count": "1",
    "low_confidence_predictions": "if(is_low_confidence, 1, 0)",
    "confidence_count": "if(confidence IS NULL, 0, 1)",
    "confidence_sum": "confidence",
}


def to_partial_aggregates(predictions: DataFrame) -> DataFrame:
    """Add the measure columns and UTC ``prediction_date`` to each row. Pre-aggregated input is returned unchanged."""
    if _is_pre_aggregated(predictions):
        return predictions
    measure_exprs = (f"{expr} AS {name}" for name, expr in _MEASURES.items())
    return predictions.selectExpr(
        "*", "CAST(processed_at AS date) AS prediction_date", *measure_exprs
    )


def aggregate_measures(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum all measures by ``group_cols``. Spark prunes any that are unused downstream."""
    return (
        to_partial_aggregates(predictions)
        .groupBy(*group_cols)
        .sum(*_MEASURES)
        .toDF(*group_cols, *_MEASURES)
    )


def with_confidence_bin(
    predictions: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Add the histogram ``bin`` for confidences in [0, 1]; null for any other value."""
    if not _is_pre_aggregated(predictions):
        confidence = col("confidence")
        return predictions.withColumn(
            "bin", when(confidence.between(0, 1), confidence_bin(confidence, bins))
        )
    if bins != HISTOGRAM_BINS:
        raise ValueError(
            f"Condensed predictions have {HISTOGRAM_BINS} bins, not {bins}"
        )
    return predictions


def pre_aggregate(predictions: DataFrame) -> DataFrame:
    """Aggregate by run, class, day and bin: the finest grain any report needs, however large a run is."""
    return aggregate_measures(
        with_confidence_bin(predictions),
        "run_id",
        "predicted_class",
        "prediction_date",
        "bin",
    )


def mean_confidence() -> Column:
    """Return the mean of an aggregate row's non-null confidences; null if it has none."""
    return try_divide("confidence_sum", "confidence_count")


def _is_pre_aggregated(df: DataFrame) -> bool:
    return _MEASURES.keys() <= set(df.columns)
