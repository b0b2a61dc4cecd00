"""Daily time series. Dates are in UTC, and days without data are not filled in.

Window functions here run over daily aggregates, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    unix_date,
    zeroifnull,
)

from leafline.operators.classes import is_disease
from leafline.operators.tallies import (
    to_partial_aggregates,
    mean_confidence,
    aggregate_measures,
)
from leafline.sources.shared import materialize


def explode_following_days(date_col: str, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date from ``start_offset`` to ``end_offset`` days after ``date_col``, inclusive."""
    return explode(
        array(
            *(
                date_add(date_col, offset)
                for offset in range(start_offset, end_offset + 1)
            )
        )
    )


def count_daily_predictions(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count predictions per day and class; a null class forms its own group."""
    keys = [*group_cols, "prediction_date", "predicted_class"]
    return aggregate_measures(_get_dated_aggregates(predictions), *keys).select(
        *keys, "prediction_count"
    )


def low_confidence_trend(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the daily rate of low-confidence predictions."""
    rate = col("low_confidence_predictions") / col("prediction_count")
    return aggregate_measures(
        _get_dated_aggregates(predictions), *group_cols, "prediction_date"
    ).select(
        *group_cols,
        "prediction_date",
        col("prediction_count").alias("total_predictions"),
        "low_confidence_predictions",
        rate.alias("low_confidence_rate"),
        (rate * 100).alias("low_confidence_percent"),
    )


def daily_trends(predictions: DataFrame) -> DataFrame:
    """Compute counts and mean confidence per day and class, for a batch or streaming DataFrame."""
    keys = ["prediction_date", "predicted_class"]
    avg_confidence = mean_confidence().alias("avg_confidence")
    return aggregate_measures(_get_dated_aggregates(predictions), *keys).select(
        *keys, "prediction_count", "low_confidence_predictions", avg_confidence
    )


def compute_disease_alerts(
    predictions: DataFrame, baseline_days: int = 7, factor: int = 2, min_count: int = 10
) -> DataFrame:
    """Compare each disease's daily share with its share over the preceding ``baseline_days``, and alert on spikes.

    An alert requires at least ``min_count`` cases and a share at least ``factor`` times the baseline. Shares
    are compared by cross-multiplying their counts, so rounding error cannot hide an exact doubling.
    """
    daily_counts = materialize(
        count_daily_predictions(predictions.dropna(subset="predicted_class"))
    )
    epoch_day = unix_date("prediction_date")
    baseline_window = Window.orderBy(epoch_day).rangeBetween(-baseline_days, -1)
    daily_totals = (
        daily_counts.groupBy("prediction_date")
        .agg(F.sum("prediction_count").alias("total"))
        .withColumn("total_before", F.sum("total").over(baseline_window))
    )
    cases = col("prediction_count")
    baseline_cases = zeroifnull(
        F.sum(cases).over(baseline_window.partitionBy("predicted_class"))
    )
    decimal_type = "decimal(19,0)"
    is_spike = cases.cast(decimal_type) * col("total_before") >= (
        factor * col("before")
    ).cast(decimal_type) * col("total")
    return (
        daily_counts.filter(is_disease())
        .withColumn("before", baseline_cases)
        .join(daily_totals, "prediction_date")
        .select(
            "prediction_date",
            "predicted_class",
            cases,
            (cases / col("total")).alias("share"),
            (col("before") / col("total_before")).alias("baseline_share"),
            ((cases >= min_count) & is_spike).eqNullSafe(True).alias("is_alert"),
        )
    )


def _get_dated_aggregates(predictions: DataFrame) -> DataFrame:
    return to_partial_aggregates(predictions).filter(isnotnull("prediction_date"))
