"""Build the five charts in each run's report.

Spark aggregates a run's predictions to one point per class and bin or day. Only those points are collected
and rendered, so a chart's cost scales with the number of classes and days, not with the size of the run.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    lit,
    row_number,
    struct,
    substring_index,
    unix_date,
)

from leafline.functions.chart_html import Point, render_chart_page
from leafline.models.classifiers import KEYWORD_RULES
from leafline.operators import classes, confidence, trends
from leafline.operators.keyed import union_all
from leafline.sources.shared import repartition_across_cores

NO_CLASS = "(no class)"

_KNOWN_CLASSES = tuple(rule.predicted_class for rule in KEYWORD_RULES)


class Chart(NamedTuple):
    """Chart settings. ``series`` lists the series with assigned colours, in order; ``lines`` selects lines over bars."""

    title: str
    series: tuple[str, ...]
    lines: bool


CHARTS = {
    "class_counts": Chart("Predictions per disease", ("predictions",), lines=False),
    "confidence_histogram": Chart(
        "Predictions by confidence", _KNOWN_CLASSES, lines=False
    ),
    "prediction_timeline": Chart("Predictions per day", _KNOWN_CLASSES, lines=True),
    "low_confidence_trend": Chart(
        "Percent of predictions with low confidence", ("percent",), lines=True
    ),
    "healthy_vs_diseased": Chart(
        "Percent healthy and diseased", ("percent",), lines=False
    ),
}


def build_chart_points(predictions: DataFrame) -> DataFrame:
    """Return the chart points for every run: ``run_id``, ``chart``, ``x``, ``label``, ``series``, ``value``."""

    def to_points(
        df: DataFrame,
        chart: str,
        x: Column,
        label: Column,
        series: Column,
        value: Column,
    ) -> DataFrame:
        columns = x.cast("bigint"), label.cast("string"), series, value.cast("double")
        return df.select("run_id", lit(chart), *columns).toDF(
            "run_id", "chart", *Point._fields
        )

    class_name = col("predicted_class")
    day = col("prediction_date")
    count = col("prediction_count")
    class_series = coalesce(class_name, lit(NO_CLASS))
    total_series = lit("predictions")
    percent_series = lit("percent")
    bin_label = format_string("%.2f to %.2f", "lower_edge", "upper_edge")

    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(classes.most_frequent_first())
    )
    diseases = classes.disease_counts(predictions, ["run_id"])
    health_split = classes.health_split(predictions, ["run_id"]).dropna()
    health_shares = health_split.unpivot(
        "run_id", ["healthy_share", "diseased_share"], "side", "share"
    )
    category = substring_index("side", "_", 1)
    histogram = confidence.confidence_histogram(predictions, by=["run_id"])
    timeline = trends.count_daily_predictions(predictions, ["run_id"])
    trend = trends.low_confidence_trend(predictions, ["run_id"])
    chart_dfs = [
        to_points(
            diseases, "class_counts", rank, class_name, total_series, col("count")
        ),
        to_points(
            histogram,
            "confidence_histogram",
            col("bin"),
            bin_label,
            class_series,
            count,
        ),
        to_points(
            timeline, "prediction_timeline", unix_date(day), day, class_series, count
        ),
        to_points(
            trend,
            "low_confidence_trend",
            unix_date(day),
            day,
            percent_series,
            col("low_confidence_percent"),
        ),
        to_points(
            health_shares,
            "healthy_vs_diseased",
            category == "diseased",
            category,
            percent_series,
            col("share") * 100,
        ),
    ]
    return (
        union_all(chart_dfs)
        .groupBy("run_id", "chart", "x", "label", "series")
        .agg(F.sum("value").alias("value"))
    )


def render_run_charts(run_ids: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return ``point_count`` and ``html`` for each chart of each run in ``run_ids``. Empty charts show a no-data message."""

    def render_batch(
        runs: pa.Array, chart_names: pa.Array, points: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _render_chart,
                runs.to_pylist(),
                chart_names.to_pylist(),
                points.to_pylist(),
            ),
            pa.string(),
        )

    run_charts = run_ids.select("run_id", explode(lit(list(CHARTS))).alias("chart"))
    return (
        repartition_across_cores(run_charts, "run_id", "chart")
        .join(build_chart_points(predictions), ["run_id", "chart"], "left")
        .groupBy("run_id", "chart")
        .agg(
            F.count("x").alias("point_count"),
            collect_list(struct(*Point._fields)).alias("points"),
        )
        .withColumn(
            "html", arrow_udf(render_batch, "string")("run_id", "chart", "points")
        )
        .drop("points")
    )


def _render_chart(run_id: str, name: str, points: list[dict]) -> str:
    chart = CHARTS[name]
    valid_points = [Point(**point) for point in points if point["x"] is not None]
    return render_chart_page(
        f"{chart.title}: {run_id}", valid_points, chart.series, lines=chart.lines
    )
