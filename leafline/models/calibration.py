"""Confidence calibration: the observed accuracy of each model version at each confidence score."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, isnull, when

from leafline.functions.text import normalize_label
from leafline.operators.keyed import aggregate_by_key
from leafline.operators.ordering import (
    RANGE_ID_COL,
    with_range_id,
    repartition_by_range_id,
)
from leafline.operators.review_outcomes import get_labelled_flags
from leafline.operators.review_queue import with_latest_prediction
from leafline.sources.shared import materialize

DEFAULT_MIN_ACCURACY = 0.8


def calibrate_confidence(flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return reviewed ``examples``, ``correct`` count and ``calibrated`` accuracy per model version and confidence.

    The calibrated accuracy is the isotonic regression of correctness on confidence. The result does not
    depend on the order in which adjacent points are pooled, so each confidence range is first pooled
    independently. This leaves strictly increasing fractions, of which n examples can form only about
    n^(2/3), and only those are shuffled to a single task for the final merge.
    """
    points = (
        with_latest_prediction(
            get_labelled_flags(flags),
            predictions,
            "model_version",
            "confidence",
            "predicted_class",
        )
        .withColumn(
            "is_right", normalize_label("predicted_class") == col("human_label")
        )
        .dropna(subset=["model_version", "confidence", "is_right"])
        .groupBy("model_version", "confidence")
        .agg(count("*").alias("examples"), count_if("is_right").alias("correct"))
    )
    partitioned_points = repartition_by_range_id(
        with_range_id(points, ["model_version", "confidence"])
    )
    local_fit = materialize(
        _fit_isotonic_regression(
            partitioned_points, ["model_version", RANGE_ID_COL]
        ).drop("calibrated")
    )
    pools = local_fit.groupBy("model_version", col("pool").alias("confidence")).agg(
        F.sum("examples").alias("examples"), F.sum("correct").alias("correct")
    )
    global_fit = _fit_isotonic_regression(pools, ["model_version"]).withColumn(
        "pool", col("confidence")
    )
    pool_accuracies = aggregate_by_key(
        global_fit, ["model_version", "pool"], first("calibrated").alias("calibrated")
    )
    return local_fit.join(pool_accuracies, ["model_version", "pool"]).select(
        *points.columns, "calibrated"
    )


def recommend_thresholds(
    calibration: DataFrame,
    predictions: DataFrame,
    min_accuracy: float = DEFAULT_MIN_ACCURACY,
) -> DataFrame:
    """Return the lowest confidence ``threshold`` that meets ``min_accuracy`` for each calibrated model version.

    ``review_share`` is the fraction of the version's scored predictions that fall below the threshold. A
    version that never reaches the accuracy has a null threshold, and all of its predictions need review.
    """
    threshold_expr = F.min(
        when(col("calibrated") >= min_accuracy, col("confidence"))
    ).alias("threshold")
    thresholds = aggregate_by_key(
        calibration,
        ["model_version"],
        F.sum("examples").alias("examples"),
        threshold_expr,
    )
    needs_review = isnull("threshold") | (col("confidence") < col("threshold"))
    scored = predictions.dropna(subset="confidence").join(thresholds, "model_version")
    return aggregate_by_key(
        scored, thresholds.columns, avg(needs_review.cast("int")).alias("review_share")
    )


def _fit_isotonic_regression(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    schema = f"{points.schema.toNullable().toDDL()}, pool double, calibrated double"
    return points.groupBy(*group_cols).applyInArrow(pool_adjacent_violators, schema)


def pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Pool adjacent points until accuracy is strictly increasing.

    Adds each point's ``pool`` (identified by the pool's lowest confidence) and ``calibrated`` accuracy.
    """
    points = points.sort_by("confidence")
    pools: list[tuple[int, int, int]] = []
    counts = zip(
        points["examples"].to_pylist(), points["correct"].to_pylist(), strict=True
    )
    for start, (examples, correct) in enumerate(counts):
        while pools and pools[-1][2] * examples >= correct * pools[-1][1]:
            start, prev_examples, prev_correct = pools.pop()
            examples = examples + prev_examples
            correct = correct + prev_correct
        pools.append((start, examples, correct))

    starts, examples, correct = np.array(pools).T
    sizes = np.diff(starts, append=len(points))
    min_confidences = np.repeat(points["confidence"].to_numpy()[starts], sizes)
    return points.append_column("pool", [min_confidences]).append_column(
        "calibrated", [np.repeat(correct / examples, sizes)]
    )
