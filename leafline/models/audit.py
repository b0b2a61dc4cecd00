"""Audit stored predictions against the current rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from leafline.functions.confidence import is_low_confidence
from leafline.models.classifiers import (
    STUB_FALLBACK_VERSION,
    STUB_VERSION,
    FilenameClassifier,
)
from leafline.operators.keyed import union_all
from leafline.settings import DEFAULT_THRESHOLD


def audit_predictions(
    predictions: DataFrame, files: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row per prediction and applicable ``finding``.

    ``out_of_range`` means the confidence is outside [0, 1], and ``stale_low_mark`` means the stored
    low-confidence flag disagrees with the current threshold. The built-in model is deterministic, so it is
    rerun on the recorded file names: ``not_repeatable`` means it now returns a different class or confidence.
    """
    confidence = col("confidence")
    stub_predictions = predictions.filter(
        col("model_version").isin(STUB_VERSION, STUB_FALLBACK_VERSION)
    )
    filenames = files.select("file_id", col("filename").alias("path")).dropna()
    rescored = FilenameClassifier().explain(stub_predictions.join(filenames, "file_id"))
    match_condition = "predicted_class <=> payload.predicted_class AND confidence <=> payload.confidence"
    findings = {
        "out_of_range": predictions.filter(~confidence.between(0, 1)),
        "stale_low_mark": predictions.filter(
            expr("is_low_confidence IS TRUE")
            != is_low_confidence(confidence, threshold)
        ),
        "not_repeatable": rescored.filter(f"NOT ({match_condition})"),
    }
    output_cols = [
        "prediction_id",
        "run_id",
        "model_version",
        "predicted_class",
        "confidence",
    ]
    return union_all(
        df.select(*output_cols, lit(finding).alias("finding"))
        for finding, df in findings.items()
    )
