"""Prioritize the review queue by the probability that each suggested label is overturned."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    substring_index,
    when,
)

from leafline.functions.confidence import clamp_confidence
from leafline.functions.text import normalize_label
from leafline.models.crossfit import FOLDS, assign_fold
from leafline.operators.keyed import union_all
from leafline.operators.review_queue import pending, with_latest_prediction
from leafline.schemas import PENDING, REVIEWED
from leafline.session import run_concurrently
from leafline.sources.shared import materialize

_FEATURES = [
    "suggestion",
    "reason_kind",
    "model_version",
    "source_type",
    "suggests_prediction",
    "confidence",
]
_NUM_HASH_FEATURES = 1024
_DEFAULT_PROBABILITY = 0.5


def predict_overturn_probabilities(
    flags: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Predict the ``probability`` that review overturns the suggested label, for pending and reviewed flags.

    A logistic regression is trained on the reviewed flags, whose outcome is returned as ``overturned``.
    Scores are cross-fitted, so those of reviewed flags estimate how well the pending queue is ranked.
    Identical examples are aggregated into one weighted row, which keeps each training pass small.
    """
    features = materialize(_build_features(flags, predictions))
    label = col("overturned").cast("double").alias("label")
    weighted_rows = (
        features.filter(isnotnull("overturned"))
        .groupBy(*_FEATURES, "fold", label)
        .count()
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=_FEATURES, outputCol="features"
    )
    examples = materialize(hasher.transform(weighted_rows))
    models = run_concurrently(
        flags.sparkSession,
        [partial(_fit, examples.filter(col("fold") != fold)) for fold in FOLDS],
    )
    return union_all(
        _score(hasher.transform(features.filter(col("fold") == fold)), models[fold])
        for fold in FOLDS
    )


def build_prioritized_queue(flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the pending flags with their ``probability`` of being overturned, in descending order."""
    scores = predict_overturn_probabilities(flags, predictions).drop("overturned")
    return (
        pending(flags)
        .join(scores, "review_id")
        .orderBy(desc("probability"), "review_id")
    )


def _build_features(flags: DataFrame, predictions: DataFrame) -> DataFrame:
    """Build each flag's features using only data that was available when it was raised."""
    suggestion = normalize_label("suggested_label")
    overturned = when(
        col("status") == REVIEWED, suggestion != normalize_label("human_label")
    )
    eligible = flags.withColumn("overturned", overturned).filter(
        (col("status") == PENDING) | overturned.isNotNull()
    )
    enriched = with_latest_prediction(
        eligible,
        predictions,
        "predicted_class",
        "confidence",
        "model_version",
        "source_type",
    )
    return enriched.select(
        "review_id",
        "overturned",
        assign_fold("review_id").alias("fold"),
        suggestion.alias("suggestion"),
        normalize_label(substring_index("reason", "(", 1)).alias("reason_kind"),
        "model_version",
        "source_type",
        (suggestion == normalize_label("predicted_class")).alias("suggests_prediction"),
        F.round(
            clamp_confidence(coalesce("confidence", lit(_DEFAULT_PROBABILITY))), 2
        ).alias("confidence"),
    )


def _fit(examples: DataFrame) -> LogisticRegressionModel | None:
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, maxIter=20, tol=1e-4
    )
    return None if examples.isEmpty() else estimator.fit(examples)


def _score(flags: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    if model is None:
        return flags.select(
            "review_id", "overturned", lit(_DEFAULT_PROBABILITY).alias("probability")
        )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(flags).select("review_id", "overturned", probability)
