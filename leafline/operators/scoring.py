"""Score images and normalize raw model outputs to a common prediction schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType

from leafline.functions import paths
from leafline.functions.confidence import (
    clamp_confidence,
    is_low_confidence,
    parse_confidence,
    round_confidence,
)
from leafline.functions.times import time_literal
from leafline.models.classifiers import Classifier
from leafline.operators.validation import is_valid, validate
from leafline.schemas import UNKNOWN
from leafline.settings import Settings

PREDICTION_FIELDS = (
    "predicted_class",
    "confidence",
    "model_version",
    "is_low_confidence",
    "source_type",
    "notes",
    "processed_at",
)


def deduplicate_outputs(outputs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per output. Redeliveries are exact duplicates, so they are combined map-side."""
    return outputs.select("output_id", *columns).distinct()


def get_failure_reason() -> Column:
    """Return the failure reason derived from ``failure`` and ``payload``; null if the row has a prediction."""
    return coalesce(
        "failure", when(col("payload").isNull(), "Model returned no answer")
    )


def with_normalized_confidence(outputs: DataFrame) -> DataFrame:
    """Add ``confidence``: whatever ``payload.confidence`` holds, as 0 to 1 with four places."""
    raw_confidence = col("payload.confidence")
    is_string = isinstance(
        outputs.schema["payload"].dataType["confidence"].dataType, StringType
    )
    parsed_confidence = (
        parse_confidence(raw_confidence) if is_string else raw_confidence.cast("double")
    )
    clamped = outputs.withColumn("confidence", clamp_confidence(parsed_confidence))
    return clamped.withColumn("confidence", round_confidence(col("confidence")))


def normalize_model_outputs(
    outputs: DataFrame, threshold: float, now: datetime
) -> DataFrame:
    """Flatten ``payload`` into the prediction fields, filling in defaults for missing values.

    Rows without a prediction get the reason in ``failure`` and null prediction fields.
    """
    fields = {
        "predicted_class": coalesce("payload.predicted_class", lit(UNKNOWN)),
        "confidence": col("confidence"),
        "model_version": col("model_version"),
        "is_low_confidence": is_low_confidence(col("confidence"), threshold),
        "source_type": coalesce("payload.source_type", lit(UNKNOWN)),
        "notes": coalesce("payload.notes", lit("")),
        "processed_at": time_literal(now),
    }
    has_prediction = col("failure").isNull()
    return (
        with_normalized_confidence(outputs.withColumn("failure", get_failure_reason()))
        .withColumns(
            {name: when(has_prediction, value) for name, value in fields.items()}
        )
        .drop("payload")
    )


def score_images(
    images: DataFrame, classifier: Classifier, settings: Settings, now: datetime
) -> DataFrame:
    """Validate and classify images, then normalize the outputs. Bad images produce error rows instead of raising.

    Each output row has exactly one of ``validation_error``, ``failure`` or a prediction.
    """
    outputs = classifier.answer(validate(images, settings.supported_extensions))
    outputs = outputs.withColumns(
        {
            "payload": when(is_valid(), col("payload")),
            "model_version": lit(classifier.model_version),
        }
    )
    return (
        normalize_model_outputs(
            outputs.drop("header", "content"), settings.low_confidence_threshold, now
        )
        .withColumn("failure", when(is_valid(), col("failure")))
        .withColumn("filename", paths.filename("path"))
    )
