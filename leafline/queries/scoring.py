"""Queries that classify images and normalize model outputs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    lit,
    lower,
    split,
)

from leafline.functions import paths
from leafline.functions.times import iso_seconds, parse_iso, run_prefix, utc_now
from leafline.models.classifiers import (
    FilenameClassifier,
    PerImageClassifier,
    predict_from_hash,
)
from leafline.operators.keyed import with_filename
from leafline.operators.scoring import (
    PREDICTION_FIELDS,
    normalize_model_outputs,
    deduplicate_outputs,
    get_failure_reason,
    score_images,
    with_normalized_confidence,
)
from leafline.operators.validation import is_valid
from leafline.plans import predict
from leafline.queries.images import VALIDATE_IMAGES_SQL
from leafline.queries.sql_parts import WITH_IMAGES, WITH_OUTPUTS
from leafline.schemas import FILES, HEALTHY, MODEL_OUTPUTS, STORAGE_ENTRIES
from leafline.settings import DEFAULT_THRESHOLD, Settings
from leafline.sources.filesystem import FILE
from leafline.sources.storage import inspect_entries
from leafline.sources.tables import read_table


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORAGE_ENTRIES).filter(col("kind") == FILE)


def stub_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stub model's prediction and the matched keyword for every file."""
    predictions_df = FilenameClassifier().explain(_read_stored_files(spark, data_dir))
    return predictions_df.select(
        "path",
        "payload.predicted_class",
        "payload.confidence",
        "payload.source_type",
        "keyword",
    )


STUB_CLASSIFY_SQL = f"""{WITH_IMAGES}
SELECT path, predicted_class, confidence, source_type, keyword FROM stub"""


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files classified by each keyword rule, and how many match only as a substring of a longer word."""
    matched_df = (
        FilenameClassifier()
        .explain(_read_stored_files(spark, data_dir))
        .dropna(subset="keyword")
    )
    tokens = split(lower(paths.filename("path")), "[^a-z]+")
    return matched_df.groupBy(
        "keyword", "payload.predicted_class", "payload.confidence"
    ).agg(
        count("*").alias("file_count"),
        count_if(~array_contains(tokens, col("keyword"))).alias("inside_a_word"),
    )


KEYWORD_CLASSIFY_SQL = f"""{WITH_IMAGES}
SELECT keyword, predicted_class, confidence, count(*) AS file_count,
    count(*) FILTER (NOT regexp_matches(lower(filename), '(^|[^a-z])' || keyword || '([^a-z]|$)'))
        AS inside_a_word
FROM stub JOIN entries USING (path) WHERE keyword IS NOT NULL GROUP BY ALL"""


def hash_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash fallback's prediction for every file, as a chance-level baseline for model evaluation."""
    prediction = predict_from_hash(lower(paths.filename("path")))
    predictions_df = _read_stored_files(spark, data_dir).withColumn(
        "payload", prediction
    )
    return predictions_df.select(
        "path", "payload.predicted_class", "payload.confidence"
    )


HASH_CLASSIFY_SQL = f"""{WITH_IMAGES}
SELECT path, hash_class AS predicted_class, hash_confidence AS confidence FROM stub"""


def predict_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction or an error for every stored path, without writing results or moving files."""
    return predict.predict_images(
        inspect_entries(read_table(spark, data_dir, STORAGE_ENTRIES))
    )


PREDICT_IMAGES_SQL = f"""{WITH_IMAGES},
answers AS (
    SELECT path, predicted_class, confidence, 'stub-v1' AS model_version, confidence < 0.6 AS is_low_confidence,
        source_type,
        CASE WHEN keyword = 'healthy' THEN 'Matched healthy keyword in filename.'
            WHEN keyword IS NOT NULL THEN 'Matched disease keyword ''' || keyword || ''' in filename.'
            ELSE 'No keyword matched; used deterministic hash fallback.' END AS notes
    FROM images WHERE readable
)
SELECT path, filename, answers.* EXCLUDE (path), error
FROM ({VALIDATE_IMAGES_SQL}) JOIN entries USING (path) LEFT JOIN answers USING (path)"""


class ShapeModel:
    """Example custom model that raises on unsupported color modes and returns partial predictions."""

    model_version = "shape-v1"

    def predict(self, image_info: dict[str, Any]) -> dict[str, Any]:
        if image_info["mode"] not in ("RGB", "RGBA"):
            raise ValueError(f"unsupported mode: {image_info['mode']}")
        width = image_info["width"]
        height = image_info["height"]
        return {"confidence": height / width} | (
            {"predicted_class": HEALTHY} if width > height else {}
        )


def apply_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid image with ``ShapeModel``, capturing model exceptions in the ``error`` column."""
    images_df = inspect_entries(_read_stored_files(spark, data_dir))
    classifier = PerImageClassifier(ShapeModel())
    return (
        score_images(images_df, classifier, Settings(), utc_now())
        .filter(is_valid())
        .withColumns(
            {"model_version": lit(classifier.model_version), "error": col("failure")}
        )
        .select(
            "path",
            "model_version",
            "predicted_class",
            "confidence",
            "source_type",
            "is_low_confidence",
            "error",
        )
    )


APPLY_CLASSIFIER_SQL = f"""{WITH_IMAGES},
answers AS (
    SELECT path, if(width > height, 'healthy', 'unknown') AS predicted_class,
        printf('%.4f', least(height / width, 1))::DOUBLE AS shape, 'unknown' AS source_type
    FROM images WHERE mode IN ('RGB', 'RGBA')
)
SELECT path, 'shape-v1' AS model_version, answers.predicted_class, shape AS confidence, answers.source_type,
    shape < 0.6 AS is_low_confidence, if(shape IS NULL, 'unsupported mode: ' || mode, NULL) AS error
FROM images LEFT JOIN answers USING (path) WHERE readable"""


def normalize_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model output's raw confidence and its value clamped to [0, 1] and rounded to four decimals."""
    outputs_df = with_normalized_confidence(read_table(spark, data_dir, MODEL_OUTPUTS))
    return deduplicate_outputs(
        outputs_df, col("payload.confidence").alias("raw_confidence"), "confidence"
    )


NORMALIZE_CONFIDENCE_SQL = f"""{WITH_OUTPUTS}
SELECT output_id, payload.confidence AS raw_confidence, confidence FROM outputs"""


def postprocess_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize successful model outputs into predictions, filling missing fields with defaults."""
    successful_df = read_table(spark, data_dir, MODEL_OUTPUTS).filter(
        get_failure_reason().isNull()
    )
    normalized_df = deduplicate_outputs(
        normalize_model_outputs(successful_df, DEFAULT_THRESHOLD, utc_now()),
        "file_id",
        *PREDICTION_FIELDS,
    )
    enriched_df = with_filename(normalized_df, read_table(spark, data_dir, FILES))
    return enriched_df.select("output_id", "filename", *PREDICTION_FIELDS)


POSTPROCESS_PREDICTIONS_SQL = f"""{WITH_OUTPUTS}
SELECT output_id, filename, coalesce(payload.predicted_class, 'unknown') AS predicted_class, confidence,
    model_version, confidence < 0.6 AS is_low_confidence,
    coalesce(payload.source_type, 'unknown') AS source_type, coalesce(payload.notes, '') AS notes
FROM outputs LEFT JOIN run_files USING (file_id) WHERE NOT failed"""


def parse_iso_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each model output's ISO 8601 ``emitted_at`` into a UTC timestamp, date, ISO string and run ID prefix."""
    outputs_df = deduplicate_outputs(
        read_table(spark, data_dir, MODEL_OUTPUTS), "emitted_at"
    )
    timestamp = col("emitted_time")
    return outputs_df.select(
        "output_id", parse_iso(col("emitted_at")).alias("emitted_time")
    ).withColumns(
        {
            "emitted_date": timestamp.cast("date"),
            "iso_seconds": iso_seconds(timestamp),
            "run_prefix": run_prefix(timestamp),
        }
    )


PARSE_ISO_TIMES_SQL = f"""{WITH_OUTPUTS}
SELECT output_id, emitted_time, emitted_time::DATE AS emitted_date,
    strftime(emitted_time, '%Y-%m-%dT%H:%M:%S+00:00') AS iso_seconds,
    strftime(emitted_time, 'run_%Y%m%dT%H%M%SZ') AS run_prefix
FROM outputs"""
