"""Queries that list, search, filter and audit the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.models.audit import audit_predictions
from leafline.operators import predictions
from leafline.queries.sql_parts import STUB_PREDICTIONS_CTE
from leafline.schemas import FILES, PREDICTIONS
from leafline.sources.tables import read_table, read_tables

_WITH_DETAILS = """
WITH details AS (
    SELECT prediction_id, p.run_id, filename, predicted_class, confidence, model_version, is_low_confidence,
        p.processed_at
    FROM predictions p LEFT JOIN run_files USING (file_id)
)"""
_NEWEST_FIRST = "ORDER BY processed_at DESC NULLS LAST, prediction_id DESC"


def _load_prediction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.get_prediction_details(
        *read_tables(spark, data_dir, PREDICTIONS, FILES)
    )


def prediction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions with filenames and formatted display columns, newest first."""
    return predictions.with_display_columns(
        predictions.sort_newest_first(_load_prediction_details(spark, data_dir))
    )


PREDICTION_DETAILS_SQL = f"""{_WITH_DETAILS}
SELECT *, coalesce(printf('%.2f%%', confidence * 100), '—') AS confidence_text,
    if(is_low_confidence, 'Yes', 'No') AS low_confidence_text
FROM details
{_NEWEST_FIRST}"""


def search_predictions(
    spark: SparkSession, data_dir: str, text: str = " DSC_00[0-4]|Blight|Épinard "
) -> DataFrame:
    """Return the predictions whose filename or class matches a regex, newest first."""
    return predictions.sort_newest_first(
        predictions.search(_load_prediction_details(spark, data_dir), text)
    )


SEARCH_PREDICTIONS_SQL = f"""{_WITH_DETAILS}
FROM details
WHERE regexp_matches(lower(filename), 'dsc_00[0-4]|blight|épinard')
    OR regexp_matches(lower(predicted_class), 'dsc_00[0-4]|blight|épinard')
{_NEWEST_FIRST}"""


def filter_predictions(
    spark: SparkSession,
    data_dir: str,
    text: str = "tomato",
    predicted_class: str = "blight",
    min_confidence: float = 0.6,
) -> DataFrame:
    """Filter predictions by search text, class and minimum confidence, and add the total match count."""
    matches = predictions.filter_predictions(
        _load_prediction_details(spark, data_dir), text, predicted_class, min_confidence
    )
    return predictions.sort_newest_first(predictions.with_match_count(matches))


FILTER_PREDICTIONS_SQL = f"""{_WITH_DETAILS}
SELECT *, count(*) OVER () AS match_count FROM details
WHERE (filename ILIKE '%tomato%' OR predicted_class ILIKE '%tomato%')
    AND predicted_class = 'blight' AND coalesce(confidence, 0) >= 0.6
{_NEWEST_FIRST}"""


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-null confidence scores in chronological order."""
    return predictions.get_confidence_distribution(
        read_table(spark, data_dir, PREDICTIONS)
    )


CONFIDENCE_DISTRIBUTION_SQL = """
SELECT prediction_id, predicted_class, confidence, processed_at FROM predictions WHERE confidence IS NOT NULL
ORDER BY processed_at NULLS FIRST, prediction_id"""


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-blank predicted classes, for use as filter options."""
    return predictions.get_distinct_classes(read_table(spark, data_dir, PREDICTIONS))


DISTINCT_CLASSES_SQL = r"""
SELECT DISTINCT predicted_class FROM predictions WHERE regexp_matches(predicted_class, '[^\t-\r\x{85}\pZ]')
ORDER BY predicted_class"""


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored predictions that are inconsistent with the current threshold or built-in model."""
    return audit_predictions(*read_tables(spark, data_dir, PREDICTIONS, FILES))


PREDICTION_AUDIT_SQL = f"""
WITH entries AS (
    SELECT file_id AS path, regexp_extract(filename, '[^/]*$') AS filename, 'file' AS kind
    FROM run_files WHERE filename IS NOT NULL
), {STUB_PREDICTIONS_CTE}
FROM (
    SELECT prediction_id, run_id, model_version, p.predicted_class, p.confidence, unnest([
        if(p.confidence NOT BETWEEN 0 AND 1, 'out_of_range', NULL),
        if((is_low_confidence IS TRUE) <> (p.confidence < 0.6), 'stale_low_mark', NULL),
        if(model_version IN ('stub-v1', 'stub-fallback-v1') AND path IS NOT NULL AND (
            p.predicted_class IS DISTINCT FROM stub.predicted_class OR p.confidence IS DISTINCT FROM stub.confidence
        ), 'not_repeatable', NULL)
    ]) AS finding
    FROM predictions p LEFT JOIN stub ON path = file_id
) WHERE finding IS NOT NULL"""
