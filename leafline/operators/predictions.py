"""Browse, search and filter stored predictions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, lit, lower, zeroifnull

from leafline.functions.display import display_percent, display_yes_no
from leafline.functions.text import WHITESPACE, strip
from leafline.operators.keyed import with_filename
from leafline.sources.shared import materialize

ALL_CLASSES = "All"


def sort_newest_first(predictions_df: DataFrame) -> DataFrame:
    """Sort by ``processed_at`` and ``prediction_id`` descending, with null timestamps last."""
    return predictions_df.orderBy(desc("processed_at"), desc("prediction_id"))


def get_prediction_details(predictions_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return every prediction with its filename."""
    return with_filename(predictions_df, files_df).select(
        "prediction_id",
        "run_id",
        "filename",
        "predicted_class",
        "confidence",
        "model_version",
        "is_low_confidence",
        "processed_at",
    )


def with_display_columns(predictions_df: DataFrame) -> DataFrame:
    """Add the confidence formatted as a percentage and the low-confidence indicator as Yes or No."""
    return predictions_df.withColumns(
        {
            "confidence_text": display_percent(col("confidence")),
            "low_confidence_text": display_yes_no(col("is_low_confidence")),
        }
    )


def search(details_df: DataFrame, text: str, *, regex: bool = True) -> DataFrame:
    """Return the rows whose filename or predicted class contains a case-insensitive match for ``text``.

    ``text`` is treated as a Java regular expression unless ``regex`` is false. Blank text matches every row.
    """
    search_term = text.strip(WHITESPACE).lower()
    if not search_term:
        return details_df
    is_pattern = regex and re.escape(search_term) != search_term

    def matches(column: str) -> Column:
        value = lower(coalesce(column, lit("")))
        return value.rlike(search_term) if is_pattern else value.contains(search_term)

    return details_df.filter(matches("filename") | matches("predicted_class"))


def filter_predictions(
    details_df: DataFrame,
    text: str = "",
    predicted_class: str = ALL_CLASSES,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Return the rows that satisfy all three filters: search text, exact class and minimum confidence.

    A null confidence is treated as 0.
    """
    filtered_df = search(details_df, text).filter(
        zeroifnull("confidence") >= min_confidence
    )
    return (
        filtered_df
        if predicted_class == ALL_CLASSES
        else filtered_df.filter(col("predicted_class") == predicted_class)
    )


def with_match_count(df: DataFrame) -> DataFrame:
    """Add the total row count as ``match_count``, using a scalar subquery to avoid an unpartitioned window."""
    df = materialize(df)
    return df.withColumn("match_count", df.select(count("*")).scalar())


def get_confidence_distribution(predictions_df: DataFrame) -> DataFrame:
    """Return all non-null confidence scores, oldest first."""
    return (
        predictions_df.filter(col("confidence").isNotNull())
        .select("prediction_id", "predicted_class", "confidence", "processed_at")
        .orderBy("processed_at", "prediction_id")
    )


def get_distinct_classes(predictions_df: DataFrame) -> DataFrame:
    """Return the distinct non-blank classes exactly as stored, sorted by code point."""
    classes_df = predictions_df.select("predicted_class").distinct()
    return classes_df.filter(strip("predicted_class") != "").orderBy("predicted_class")
