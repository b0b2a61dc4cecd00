"""Column expressions that format values for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from leafline.functions.numbers import format_percent
from leafline.functions.times import iso_text

MISSING_PLACEHOLDER = "—"


def display_percent(share: Column) -> Column:
    """Format a fraction as a percentage such as ``57.00%``, or as a dash if null."""
    return coalesce(format_percent(share), lit(MISSING_PLACEHOLDER))


def display_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, or as a dash if null."""
    return coalesce(iso_text(timestamp), lit(MISSING_PLACEHOLDER))


def display_yes_no(flag: Column) -> Column:
    """Return ``Yes`` for true and ``No`` for false or null."""
    return when(flag, "Yes").otherwise("No")
