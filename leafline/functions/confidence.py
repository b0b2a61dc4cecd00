"""Column expressions for parsing, thresholding and binning model confidence scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    when,
)

from leafline.functions.numbers import format_fixed, round_exact

CONFIDENCE_DECIMALS = 4

# Stricter than Spark's cast, which would also accept "NaN", "0.7f" and hexadecimal.
_NUMBER_PATTERN = r"[+-]?(?i:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)"
_PADDED_NUMBER_PATTERN = (
    rf"\A\p{{IsWhite_Space}}*+({_NUMBER_PATTERN})\p{{IsWhite_Space}}*+\z"
)


def parse_confidence(text: Column) -> Column:
    """Parse a decimal number or infinity, ignoring surrounding whitespace. Return null for anything else."""
    return nullif(regexp_extract(text, _PADDED_NUMBER_PATTERN, 1), lit("")).cast(
        "double"
    )


def clamp_confidence(value: Column) -> Column:
    """Clamp a value to [0, 1]. Null, NaN and negative zero all become 0."""
    zero = lit(0.0)
    return F.abs(least(greatest(nanvl(value, zero), zero), lit(1.0)))


def round_confidence(confidence: Column) -> Column:
    """Round a confidence to the precision used for storage and threshold comparison."""
    return round_exact(confidence, CONFIDENCE_DECIMALS)


def is_low_confidence(confidence: Column, threshold: float) -> Column:
    """Return whether the confidence is strictly below the threshold and so needs human review."""
    return confidence < threshold


def review_reason(confidence: Column, threshold: float) -> Column:
    """Build the reason text for a review flag, such as ``low confidence (0.5700 < 0.6000)``."""
    formatted = format_fixed(confidence, CONFIDENCE_DECIMALS)
    return concat(
        lit("low confidence ("),
        formatted,
        lit(f" < {threshold:.{CONFIDENCE_DECIMALS}f})"),
    )


def confidence_bin(confidence: Column, num_bins: int) -> Column:
    """Return the 1-based bin of a confidence in [0, 1]. Bins include their lower edge; the last also includes 1.

    Floating-point multiplication can be off by one bin at an edge, so the estimate is checked against the edges.
    """
    estimated_index = floor(confidence * num_bins)
    bin_number = (
        when(confidence < estimated_index / num_bins, estimated_index)
        .when(confidence < (estimated_index + 1) / num_bins, estimated_index + 1)
        .otherwise(estimated_index + 2)
    )
    return least(bin_number, lit(num_bins)).cast("int")
