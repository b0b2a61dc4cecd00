"""Column expressions that round and format doubles based on their exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

_VELTKAMP_SPLITTER = float(2**27 + 1)


def round_exact(value: Column, places: int) -> Column:
    """Round like Python's ``round``: use the exact binary value and round ties to even.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead. They round 0.59995,
    which is really 0.599949..., up to 0.6, pushing it across the review threshold.

    Scaling can only change the result when the product is an exact tie. In that case the sign of the
    product's rounding error, recovered exactly (Dekker, 1971), determines the rounding direction.
    """
    scale = float(10**places)
    scaled = value * scale
    split_product = value * _VELTKAMP_SPLITTER
    high_part = split_product - (split_product - value)
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return (
        rint(when(is_tie, scaled + signum(rounding_error) * 0.25).otherwise(scaled))
        / scale
    )


def format_fixed(value: Column, places: int) -> Column:
    """Format a value with exactly ``places`` decimals and no thousands separators. Nulls are preserved."""
    return when(
        value.isNotNull(), format_string(f"%.{places}f", round_exact(value, places))
    )


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage with two decimals, such as ``57.00%``. Nulls are preserved."""
    return concat(format_fixed(share * 100, 2), lit("%"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
