"""Column helpers for normalizing user-entered text and rendering templates."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, lit, lower, nullif

# Every character with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def normalize_label(label: Column | str) -> Column:
    """Strip and lowercase a label for comparison. Blank labels become null."""
    return lower(strip_to_null(label))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder with its entry in ``values``, falling back to the column of that name."""
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if name is not None:
            parts.append(values[name] if name in values else col(name))
    return concat(*parts)
