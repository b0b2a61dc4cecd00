"""Key lookups against a large history table, with a cost that scales with the batch rather than the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from leafline.schemas import Table

_MAX_IN_LIST_KEYS = 500
# The Bloom filter has at most this many 16-byte rows regardless of input size, so it is safe to broadcast.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def get_bloom_filter_options(table: Table) -> dict[str, str]:
    """Return the Parquet writer options that enable Bloom filters on the table's lookup column."""
    options = (
        [f"enabled#{table.looked_up_by}", "adaptive.enabled"]
        if table.looked_up_by
        else []
    )
    return {f"parquet.bloom.filter.{option}": "true" for option in options}


def prefilter_by_keys(
    df: DataFrame, key_column: str, lookup_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``lookup_df``, without shuffling it. May return false positives.

    A small key set becomes an IN predicate that is pushed down to each row group's statistics and Bloom filter.
    A larger one becomes a broadcast Bloom filter. Its false positive rate is about 0.5% for up to four million
    keys, so follow this with an exact join.
    """
    keys_df = lookup_df.select(key_column).dropna()
    key_rows = keys_df.distinct().limit(_MAX_IN_LIST_KEYS + 1).collect()
    if len(key_rows) <= _MAX_IN_LIST_KEYS:
        return df.filter(col(key_column).isin([value for (value,) in key_rows]))
    word_index, mask = _bloom_word_and_mask(key_column)
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    may_match = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return df.join(broadcast(bloom_df), may_match, "left_semi")


def _bloom_word_and_mask(key_column: str) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and bit mask. ``shiftleft`` uses only the low six bits of the shift."""
    bit_exprs = (
        f"shiftleft(1L, shiftright(hash(`{key_column}`), {6 * probe}))"
        for probe in range(_BITS_PER_KEY)
    )
    return pmod(xxhash64(key_column), lit(_BLOOM_FILTER_WORDS)), expr(
        " | ".join(bit_exprs)
    )
