"""Cross-fitting: each example is scored by a model trained only on the other folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pmod, xxhash64

FOLDS = range(4)


def assign_fold(key: Column | str) -> Column:
    """Assign a deterministic fold by hashing the key. Rows with the same key share a fold to prevent leakage."""
    return pmod(xxhash64(key), len(FOLDS))
