"""Deterministic pseudo-random numbers derived from a row's values.

``rand(seed)`` depends on partitioning and row order, so a retried task could assign a borrower to
a different arm. A seeded hash gives each row the same number across partitions and retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64

from recoup.functions.numeric import ColumnOrName


def uniform(purpose: str, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in ``[0, 1)``. Draws for different purposes or seeds are independent."""
    # xxhash64 skips nulls, so hash null flags too to distinguish composite keys.
    null_flags = [isnull(col) for col in key_cols] if len(key_cols) > 1 else []
    hash_value = xxhash64(lit(f"{purpose}:{seed}"), *key_cols, *null_flags)
    return shiftrightunsigned(hash_value, 11) * 2.0**-53
