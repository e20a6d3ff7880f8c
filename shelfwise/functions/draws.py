"""Deterministic, hash-based random sampling by key.

``DataFrame.sample`` and ``rand`` depend on row order and partitioning. Hashing the key gives the same value
for every row with that key, across runs and task retries, and requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent values, even with the same seed."""
    bits = xxhash64(lit(f"{salt}:{seed}"), *keys)
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(1 << _MANTISSA_BITS)


def assign_fold(salt: str, seed: int, n_folds: int, *keys: Column | str) -> Column:
    """Assign each key to a fold from 1 to ``n_folds`` with equal probability."""
    return (floor(uniform(salt, seed, *keys) * n_folds) + 1).cast("int")
