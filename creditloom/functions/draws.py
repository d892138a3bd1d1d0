"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit integer. Different salts give independent values for the same seed.

    The hash is one-to-one on 64-bit keys, so distinct IDs never collide.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random double in [0, 1)."""
    return F.shiftrightunsigned(random_hash(key, seed, salt), 11) / float(2**53)


def random_index(key: Column | str, size: int, seed: int, salt: str) -> Column:
    """Return a pseudo-random integer from 0 to ``size - 1``."""
    return F.pmod(random_hash(key, seed, salt), F.lit(size))
