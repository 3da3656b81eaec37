"""Deterministic pseudo-random values that depend only on a seed and a row's keys.

``rand()`` depends on partitioning, so a retried task could produce different values. Hashes are stable across retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 123


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash. Different salts are independent, and integers as the last key never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), *keys)


def uniform(
    seed: int, salt: str, *keys: Column | str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a deterministic uniform sample from ``[low, high)``."""
    return (
        shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) * ((high - low) / 2**53)
        + low
    )
