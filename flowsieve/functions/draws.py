"""Deterministic pseudo-random numbers derived from a row's key.

``rand()`` depends on partitioning and row order, so a retried task may produce different values.
These values are hash-based and stable across retries, shuffles and restarts. Each ``purpose`` salts
the hash to give independent values, so a split is uncorrelated with the sample it divides.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, struct, xxhash64

DEFAULT_SEED = 42


def random_bits(key: Column | str, purpose: str, seed: int) -> Column:
    """Return a uniform 64-bit integer. The hash is bijective on bigint keys, so they never collide."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


def random_fraction(key: Column | str, purpose: str, seed: int) -> Column:
    """Return a uniform double in [0, 1)."""
    return shiftrightunsigned(random_bits(key, purpose, seed), 11) / float(2**53)


def random_below(
    upper_bound: Column | int, key: Column | str, purpose: str, seed: int
) -> Column:
    """Return a uniform integer in [0, ``upper_bound``)."""
    return pmod(random_bits(key, purpose, seed), upper_bound)


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, to detect duplicates without shuffling their values."""
    return struct(
        *(xxhash64(lit(half), *columns).alias(half) for half in ("high", "low"))
    )
