"""Deterministic sampling by a hash of key and seed, independent of partitioning and other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**32


def sampling_hash(key: str, seed: int) -> Column:
    """Hash a key to an integer below 2^32: the first eight hex digits of ``md5('<seed>:<key>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Return all rows for about ``fraction`` of the non-null keys, reproducibly across engines."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return df.filter(sampling_hash(key, seed) < fraction * _HASH_RANGE)


def draw(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return the ``n`` rows with the lowest sampling hashes."""
    return df.orderBy(sampling_hash(key, seed), key).limit(n)
