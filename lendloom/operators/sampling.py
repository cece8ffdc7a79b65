"""Deterministic sampling by key hash. Results do not depend on row order, partitioning or task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_to_uniform(key: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the key and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def is_held_out(key: str, fraction: float, seed: int) -> Column:
    return hash_to_uniform(key, seed) < fraction


def sample_exactly(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly, or all rows if there are fewer. ``key`` must be unique."""
    return df.orderBy(hash_to_uniform(key, seed), key).limit(sample_size)
