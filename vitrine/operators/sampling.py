"""Repeatable sampling decided by a row key and a seed alone.

A seeded ``sample`` depends on how rows are split into partitions; hashing the key makes
the choice identical on any rerun, cluster size or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 2**53


def key_uniform(key: str, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key and the seed."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by its key and the seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    return df.where(key_uniform(key, seed) < F.lit(fraction))


def sample_fixed(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all if fewer), each equally likely, fixed by the seed.

    Rows are ordered by a seeded hash of the key and the first ``n`` kept; Spark plans this
    as a per-partition top-n and a merge, never a full sort.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    return df.orderBy(h, F.col(key)).limit(n)
