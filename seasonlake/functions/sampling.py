"""Deterministic hash-based sampling by group key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def in_sample(key: Column, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Check whether the group with this key is in the sample.

    For a given seed, sampling depends only on the key, so it needs no shuffle, keeps or drops whole groups, and
    yields a superset for a larger fraction. MD5 makes it reproducible outside Spark.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample fraction lies between 0 and 1, not {fraction}.")
    if fraction == 1:
        return F.lit(True)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
