"""Mergeable quantile sketches stored as DataFrames (DDSketch: Masson, Rim and Lee, 2019).

A sketch counts non-negative values in logarithmically spaced buckets, with one row per key and bucket.
Merging sums the counts, so the result is independent of partitioning. Every estimate is within
``RELATIVE_ERROR`` of the exact quantile, and values between 2^-32 and 2^32 use at most 2,220 buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, key_columns: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch per key as ``bucket`` and ``count`` rows. Zeros map to the null bucket; nulls are dropped."""
    bucket = F.ceil(F.ln(value_column) / math.log(_GAMMA)).alias("bucket")
    return (
        df.filter(F.col(value_column).isNotNull()).groupBy(*key_columns, bucket).count()
    )


def merge(sketches_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge sketches that match on ``key_columns``, for example across sources or days."""
    return sketches_df.groupBy(*key_columns, "bucket").agg(
        F.sum("count").alias("count")
    )


def quantiles(
    sketches_df: DataFrame, key_columns: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the key columns, the total ``count`` and one quantile column per named probability.

    Each quantile is the smallest value whose cumulative fraction is at least that probability.
    """
    key_window = Window.partitionBy(*key_columns)
    cumulative_df = sketches_df.select(
        *key_columns,
        "count",
        F.zeroifnull(F.pow(F.lit(_GAMMA), "bucket") * (1 - RELATIVE_ERROR)).alias(
            "value"
        ),
        (
            F.sum("count").over(key_window.orderBy("bucket"))
            / F.sum("count").over(key_window)
        ).alias("share"),
    )
    quantile_columns = (
        F.min(F.when(F.col("share") >= probability, F.col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cumulative_df.groupBy(*key_columns).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
