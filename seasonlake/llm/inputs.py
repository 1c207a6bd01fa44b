"""Helpers for accessing corpus tables, tokenizer files and document text, and for sampling training data."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(root).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in ``TOKENIZER_DIR``. Only the process that submits the job opens it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def bytes_or_empty(column: str = "text") -> Column:
    """Return the column's raw bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def bounded_sample(
    df: DataFrame, hash_col: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``row_count`` rows by hash.

    A pre-filter reduces the input to the sort, regardless of the number of tasks.
    """
    return (
        df.filter(F.pmod(hash_col, F.lit(max(row_count, 1))) < 2 * sample_size)
        .orderBy(hash_col)
        .limit(sample_size)
    )
