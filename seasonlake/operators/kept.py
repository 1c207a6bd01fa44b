"""Cache named results so charts and SQL queries can reuse them without recomputation.

Each result is a cached temporary view. It is computed lazily on first use and retains its lineage, so
partitions lost with an executor are recomputed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION_CONF_KEY = "seasonlake.kept.{}"


def keep(df: DataFrame, name: str, version: str = "") -> DataFrame:
    """Cache ``df`` as the temporary view ``name``, replacing and uncaching any existing view of that name."""
    spark = df.sparkSession
    uncache(spark, name)
    df.persist().createTempView(name)
    spark.conf.set(_VERSION_CONF_KEY.format(name), version)
    return spark.table(name)


def cache_if_absent(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame], version: str = ""
) -> DataFrame:
    """Return the cached view ``name``, calling ``compute`` only on a cache miss or ``version`` mismatch."""
    if spark.conf.get(_VERSION_CONF_KEY.format(name), None) == version and is_cached(
        spark, name
    ):
        return spark.table(name)
    return keep(compute(), name, version)


def is_cached(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.isCached(name)


def uncache(spark: SparkSession, name: str) -> None:
    """Drop the temporary view and release its cached data."""
    spark.catalog.dropTempView(name)
    spark.conf.unset(_VERSION_CONF_KEY.format(name))
