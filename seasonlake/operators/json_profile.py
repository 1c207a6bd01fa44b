"""Profile the fields of JSON documents with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.operators import json_tree


def profile_leaf_fields(df: DataFrame, column: str) -> DataFrame:
    """Compute counts and numeric statistics per ``year``, leaf path and JSON type for valid objects in ``column``.

    Rows are deduplicated by ``key``. Paths join field names with ``.`` and add ``[]`` per array: ``red.lanes[]``.
    """
    leaves_df = json_tree.leaves(
        *json_tree.explode_top_level_members(
            df.select("key", "year", column), "key", column
        )
    )
    numeric_value = F.expr("IF(json_type = 'number', double(text), NULL)")
    return leaves_df.groupBy("year", F.col("pattern").alias("path"), "json_type").agg(
        F.count("*").alias("leaves"),
        F.count_distinct("key").alias("documents"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.avg(numeric_value).alias("avg_value"),
    )
