"""Run the export jobs and report on the written files. Output goes to a scratch path unless a target is given."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.cluster import save_with_metrics, new_scratch_path
from seasonlake.jobs import export
from seasonlake.operators.evolution import union_with_schema_evolution
from seasonlake.schemas import Table
from seasonlake.sources.lake import Lake

_VALUE_COLUMNS = {
    dtype: f"{json_type}_value" for json_type, dtype in export.COLUMN_TYPES.items()
}


def export_sorted_lake(
    spark: SparkSession,
    root: str,
    *,
    target: str | None = None,
    sort_by: Mapping[str, Sequence[str]] | None = None,
    row_group_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Export the sorted tables and return each row's declared sort keys and its ``position`` in file order."""
    target_lake = Lake(spark, target or new_scratch_path(spark, "export"))
    export.export_sorted(
        Lake(spark, root), target_lake, sort_by=sort_by, row_group_rows=row_group_rows
    )

    def read_sort_keys(table: Table) -> DataFrame:
        metadata_cols = ("_metadata.file_name", "_metadata.row_index")
        keys = target_lake.read(table).select(
            F.lit(table.name).alias("table_name"), *metadata_cols, *table.sort_by
        )
        return keys.withColumnRenamed("event_key", "key")

    keys_df = union_with_schema_evolution(
        [read_sort_keys(table) for table in export.SORTED_TABLES]
    )
    # The window has one row per file.
    running_total = F.sum("count").over(
        Window.partitionBy("table_name").orderBy("file_name")
    )
    offsets = (
        keys_df.groupBy("table_name", "file_name")
        .count()
        .withColumn("first", running_total - F.col("count") + 1)
    )
    return keys_df.join(
        save_with_metrics(offsets).for_join(), ["table_name", "file_name"]
    ).selectExpr(
        "table_name", "first + row_index AS position", "year", "key", "award_type"
    )


def flatten_breakdowns(
    spark: SparkSession, root: str, *, target: str | None = None
) -> DataFrame:
    """Export score breakdowns as typed per-season tables and return one row per non-null value."""
    paths = export.export_alliance_tables(
        Lake(spark, root), target or new_scratch_path(spark, "sides")
    )
    value_ddl = ", ".join(f"{name} {dtype}" for dtype, name in _VALUE_COLUMNS.items())
    empty_df = spark.createDataFrame(
        [], f"year int, key string, alliance string, field string, {value_ddl}"
    ).limit(0)
    return reduce(
        DataFrame.union,
        (
            _unpivot_fields(spark.read.parquet(path), year)
            for year, path in paths.items()
        ),
        empty_df,
    )


def _unpivot_fields(alliances: DataFrame, year: int) -> DataFrame:
    """Unpivot the field columns, exploding one array per data type to keep the plan narrow for wide tables."""
    fields = alliances.schema.fields[2:]
    renamed_df = alliances.toDF(
        "key", "alliance", *(f"field_{index}" for index in range(len(fields)))
    )
    arrays = [
        F.lit([field.metadata["field"] for field in fields])
        .cast("array<string>")
        .alias("field")
    ]
    for dtype, name in _VALUE_COLUMNS.items():
        values = (
            column if column_type == dtype else "NULL"
            for column, column_type in renamed_df.dtypes[2:]
        )
        arrays.append(
            F.expr(f"CAST(array({', '.join(values)}) AS array<{dtype}>) AS {name}")
        )
    unpivoted_df = renamed_df.select("key", "alliance", *arrays).select(
        F.lit(year).alias("year"),
        "key",
        "alliance",
        F.inline(F.arrays_zip("field", *_VALUE_COLUMNS.values())),
    )
    return unpivoted_df.dropna("all", subset=list(_VALUE_COLUMNS.values()))
