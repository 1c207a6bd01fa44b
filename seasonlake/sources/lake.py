"""Read and write a directory of Parquet tables on any file system supported by Spark.

Each table is stored at ``<root>/<stored name>.parquet``. That is either a read-only single-file export
or a directory written by this library, with one ``year=Y`` partition per season.
Plain Parquet has no transactions, so a table should have one writer at a time.
"""

from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seasonlake.cluster import map_concurrently, new_scratch_path
from seasonlake.operators.evolution import (
    common_schema,
    common_type,
    conform_to_schema,
    union_with_schema_evolution,
)
from seasonlake.schemas import Table
from seasonlake.session import enable_skew_join_optimization
from seasonlake.sources import files

# Caps the size of each file, and therefore of each row group.
MAX_ROWS_PER_FILE = 2_000_000

# A write can be heavily skewed towards one season, so each season is salted into this many buckets.
_SALTS_PER_SEASON = 64


class LayoutError(RuntimeError):
    """Raised when a table's storage layout does not support overwriting individual season partitions."""


def collect_seasons(df: DataFrame) -> list[int]:
    """Return the distinct non-null years in ``df`` in ascending order."""
    return sorted(row.year for row in df.select("year").dropna().distinct().collect())


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        enable_skew_join_optimization(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, table: Table) -> str:
        return f"{str(self.root).rstrip('/')}/{table.stored_as}.parquet"

    def location(self, table: Table) -> str:
        """Return the table's path as a fully qualified URI."""
        return files.qualify_path(self.spark, self.path(table))

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def version(self, *tables: Table) -> str:
        """Return a version string that changes whenever any of the tables is written."""
        return ";".join(
            f"{path}@{files.get_modification_time(self.spark, path)}"
            for path in map(self.path, tables)
        )

    def schema(self, table: Table) -> StructType:
        """Return the declared schema, including any type widening from reloads or migrations."""
        return _infer_widened_schema(self, table, self.version(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns. The table must exist."""
        return (
            self.spark.read.schema(self.schema(table))
            .parquet(self.path(table))
            .selectExpr(*table.columns)
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist. Other errors propagate."""
        return (
            self.read(table)
            if self.has(table)
            else conform_to_schema(self.spark.range(0), table.schema)
        )

    def read_stream(self, table: Table, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a file stream. Overwriting a season creates new files, so its rows are emitted again."""
        self.require_writable(table)
        reader = self.spark.readStream.schema(self.schema(table)).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        return reader.parquet(self.path(table)).selectExpr(*table.columns)

    def read_as_stored(self, table: Table) -> DataFrame | None:
        """Read the table with the schema inferred from its files, or return None if it has no files."""
        if not files.entries(self.spark, self.path(table)):
            return None
        stored = self.spark.read.parquet(self.path(table))
        declared_columns = [name for name in table.columns if name in stored.columns]
        return stored.select(
            *declared_columns,
            *(name for name in stored.columns if name not in declared_columns),
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from that table."""
        self.require_writable(table)
        _build_writer(table, df).mode("overwrite").parquet(self.path(table))

    def overwrite_unless_empty(self, table: Table, df: DataFrame) -> None:
        """Overwrite a snapshot table, keeping the existing data if ``df`` is empty."""
        if not df.isEmpty():
            self.overwrite(table, _rebalance(table, df))

    def insert_absent(
        self, table: Table, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append only the rows whose key is not already in the table, making the call idempotent."""
        self.require_writable(table)
        if self.has(table):
            existing_keys = self.read(table).select(
                F.struct(*key_columns).alias("stored_key")
            )
            df = df.join(
                existing_keys,
                F.struct(*key_columns) == existing_keys["stored_key"],
                "left_anti",
            )
        _build_writer(table, _rebalance(table, df)).mode("append").parquet(
            self.path(table)
        )

    def overwrite_seasons(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the seasons present in ``df``, using dynamic partition overwrite.

        The new files are staged and committed only after every task has succeeded, so a failed job leaves
        the table unchanged and ``df`` may read from the table itself.
        """
        self.require_writable(table)
        writer = (
            _build_writer(table, df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path(table))

    def replace_seasons(self, table: Table, batch: DataFrame) -> list[int]:
        """Replace the season partitions present in ``batch`` and return their years. An empty batch is a no-op.

        All partitions share one schema, so the other seasons are rewritten if and only if the batch
        adds a column or widens a type. The batch is evaluated twice; persist it if it is expensive to compute.
        """
        seasons = collect_seasons(_with_checked_year(table, batch))
        if not seasons:
            return []
        stored = self.read_as_stored(table)
        batch = _rebalance(table, batch)
        if stored is None:
            output = batch
        elif common_schema([stored.schema, batch.schema]) == common_schema(
            [stored.schema]
        ):
            output = conform_to_schema(batch, stored.schema)
        else:
            output = union_with_schema_evolution(
                [stored.filter(~F.col("year").isin(seasons)), batch]
            )
        self.overwrite_seasons(table, output)
        return seasons

    def import_from(self, source: "Lake", tables: Iterable[Table]) -> None:
        """Copy tables from another lake or a single-file export, skipping any missing from the source.

        Fails if a target table already exists.
        """

        def copy_table(table: Table) -> None:
            df = source.read_as_stored(table)
            if df is not None:
                _build_writer(table, df).parquet(self.path(table))

        map_concurrently(self.spark, copy_table, tables)

    def working_copy(self, *tables: Table) -> "Lake":
        """Create a scratch lake with unsorted copies of the tables, for running a job in isolation."""
        scratch_lake = Lake.scratch(self.spark)
        scratch_lake.import_from(self, [replace(table, sort_by=()) for table in tables])
        return scratch_lake

    def require_writable(self, *tables: Table) -> None:
        """Raise ``LayoutError`` if any of the tables is a flat export.

        This library does not own exported files, and partition directories written beside them would hide them.
        """
        for table in tables:
            root_files = [
                entry.name
                for entry in files.entries(self.spark, self.path(table))
                if not entry.is_folder
            ]
            if f"{table.stored_as}.parquet" in root_files or (
                root_files and table.seasonal
            ):
                raise LayoutError(
                    f"{self.path(table)} is a flat export; import it into a new lake first."
                )


@lru_cache(maxsize=256)
def _infer_widened_schema(lake: Lake, table: Table, version: str) -> StructType:
    """Widen the declared schema to fit the stored types. Cached per ``version`` because inference runs a Spark job."""
    stored = lake.read_as_stored(table)
    column_types = {field.name: field.dataType for field in table.schema}
    for field in stored.schema if stored is not None else ():
        # If there is no common type, keep the declared one and let the scan convert the data or fail.
        with suppress(KeyError, TypeError):
            column_types[field.name] = common_type(
                column_types[field.name], field.dataType
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _with_checked_year(table: Table, df: DataFrame) -> DataFrame:
    """Add a check that fails the write on a null year, since no season overwrite could ever replace that row."""
    return df.withColumn(
        "year", F.coalesce("year", F.raise_error(f"A row of {table.name} has no year."))
    )


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance new rows to produce evenly sized files. Rows read from a table keep their existing partitioning."""
    if not table.seasonal:
        return df.hint("rebalance")
    salted = df.withColumn("_salt", F.spark_partition_id() % _SALTS_PER_SEASON)
    return salted.hint("rebalance", "year", "_salt").drop("_salt")


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Build a writer that sorts each file by the table's sort keys, so filters on them can skip most Parquet pages."""
    if table.seasonal:
        df = _with_checked_year(table, df)
    sort_by = [name for name in table.sort_by if name in df.columns]
    writer = (df.sortWithinPartitions(*sort_by) if sort_by else df).write.option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    return writer.partitionBy("year") if table.seasonal else writer
