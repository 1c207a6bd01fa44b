"""Merge-on-read upserts over plain Parquet, with write cost proportional to batch size rather than table size."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seasonlake.cluster import delete_owned_folder, write_new_folder
from seasonlake.operators.evolution import conform_to_schema
from seasonlake.sources import files

_BATCH_FIELD = StructField("_batch", LongType())
_SEED_BATCH = -1


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per ``key``: the highest ``version``, with ties broken by the latest batch.

    Each write goes to a new ``changes_<batch>_<attempt>`` directory, and only one committed directory per batch is
    read. Retrying a failed batch is therefore idempotent, and writes do not affect concurrent readers.
    Every ``compact_every`` batches, the current rows are compacted into a ``snapshot``, dropping superseded
    rows. The directories it replaces are retained for active readers and deleted at the next compaction.
    Directories written by an earlier process are left to the storage lifecycle policy.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    version: Sequence[str] = ()
    compact_every: int = 32

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table has already been written. Missing columns are set to null."""
        if not self._live_folders():
            batch = conform_to_schema(df, self.schema).withColumn(
                _BATCH_FIELD.name, F.lit(_SEED_BATCH).cast("bigint")
            )
            self._write(self._current(batch), "snapshot", _SEED_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Without ``version`` columns, keys must be unique within the batch."""
        batch = conform_to_schema(df, self.schema).withColumn(
            _BATCH_FIELD.name, F.lit(batch_id).cast("bigint")
        )
        self._write(
            self._current(batch) if self.version else batch, "changes", batch_id
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Merge the changes into a new snapshot. Must not run concurrently with an upsert."""
        active_paths = self._live_folders()
        if len(active_paths) > 1:
            superseded_paths = {
                f"{self.folder}/{entry.name}"
                for entry in files.entries(self.spark, self.folder)
            }
            self._write(self._merged(active_paths), "snapshot", max(active_paths))
            for path in superseded_paths - set(active_paths.values()):
                delete_owned_folder(self.spark, path)

    def read(self) -> DataFrame:
        return self._merged(self._live_folders()).drop(_BATCH_FIELD.name)

    def _merged(self, active_paths: dict[int, str]) -> DataFrame:
        storage_schema = StructType([*self.schema, _BATCH_FIELD])
        if not active_paths:
            return conform_to_schema(self.spark.range(0), storage_schema.toNullable())
        df = self.spark.read.schema(storage_schema).parquet(*active_paths.values())
        return self._current(df) if len(active_paths) > 1 else df

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key.

        Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
        """
        values = F.struct(*(name for name in df.columns if name not in self.key))
        latest_values = F.max_by(
            values, F.struct(*self.version, _BATCH_FIELD.name)
        ).alias("newest")
        return (
            df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*")
            .select(df.columns)
        )

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        write_new_folder(df, f"{self.folder}/{kind}_{batch_id}_{uuid.uuid4().hex}")

    def _live_folders(self) -> dict[int, str]:
        """Return the committed paths of the latest snapshot and subsequent changes, keyed by batch ID."""
        write_attempts = []
        for entry in files.entries(self.spark, self.folder):
            kind, batch_id, _ = entry.name.split("_")
            write_attempts.append(
                (int(batch_id), kind == "snapshot", f"{self.folder}/{entry.name}")
            )
        active_paths = {}
        for batch_id, is_snapshot, path in sorted(write_attempts, reverse=True):
            if files.exists(self.spark, f"{path}/_SUCCESS"):
                active_paths[batch_id] = path
                if is_snapshot:
                    break
        return active_paths
