"""Shared streaming job support: startup, checkpoint recovery, deduplication and result storage.

Results can arrive days late and must not be dropped, so no job sets a watermark. State therefore grows
with the number of keys, and is kept in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seasonlake.streaming.keyed_table import KeyedTable

# State store defaults, used unless overridden in the session config.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that upserts each micro-batch into a table.

    The checkpoint, state and table are all stored under ``folder``. A job restarted with the same directory
    resumes from its checkpoint without losing or duplicating rows.

    Attributes:
        rows: the streaming DataFrame. For aggregations, each micro-batch contains only the updated groups.
        table: the sink table.
        present: transforms the table's rows into the job's result.
        write_batch: optional ``foreachBatch`` handler that replaces the default upsert.
        partitions: number of state partitions, fixed at the first start. Defaults to the session's shuffle partitions.
    """

    rows: DataFrame
    folder: str
    table: KeyedTable
    present: Callable[[DataFrame], DataFrame] = _identity
    write_batch: Callable[[DataFrame, int], None] | None = None
    partitions: int | None = None

    @classmethod
    def keyed_by(
        cls,
        rows: DataFrame,
        folder: str,
        key: Sequence[str],
        *,
        version: Sequence[str] = (),
        present: Callable[[DataFrame], DataFrame] = _identity,
    ) -> "StreamJob":
        """Create a job that upserts by ``key`` into a table with the same schema as the stream."""
        return cls(
            rows,
            folder,
            KeyedTable(rows.sparkSession, f"{folder}/table", rows.schema, key, version),
            present,
        )

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start the query in the background, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        writer = self.rows.writeStream.foreachBatch(
            self.write_batch or self.table.upsert
        ).outputMode("update")
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _override_conf(spark, settings):
            return writer.trigger(**trigger_kwargs).start(
                checkpointLocation=f"{self.folder}/progress"
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Read the job's current result from the sink table."""
        return self.present(self.table.read())


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key across all micro-batches.

    Streaming deduplication sends all rows for a key to one task. To limit skew, each Arrow batch is
    deduplicated locally before that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
