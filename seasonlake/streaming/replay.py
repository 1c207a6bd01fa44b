"""Replay stored tables through a streaming job to simulate live input."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import (
    map_concurrently,
    new_scratch_path,
    get_shuffle_partitions,
    ensure_parallelism,
)
from seasonlake.schemas import Table
from seasonlake.sources import files
from seasonlake.sources.lake import Lake
from seasonlake.streaming.job import StreamJob

DEFAULT_DELIVERIES = 3


def replay(
    lake: Lake,
    tables: Sequence[Table],
    build_job: Callable[..., StreamJob],
    num_batches: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the tables through ``build_job(*streams, folder)`` in a scratch directory and return the result.

    Rows are assigned to input batches round-robin, so adjacent rows and duplicates arrive in different
    batches. The job stops after the first input batch, and a new one resumes from its checkpoint to
    process the rest.
    """
    spark = lake.spark
    scratch_dir = new_scratch_path(lake.spark, "replay")

    def get_input_dir(table: Table) -> str:
        return f"{scratch_dir}/inbox/{table.name}"

    def write_batch(table_batch: tuple[Table, int]) -> None:
        table, batch_id = table_batch
        batch_df = lake.read(table).filter(
            F.col("_metadata.row_index") % num_batches == batch_id
        )
        ensure_parallelism(batch_df).write.parquet(f"{get_input_dir(table)}/{batch_id}")

    def count_batch_files(table: Table) -> int:
        return len(files.entries(spark, f"{get_input_dir(table)}/0"))

    def read_stream(table: Table) -> DataFrame:
        reader = spark.readStream.schema(lake.schema(table)).option(
            "maxFilesPerTrigger", count_batch_files(table)
        )
        return reader.parquet(f"{get_input_dir(table)}/*")

    for batch_ids in (range(1), range(1, num_batches)):
        map_concurrently(
            spark,
            write_batch,
            [(table, batch_id) for table in tables for batch_id in batch_ids],
        )
        # Each state store partition costs a commit per micro-batch, so cap partitions at the input file count.
        num_partitions = min(
            get_shuffle_partitions(spark), max(map(count_batch_files, tables))
        )
        job = replace(
            build_job(*map(read_stream, tables), f"{scratch_dir}/job"),
            partitions=num_partitions,
        )
        job.catch_up()
    job.table.compact()
    return job.result()
