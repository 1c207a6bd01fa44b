"""Cluster utilities: shared scratch space, reliable checkpoints, size-checked broadcasts and concurrent jobs."""

import math
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Broadcast threshold on measured size; larger DataFrames use a shuffle join.
BROADCAST_BYTES = 32 << 20

_MAX_CONCURRENT_JOBS = 8
_checkpoint_root_lock = threading.Lock()
_owned_folders: set[str] = set()
_table_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def _get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    with _checkpoint_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="seasonlake-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared scratch space."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This has more overhead than ``checkpoint`` but is cheaper to read for large data. Spark also gets the actual
    table size, whereas a checkpoint inherits an estimate. Iterative self-joins need this, or the estimate's
    digit count grows exponentially until query planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    write_new_folder(rows, path, *partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _table_folders.pop(df, None):
            delete_owned_folder(df.sparkSession, path)


def write_new_folder(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet to a folder that must not exist yet, and track it as owned by this process."""
    rows.write.parquet(path, mode="error", partitionBy=list(partition_by) or None)
    _owned_folders.add(path)


def delete_owned_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder only if this process created it with ``write_new_folder``."""
    if path in _owned_folders:
        _owned_folders.remove(path)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@dataclass(frozen=True)
class SavedResult:
    """A saved DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if its measured size is within the threshold."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def save_with_metrics(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> SavedResult:
    """Save a DataFrame of scalar columns, computing its row count, size and ``metrics`` in the same pass."""
    string_size_exprs = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join([f"{8 * (len(rows.columns) + 1)}L", *string_size_exprs])
    observation = Observation()
    saved_df = save(
        rows.observe(
            observation,
            F.expr("count(*) AS row_count"),
            F.expr(f"nvl(sum({row_size_expr}), 0) AS size_bytes"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    metric_values = dict(observation.get)
    return SavedResult(
        saved_df,
        metric_values.pop("row_count"),
        metric_values.pop("size_bytes"),
        metric_values,
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small scan so expensive per-row work uses every core. No-op if it has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, total: int, per_task: int) -> int:
    """Return the partition count for ``total`` rows or bytes at about ``per_task`` each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(total / per_task))


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so straggler tasks do not leave the cluster idle.

    If a job fails, its exception is raised after the other jobs finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
