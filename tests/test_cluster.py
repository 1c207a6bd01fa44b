from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from seasonlake import cluster
from seasonlake.sources import files


def test_scratch_paths_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in cluster.new_scratch_path(spark, "example")
    assert all(
        checkpoint_dir in file
        for file in cluster.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = (
        session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.new_scratch_path(session, "example")


@pytest.mark.parametrize("save", [cluster.checkpoint, cluster.materialize])
def test_string_size_counts_toward_broadcast_threshold(spark, save):
    def save_strings(length: int) -> cluster.SavedResult:
        df = spark.range(40).selectExpr("id", f"repeat('x', {length}) AS text")
        return cluster.save_with_metrics(df, save, top=F.max("id"))

    small_result = save_strings(10)
    large_result = save_strings(1 << 20)
    assert (small_result.count, small_result.metrics, small_result.fits_broadcast) == (
        40,
        {"top": 39},
        True,
    )
    assert (large_result.count, large_result.fits_broadcast) == (40, False)


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert cluster.ensure_parallelism(df) is df
    assert (
        cluster.ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions() == parallelism
    )


def test_map_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        cluster.map_concurrently(
            spark, lambda size: results.append(1 / spark.range(size).count()), [0, 1, 2]
        )
    assert sorted(results) == [0.5, 1]


def test_cleanup_deletes_only_scratch_tables_owned_by_process(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    scratch_df = cluster.materialize(spark.range(3))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_file = scratch_df.inputFiles()[0]
    cluster.delete_materialized(scratch_df, external_df)
    cluster.delete_owned_folder(spark, str(tmp_path / "given"))
    assert not files.exists(spark, scratch_file) and external_df.count() == 3
