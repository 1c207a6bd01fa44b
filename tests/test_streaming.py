"""Test streaming jobs with late data, duplicates and mid-batch failures. Final results are compared with SQL elsewhere.

All responses, including the malformed ones, are synthetic.
"""

import itertools
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from seasonlake.schemas import MATCHES
from seasonlake.streaming import feed_jobs, match_jobs
from seasonlake.streaming.job import StreamJob
from seasonlake.streaming.keyed_table import KeyedTable
from seasonlake.streaming.replay import replay
from tests.builders import (
    TABLES,
    award_record,
    breakdown,
    match,
    match_record,
    response,
    write_export,
)
from tests.compare import assert_rows_equal


class MicroBatchRunner:
    """Feed rows to a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, spark, folder, job_factory, *tables: str):
        self.spark = spark
        self.folder = folder
        self.build = job_factory
        self.tables = tables
        self.deliveries = itertools.count()

    def drop_off(self, *rows_per_table: list[dict]):
        """Write one list of rows per table, and return the job without running it."""
        write_export(
            self.folder / f"delivery{next(self.deliveries)}",
            **dict(zip(self.tables, rows_per_table)),
        )
        streams = (
            self.spark.readStream.schema(table.schema).parquet(
                f"{self.folder}/delivery*/{table.stored_as}.parquet"
            )
            for table in map(TABLES.get, self.tables)
        )
        return self.build(*streams, str(self.folder / "job"))

    def deliver(self, *rows_per_table: list[dict]):
        job = self.drop_off(*rows_per_table)
        job.catch_up()
        return job.result()


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(MicroBatchRunner, spark, tmp_path)


def test_late_response_does_not_overwrite_newer_data(spark, inbox, export, tmp_path):
    def build_record(key: str, score: int) -> dict:
        return match_record(match(key, red_score=score))

    existing_df = export(matches=[match("2026a_qm1"), *[match("2026a_qm2")] * 2]).read(
        MATCHES
    )
    runner = inbox(
        partial(feed_jobs.match_upsert_job, stored=existing_df), "feed_matches"
    )
    runner.deliver(
        [
            response(
                1,
                [build_record("2026a_qm1", 1), build_record("2026a_qm1", 2)],
                minute=5,
            ),
            response(2, None),
        ]
    )
    result_df = runner.deliver(
        [
            response(
                3, [build_record("2026a_qm1", 3), build_record("2026a_qm3", 4), {}]
            ),
            response(2, None),
        ]
    )

    expected = [("2026a_qm1", 2, 1), ("2026a_qm2", 10, None), ("2026a_qm3", 4, 3)]
    assert_rows_equal(result_df.select("key", "red_score", "fetch_id"), expected)
    quarantined_df = feed_jobs.match_quarantine(spark, str(tmp_path / "job")).read()
    assert_rows_equal(
        quarantined_df.select("fetch_id", "position"), [(2, None), (3, 2)]
    )


def test_late_response_does_not_restore_deleted_awards(inbox):
    runner = inbox(feed_jobs.award_refresh_job, "feed_awards")
    awards = [award_record(1, "Winner", "team1", "team2")]
    assert (
        runner.deliver([response(1, awards), response(2, "<html>", minute=9)]).count()
        == 2
    )
    assert runner.deliver([response(4, [], minute=2)]).isEmpty()
    assert runner.deliver([response(3, awards, minute=1)]).isEmpty()


def test_late_match_merges_two_sessions(inbox):
    runner = inbox(match_jobs.play_sessions_job, "matches")
    initial_matches = [
        match("2026a_qm1", time=100),
        match("2026a_qm3", time=3700),
        match("2026a_qm4", time=5501),
    ]
    assert runner.deliver(initial_matches).count() == 3
    result_df = runner.deliver([match("2026a_qm2", time=1900), initial_matches[0]])
    assert_rows_equal(
        result_df, [("2026a", 100, 3700, 3, 1800.0), ("2026a", 5501, 5501, 1, None)]
    )


def test_match_and_breakdown_join_in_either_arrival_order(inbox):
    def build_breakdown(key: str) -> dict:
        return breakdown(key, {"red": {"totalPoints": 10}})

    runner = inbox(match_jobs.match_breakdown_join_job, "matches", "score_breakdowns")
    assert runner.deliver(
        [match("2026a_qm1")], [build_breakdown("2026a_qm2")]
    ).isEmpty()
    result_df = runner.deliver(
        [match("2026a_qm1"), match("2026a_qm2")], [build_breakdown("2026a_qm1")]
    )
    assert_rows_equal(
        result_df.select("key", "red_total"), [("2026a_qm1", 10), ("2026a_qm2", 10)]
    )


@pytest.mark.parametrize("written", [False, True])
def test_mid_batch_failure_does_not_lose_or_duplicate_rows(inbox, written):
    runner = inbox(match_jobs.team_progress_job, "matches")
    runner.deliver([match("2026a_qm2", blue=(), red_score=20, time=2)])
    job = runner.drop_off([match("2026a_qm1", blue=(), red_score=10, time=1)])

    def fail_batch(batch_df, batch_id):
        if written:
            job.table.upsert(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        replace(job, write_batch=fail_batch).catch_up()
    result_df = runner.deliver([match("2026a_qm3", blue=(), red_score=35, time=3)])
    assert_rows_equal(result_df, [("2026a", "team1", 3, 10, 35, 25)])


def test_hourly_windows_use_utc_regardless_of_session_time_zone(inbox, setting):
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    responses = [response(1, [], minute=1), response(2, [1, 2], minute=59)]
    health_df = inbox(feed_jobs.feed_health_job, "feed_matches").deliver(responses)
    assert_rows_equal(
        health_df.selectExpr(
            "unix_seconds(hour_start) % 3600", "responses", "empty", "records"
        ),
        [(0, 2, 1, 2)],
    )


def test_replay_runs_multiple_batches_and_preserves_session_config(spark, export):
    batch_counts = []

    def build_counting_job(matches_df, folder):
        job = StreamJob.keyed_by(matches_df, folder, ["key"])
        return replace(
            job,
            write_batch=lambda batch_df, batch_id: batch_counts.append(
                (batch_id, batch_df.count())
            ),
        )

    original_conf = spark.conf.getAll
    replay(
        export(matches=[match(f"2026a_qm{number}") for number in range(300)]),
        [MATCHES],
        build_counting_job,
    )
    assert batch_counts == [(0, 100), (1, 100), (2, 100)]
    assert spark.conf.getAll == original_conf


def test_compaction_drops_superseded_rows_and_uncommitted_writes_are_ignored(
    spark, tmp_path
):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key string, value int")

    table = KeyedTable(
        spark, str(tmp_path), create_df().schema, ["key"], compact_every=2
    )
    table.seed(create_df(("a", 0), ("b", 0)))
    for batch_id, change in enumerate([("a", 1), ("a", 2), ("c", 3), ("b", 4)]):
        table.upsert(create_df(change), batch_id)
    table.seed(create_df(("z", 0)))
    uncommitted_writer = create_df(("a", 9)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "changes_4_attempt"))

    assert_rows_equal(table.read(), [("a", 2), ("b", 4), ("c", 3)])
    assert all("snapshot_3_" in file for file in table.read().inputFiles())


def test_table_cleans_up_only_its_own_expired_directories(spark, tmp_path):
    batch_df = spark.range(1).selectExpr("id", "1 AS value")
    (tmp_path / "changes_0_stranger").mkdir()
    table = KeyedTable(spark, str(tmp_path), batch_df.schema, ["id"], compact_every=2)
    for batch_id in range(8):
        table.upsert(batch_df, batch_id)
    remaining_dirs = sorted(path.name.rsplit("_", 1)[0] for path in tmp_path.iterdir())
    assert remaining_dirs == [
        "changes_0",
        "changes_6",
        "changes_7",
        "snapshot_5",
        "snapshot_7",
    ]


def test_late_response_updates_and_retracts_alerts(inbox):
    def build_response(fetch_id: int, *red_scores: int) -> dict:
        records = [
            match_record(match("2026a_qm1", red_score=score)) for score in red_scores
        ]
        return response(fetch_id, records, minute=fetch_id)

    def run_batch(*responses: dict):
        return runner.deliver(list(responses)).select(
            "fetch_id", "old_red", "new_red", "winner_changed"
        )

    runner = inbox(feed_jobs.score_corrections_job, "feed_matches")
    assert_rows_equal(
        run_batch(
            build_response(1, 10), build_response(5, 99, 3), build_response(6, 50, -1)
        ),
        [(5, 10, 3, True)],
    )
    assert_rows_equal(
        run_batch(build_response(2, 20), build_response(1, 10)),
        [(2, 10, 20, False), (5, 20, 3, True)],
    )
    assert_rows_equal(
        run_batch(build_response(3, 3)), [(2, 10, 20, False), (3, 20, 3, True)]
    )
