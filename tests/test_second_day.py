"""Test rerunning jobs after partition reloads and schema changes. All source data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from seasonlake.plans import adhoc, momentum
from seasonlake.schemas import EVENTS, MATCHES
from seasonlake.streaming.follow import build_follow_job
from tests.builders import event, match
from tests.compare import assert_rows_equal


def test_streaming_job_fails_instead_of_double_counting_reloaded_season(
    lake, export, tmp_path
):
    season_df = export(matches=[match("2026a_qm1", time=5)]).read(MATCHES)
    lake.replace_seasons(MATCHES, season_df)
    job = build_follow_job(lake, "play-sessions", str(tmp_path / "job"))
    lake.replace_seasons(MATCHES, season_df)
    with pytest.raises(StreamingQueryException, match="Reloaded: matches year=2026"):
        job.catch_up()


def test_batch_sql_and_streaming_queries_work_after_type_widening(
    spark, lake, export, tmp_path
):
    lake.import_from(
        export(matches=[match("2025a_qm1")], events=[event("2026a")]), [MATCHES, EVENTS]
    )
    assert dict(lake.read(MATCHES).dtypes)["match_number"] == "int"
    batch_df = export(matches=[match("2026a_qm1")]).read(MATCHES)
    lake.replace_seasons(MATCHES, batch_df.withColumn("match_number", F.lit(1 << 40)))

    assert momentum.team_momentum(spark, lake.root).count() == 2
    match_numbers_df = adhoc.sql_parameterized(
        spark, lake.root, statement="SELECT match_number FROM lake_matches"
    )
    assert_rows_equal(match_numbers_df, [(1,), (1 << 40,)])
    job = build_follow_job(lake, "team-progress", str(tmp_path / "job"))
    job.catch_up()
    assert job.result().count() == 4
