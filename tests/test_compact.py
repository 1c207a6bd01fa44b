"""Tests for feed compaction, using synthetic responses."""

import pytest
from seasonlake.jobs.compact import compact_responses
from seasonlake.schemas import SEASON_FETCHES
from seasonlake.sources.lake import Lake
from tests.builders import match, match_record
from tests.compare import assert_rows_equal


def result(red_score):
    return [match_record(match("2026a_qm1", red_score=red_score))]


def test_compaction_preserves_incomplete_season_status(spark, lake):
    fetch_status = (2026, 3, 1, 0, False)
    lake.overwrite(
        SEASON_FETCHES, spark.createDataFrame([fetch_status], SEASON_FETCHES.schema)
    )
    target = Lake.scratch(spark)
    compact_responses(lake, target)
    assert_rows_equal(target.read(SEASON_FETCHES), [fetch_status])


def test_in_place_compaction_is_rejected(lake):
    with pytest.raises(ValueError, match="another folder"):
        compact_responses(lake, Lake(lake.spark, f"file:{lake.root}/"))
