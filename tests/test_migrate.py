import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seasonlake import Lake
from seasonlake.jobs import migrate
from seasonlake.schemas import EVENTS, LEGACY_MATCHES, MATCHES, SCORE_BREAKDOWNS
from tests.builders import breakdown, event, match
from tests.compare import assert_rows_equal, list_data_files, rows_of


@pytest.fixture
def wide(lake, export):
    """Write a matches table with the legacy wide schema to ``lake`` and return its DataFrame."""
    rows = [
        match("2023a_qm1", time=-1, score_breakdown='{ "a" : 1 }'),
        match("2024a_qm1"),
        match("2024a_qm2"),
    ]
    legacy_df = export(legacy_matches=rows).read(LEGACY_MATCHES)
    lake.overwrite(MATCHES, legacy_df)
    return legacy_df


def assert_split(lake, legacy_df):
    matches_df = lake.read_as_stored(MATCHES)
    assert matches_df.columns == MATCHES.columns
    assert_rows_equal(
        matches_df.join(lake.read(SCORE_BREAKDOWNS), ["key", "year"], "full").select(
            legacy_df.columns
        ),
        rows_of(legacy_df),
    )


def test_split_overwrites_existing_breakdowns_and_is_idempotent(lake, wide, export):
    lake.import_from(
        export(score_breakdowns=[breakdown("2010z_qm1", "{}")]), [SCORE_BREAKDOWNS]
    )
    assert migrate.split_breakdowns(lake)
    assert_split(lake, wide)
    written_files = list_data_files(lake.root)
    assert not migrate.split_breakdowns(lake)
    assert list_data_files(lake.root) == written_files


def test_split_recovers_from_interruption_between_writes(lake, wide, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lake, "overwrite_seasons", raise_interrupted)
        migrate.split_breakdowns(lake)
    assert lake.has(SCORE_BREAKDOWNS)
    assert migrate.split_breakdowns(lake)
    assert_split(lake, wide)


def test_resumed_split_preserves_breakdowns_of_migrated_seasons(lake, wide):
    lake.overwrite(SCORE_BREAKDOWNS, wide.select(SCORE_BREAKDOWNS.columns))
    lake.overwrite_seasons(MATCHES, wide.filter("year = 2023").drop("score_breakdown"))
    assert migrate.split_breakdowns(lake)
    assert_split(lake, wide)


def test_split_is_noop_when_table_is_missing(lake):
    assert not migrate.split_breakdowns(lake)


def test_consolidate_merges_schemas_and_skips_non_season_directories(
    lake, export, tmp_path
):
    legacy_files = {
        "year=2004": {"key": ["too early"]},
        "year=2005": {
            "key": ["a", "a"],
            "year": pa.array([2005] * 2, "int32"),
            "n": pa.array([1, 1], "int32"),
        },
        "year=2007": {"n": [2**40], "key": ["b"], "time": [5]},
        "backup": {"key": ["not a season"]},
    }
    for dir_name, columns in legacy_files.items():
        (tmp_path / "old/matches" / dir_name).mkdir(parents=True)
        pq.write_table(
            pa.table(columns), tmp_path / "old/matches" / dir_name / "data.parquet"
        )
    (tmp_path / "old/matches/year=2008").mkdir()
    lake.import_from(
        export(matches=[match("2020a_qm1")], events=[event("2020a")]), [MATCHES, EVENTS]
    )

    assert migrate.consolidate(lake, str(tmp_path / "old")) == [MATCHES]
    merged_df = lake.read_as_stored(MATCHES).select("key", "year", "n", "time")
    assert_rows_equal(
        merged_df, [("a", 2005, 1, None), ("a", 2005, 1, None), ("b", 2007, 2**40, 5)]
    )
    assert_rows_equal(lake.read(EVENTS).select("key"), [("2020a",)])
