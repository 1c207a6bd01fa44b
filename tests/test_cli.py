"""End-to-end CLI tests: fetch from an API mirror, then load, query and stream the lake. API responses are synthetic."""

import json

import pytest

from seasonlake.cli import main
from seasonlake.schemas import MATCHES, SCORE_BREAKDOWNS
from tests.builders import award_record, event, match, match_record, team, write_mirror
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("commands")
    responses = {
        "events/2026": [event("2026a", "Alpha")],
        "event/2026a/matches": [
            match_record(match("2026a_qm1")),
            match_record(match("2026a_f1", red_score=99)),
        ],
        "event/2026a/awards": [award_record(1, "Winner", "team1")],
        "teams/0": [team(1, nickname="Ones")],
        "teams/1": [],
    }
    root = str(base_dir / "lake")
    url = write_mirror(base_dir / "mirror", responses)
    main(
        ["fetch", root, "--url", url, "--seasons", "2026", "--teams", "--parallel", "1"]
    )
    main(["backfill", root, "--first", "2025", "--last", "2026", "--strict"])
    main(["refresh", root, "--season", "2026"])
    main(["teams", root])
    return root


@pytest.fixture
def output_of(spark, loaded, tmp_path):
    """Return a function that runs a command on the loaded lake and reads its Parquet output."""

    def run_command(command: str, *arguments: str):
        main([command, loaded, *arguments, "--output", str(tmp_path / "output")])
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


def test_named_query(output_of):
    assert_rows_equal(
        output_of("query", "team_award_counts", "--set", "team=team1"), [("Winner", 1)]
    )


def test_custom_sql(output_of):
    statement = "SELECT nickname FROM lake_teams WHERE team_number = :number"
    assert_rows_equal(output_of("sql", statement, "--set", "number=1"), [("Ones",)])


def test_custom_chart(output_of, tmp_path):
    bar_mark = {
        "data": {"from": "chart_rows", "filterBy": "$pick"},
        "x": "comp_level",
        "y": {"count": None},
    }
    spec_path = tmp_path / "chart.json"
    spec_path.write_text(
        json.dumps({"plot": [bar_mark, {"select": "toggleX", "as": "$pick"}]})
    )
    counts_df = output_of(
        "chart",
        "SELECT * FROM lake_matches",
        str(spec_path),
        "--choose",
        'comp_level=["f"]',
    )
    assert_rows_equal(
        counts_df, [(1, None, "comp_level", "f", None, None, 1, 1.0, 1.0, None)]
    )


@pytest.mark.parametrize(
    ("job", "rows"), [("match-upsert", 2), ("award-refresh", 1), ("score-counts", 2)]
)
def test_stream_reads_from_lake_directories(output_of, tmp_path, job, rows):
    assert (
        output_of("stream", job, str(tmp_path / "job")).filter("year = 2026").count()
        == rows
    )


def test_count_teams_uses_stored_sketches(output_of):
    assert_rows_equal(
        output_of("count-teams", "--season", "2026"),
        [("season", 2026, 2), ("all", None, 2)],
    )


def test_catalog_is_printed(loaded, capsys):
    main(["catalog", loaded])
    assert "red_teams" in capsys.readouterr().out


def test_legacy_files_are_consolidated_and_split(spark, lake, tmp_path):
    legacy_df = spark.sql(
        "SELECT '2010a_qm1' AS key, 2010 AS year, '{}' AS score_breakdown"
    )
    legacy_df.write.partitionBy("year").parquet(str(tmp_path / "old/matches"))
    main(["consolidate", lake.root, str(tmp_path / "old")])
    main(["split-breakdowns", lake.root])
    assert_rows_equal(lake.read(SCORE_BREAKDOWNS), legacy_df.collect())


def test_import_loads_export(lake, export):
    main(["import", lake.root, export(matches=[match("2024a_qm1")]).root])
    assert lake.read(MATCHES).count() == 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["backfill", "--first", "2020"], "2"),
        (["query", "teams_in_city", "--set", "town=x"], "city, state"),
        (["sql", "SELECT :unset"], "No value for :unset"),
        (["sql", "SELEC 1"], "Syntax error"),
    ],
)
def test_invalid_arguments_exit_with_error_message(loaded, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([arguments[0], loaded, *arguments[1:]])
