from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from seasonlake.operators.evolution import common_type, union_with_schema_evolution
from seasonlake.schemas import AWARD_TYPES, MATCHES, TEAMS
from seasonlake.sources.lake import LayoutError
from tests.builders import match, team
from tests.compare import assert_rows_equal, list_data_files


@pytest.fixture
def matches(export):
    """Return a function that builds a matches DataFrame from match keys."""
    return lambda *match_keys: export(matches=map(match, match_keys)).read(MATCHES)


@pytest.fixture
def two_seasons(lake, matches):
    lake.overwrite(MATCHES, matches("2023a_qm1", "2024a_qm1", "2024a_qm2"))
    return lake


def keys(lake):
    return sorted(row.key for row in lake.read_as_stored(MATCHES).collect())


def test_missing_table_raises_unless_using_read_or_empty(lake):
    assert lake.read_or_empty(MATCHES).schema == MATCHES.schema
    assert lake.read_or_empty(MATCHES).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lake.read(MATCHES)


def test_replace_seasons_fails_on_corrupt_table(lake, matches):
    partition_dir = Path(lake.path(MATCHES), "year=2023")
    partition_dir.mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    (partition_dir / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)footer"):
        lake.replace_seasons(MATCHES, matches("2024a_qm1"))


def test_replace_seasons_does_not_rewrite_other_partitions(two_seasons, matches):
    files_before = list_data_files(two_seasons.path(MATCHES), "year=2023")
    for _ in range(2):
        assert two_seasons.replace_seasons(
            MATCHES, matches("2024b_qm9", "2025a_qm1")
        ) == [2024, 2025]
        assert keys(two_seasons) == ["2023a_qm1", "2024b_qm9", "2025a_qm1"]
    assert list_data_files(two_seasons.path(MATCHES), "year=2023") == files_before


def test_empty_batch_is_noop(two_seasons, matches):
    version_before = two_seasons.version(MATCHES)
    assert (
        two_seasons.replace_seasons(MATCHES, matches().withColumn("extra", F.lit(1)))
        == []
    )
    assert two_seasons.version(MATCHES) == version_before


def test_failed_batch_preserves_existing_rows(two_seasons, matches):
    failing_df = matches("2024b_qm9").withColumn(
        "time", F.raise_error("made-up task failure").cast("bigint")
    )
    with pytest.raises(Exception, match="made-up task failure"):
        two_seasons.replace_seasons(MATCHES, failing_df)
    assert keys(two_seasons) == ["2023a_qm1", "2024a_qm1", "2024a_qm2"]


def test_null_partition_key_is_rejected(lake, export):
    with pytest.raises(Exception, match="has no year"):
        lake.replace_seasons(
            MATCHES, export(matches=[match("2024a_qm1", year=None)]).read(MATCHES)
        )


def test_wider_batch_evolves_schema_of_all_partitions(two_seasons, matches):
    batch_df = matches("2024b_qm9").withColumns(
        {"match_number": F.lit("9a"), "origin": F.lit("reload")}
    )
    two_seasons.replace_seasons(MATCHES, batch_df)
    stored_df = two_seasons.read_as_stored(MATCHES).select(
        "key", "match_number", "origin"
    )
    assert_rows_equal(
        stored_df, [("2023a_qm1", "1", None), ("2024b_qm9", "9a", "reload")]
    )
    assert (
        len(
            {
                tuple(pq.read_schema(file).types)
                for file in list_data_files(two_seasons.path(MATCHES))
            }
        )
        == 1
    )


def test_narrower_batch_is_widened_to_table_schema(two_seasons, matches):
    files_before = list_data_files(two_seasons.path(MATCHES), "year=2023")
    two_seasons.replace_seasons(
        MATCHES, matches("2024b_qm9").withColumn("time", F.lit(7)).drop("red_score")
    )
    assert_rows_equal(
        two_seasons.read(MATCHES).select("year", "time", "red_score"),
        [(2023, None, 10), (2024, 7, None)],
    )
    assert list_data_files(two_seasons.path(MATCHES), "year=2023") == files_before


def test_flat_export_is_read_only(export, matches):
    with pytest.raises(LayoutError):
        export(matches=[match("2023a_qm1")]).replace_seasons(
            MATCHES, matches("2024a_qm1")
        )


def test_import_fails_if_table_exists(two_seasons, export):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        two_seasons.import_from(export(matches=[match("2020a_qm1")]), [MATCHES, TEAMS])


def test_empty_snapshot_does_not_overwrite_table(lake, export):
    lake.overwrite_unless_empty(TEAMS, export(teams=[team(1)]).read(TEAMS))
    lake.overwrite_unless_empty(TEAMS, export(teams=[]).read(TEAMS))
    assert_rows_equal(lake.read(TEAMS).select("key"), [("team1",)])


def test_insert_absent_preserves_existing_rows(spark, lake):
    for rows in ([(0, None)], [(0, "Renamed"), (1, "New")], [(1, "Newer")]):
        lake.insert_absent(
            AWARD_TYPES, spark.createDataFrame(rows, AWARD_TYPES.schema), ["award_type"]
        )
    assert_rows_equal(lake.read(AWARD_TYPES), [(0, None), (1, "New")])


def test_overwrite_respects_max_rows_per_file(lake, matches, monkeypatch):
    monkeypatch.setattr("seasonlake.sources.lake.MAX_ROWS_PER_FILE", 2)
    lake.overwrite(MATCHES, matches(*(f"2024a_qm{number}" for number in range(5))))
    assert sorted(
        pq.read_metadata(file).num_rows for file in list_data_files(lake.path(MATCHES))
    ) == [1, 2, 2]


@pytest.mark.parametrize(
    ("first", "second", "common"),
    [
        ("int", "bigint", "bigint"),
        ("int", "string", "string"),
        ("float", "bigint", "double"),
        ("void", "date", "date"),
        ("array<int>", "array<string>", "array<string>"),
    ],
)
def test_common_types(spark, first, second, common):
    first, second, common = map(DataType.fromDDL, (first, second, common))
    assert common_type(first, second) == common_type(second, first) == common


def test_union_rejects_incompatible_types(spark):
    with pytest.raises(TypeError, match="array<int> and int"):
        union_with_schema_evolution(
            [spark.sql("SELECT array(1) AS x"), spark.sql("SELECT 1 AS x")]
        )
