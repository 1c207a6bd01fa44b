"""Check dashboard queries against hand-computed results for one small season."""

import pytest

from seasonlake import Lake
from seasonlake.operators import kept
from seasonlake.plans import awards, lookups, momentum, phase_traces, winning_scores
from seasonlake.schemas import EVENTS, MATCHES
from tests.builders import breakdown, event, hub_side, match, write_export
from tests.compare import assert_rows_equal, rows_of

SEASON_MATCHES = [
    match("2024a_qm1", (1, 2), (3, 4), 10, 50, 100),
    match("2024a_qm2", (1, 3), (2, 4), 20, 30, 200),
    match("2024a_qm3", (4, 5), (1, 2), 40, 0, None),
    match("2024x_qm1", (1,), (2,), 20, 20, 300),
    match("2024x_qm2", (2,), (1,), 50, 40, 400),
    match("2024a_qm4", (1, 2), (3, 4), -1, -1, 500),
    match("2024a_f1", (1, 2), (3, 4), 60, 45, 600),
]
FINAL_BREAKDOWN = {
    "red": {**hub_side(60, 10, 5, 4, 6, 7, 8), "autoPoints": 10},
    "blue": hub_side(45, 12, 0, 9, None, 3, 4),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("season"),
        matches=SEASON_MATCHES,
        events=[
            event("2024a", "Alpha", 0, start_date="2024-03-06"),
            event("2024x", "Exhibition", 99),
        ],
        score_breakdowns=[
            breakdown(row["key"], FINAL_BREAKDOWN if row["comp_level"] == "f" else None)
            for row in SEASON_MATCHES
        ],
    )


def test_season_averages_include_unplayed_matches(spark, root):
    assert_rows_equal(lookups.avg_red_score_by_year(spark, root), [(2024, 199 / 7)])
    assert_rows_equal(
        lookups.avg_alliance_score_by_year(spark, root), [(2024, 383 / 14)]
    )
    assert_rows_equal(lookups.avg_auto_points(spark, root), [(10.0,)])


def test_winning_scores_registers_temp_view(spark, root):
    winning_scores.winning_scores(spark, root, season=2024, labels={0: "Local"})
    expected = [
        (score, level, "Alpha", "Local")
        for score, level in [(50, "qm"), (30, "qm"), (40, "qm"), (60, "f")]
    ]
    assert_rows_equal(spark.sql("SELECT * FROM winning_scores_2024"), expected)


def test_facet_ignores_only_its_own_filter(spark, root):
    facets_df = winning_scores.winning_score_facets(
        spark, root, season=2024, score_range=(35, 55), levels=["qm"], event_types=None
    )
    assert_rows_equal(
        facets_df,
        [
            ("score", "20", 1),
            ("score", "40", 2),
            ("comp_level", "qm", 2),
            ("event_type", "Regional", 2),
        ],
    )


def test_unset_filters_match_all_rows(spark, root):
    counts_df = winning_scores.winning_score_explorer(
        spark, root, seasons=None, score_range=None
    )
    totals_df = counts_df.groupBy("facet", "bin_width").sum("n")
    assert_rows_equal(
        totals_df,
        [
            ("score", 2, 4),
            ("year", None, 4),
            ("comp_level", None, 4),
            ("event_type", None, 4),
        ],
    )


def test_percentiles_are_computed_per_colour_across_event_types(spark, root):
    percentiles_df = momentum.match_percentiles(spark, root, season=2024).select(
        "red_percentile", "blue_percentile"
    )
    assert_rows_equal(
        percentiles_df,
        [(0.0, 100.0), (25.0, 50.0), (75.0, 0.0), (25.0, 25.0), (100.0, 75.0)],
    )


def test_team_momentum_sorts_null_match_times_last(spark, root):
    teams_df = (
        momentum.team_momentum(spark, root, season=2024)
        .filter("event_key = '2024a'")
        .orderBy("team")
    )
    assert rows_of(teams_df.select("first_p", "last_p")) == [
        (0, 0),
        (0, 0),
        (100, 25),
        (100, 75),
        (75, 75),
    ]


def test_event_momentum_is_cached_until_source_tables_change(
    spark, root, lake, export, monkeypatch
):
    expected = [(2024, 10, "Alpha", 55.0, 35.0, -20.0, 32.596012026013, 5)]
    lake.import_from(Lake(spark, root), [MATCHES, EVENTS])
    assert_rows_equal(momentum.event_momentum(spark, lake.root, season=2024), expected)
    with monkeypatch.context() as patch:
        patch.delattr(momentum, "team_momentum")
        assert_rows_equal(
            momentum.event_momentum(spark, lake.root, season=2024), expected
        )

    lake.replace_seasons(
        EVENTS, export(events=[event("2024a", "Renamed")]).read(EVENTS)
    )
    assert (
        momentum.event_momentum(spark, lake.root, season=2024).first().event_name
        == "Renamed"
    )


def test_phase_with_missing_field_adds_zero_points(spark, root):
    traces_df = phase_traces.phase_score_traces(spark, root, season=2024)
    assert traces_df.count() == 60

    def get_trace(match_key: str, column: str) -> list:
        by_stage = dict(
            traces_df.filter(traces_df.match_key == match_key)
            .select("stage_name", column)
            .collect()
        )
        return [by_stage[stage] for stage in phase_traces.STAGES]

    assert get_trace("2024a_f1_Red", "score") == [0, 10, 15, 25, 40, 60]
    assert get_trace("2024a_f1_Blue", "score") == [0, 12, 12, 12, 19, 45]
    assert get_trace("2024a_f1_Red", "delta") == [0, -2, 3, 13, 21, 15]
    assert get_trace("2024a_qm1_Red", "score") == [0, 0, 0, 0, 0, None]
    assert get_trace("2024a_qm1_Red", "stage_order") == [1, 2, 3, 4, 5, None]


def test_traces_are_filtered_by_side_and_sampled_by_match(spark, root):
    def count_by(column: str, **filters) -> list[tuple]:
        filters = {"team": None, "text": " ", "total_range": None, **filters}
        return rows_of(
            phase_traces.phase_traces_filtered(spark, root, season=2024, **filters)
            .groupBy(column)
            .count()
        )

    assert count_by("match_key", team="3", text="_f1") == [("2024a_f1_Blue", 6)]
    assert len(count_by("match")) == 5
    sampled_counts = count_by("match", fraction=0.5)
    assert 0 < len(sampled_counts) < 5 and {
        row_count for _, row_count in sampled_counts
    } == {12}


def test_histogram_counts_trace_rows(spark, root):
    assert_rows_equal(
        phase_traces.phase_score_histogram(spark, root, season=2024),
        [(40, 60, 6), (60, 80, 6)],
    )


def test_cached_result_is_computed_once_and_unpersisted_when_replaced(spark):
    original_df = spark.range(1)
    replacement_df = spark.range(2)
    kept.cache_if_absent(spark, "example", lambda: original_df)
    assert kept.cache_if_absent(spark, "example", pytest.fail).count() == 1
    assert original_df.storageLevel.useMemory

    kept.keep(replacement_df, "example")
    assert (
        spark.table("example").count() == 2 and not original_df.storageLevel.useMemory
    )
    kept.uncache(spark, "example")
    assert (
        not kept.is_cached(spark, "example")
        and not replacement_df.storageLevel.useMemory
    )


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (lookups.available_seasons, "year", True),
        (lookups.avg_red_score_by_year, "year", True),
        (lookups.avg_alliance_score_by_year, "year", True),
        (awards.award_winners_by_name, "year", True),
        (awards.award_winners_by_type, "year", True),
        (awards.team_award_counts, "times_won", True),
        (momentum.event_momentum, "event_name", False),
    ],
)
def test_reports_are_sorted(spark, sample_root, query, column, descending):
    values = [row[column] for row in query(spark, sample_root).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)
