import itertools
from collections import Counter

import pytest

from seasonlake.jobs.summarise import count_active_teams, refresh_team_sketches
from seasonlake.plans import sketches
from seasonlake.schemas import MATCHES
from tests.brute_force import all_sides, group_sides, read_played_sides, teams_of
from tests.builders import match, read_export, write_export
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def crowded_root(tmp_path_factory):
    """Write an export with more teams than any sketch can track exactly, including a few hundred heavy hitters."""
    matches = [
        match(
            f"{2024 + n % 3}a_qm{n}",
            (n, n + 40_000, n // 2),
            (n % 7, n % 400, n + 80_000),
            n * n % 1009,
            0,
        )
        for n in range(40_000)
    ]
    return write_export(tmp_path_factory.mktemp("crowded"), matches=matches)


@pytest.fixture(params=["crowded_root", "awkward_root", "empty_root"])
def root(request):
    return request.getfixturevalue(request.param)


def teams_by_season(root: str) -> dict[int, set[str]]:
    return {
        year: teams
        for (year,), sides in group_sides(all_sides(root), "year").items()
        if (teams := teams_of(sides))
    }


def test_approx_active_teams_is_within_tolerance(spark, root):
    season_teams = teams_by_season(root)
    expected = {("season", year): len(teams) for year, teams in season_teams.items()}
    if season_teams:
        expected["all", None] = len(set().union(*season_teams.values()))
    actual = {
        (scope, year): team_count
        for scope, year, team_count in sketches.approx_active_teams(
            spark, root
        ).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_reloaded_season_overwrites_only_its_own_sketch(lake, export):
    initial_matches = [
        match("2025a_qm1", (1, 2), (3, 4)),
        match("2026a_qm1", (5, 6), (7, 8)),
    ]
    for matches in (initial_matches, [match("2026a_qm1", (1,), (9,))]):
        refresh_team_sketches(lake, export(matches=matches).read(MATCHES))
    assert_rows_equal(
        count_active_teams(lake),
        [("season", 2025, 4), ("season", 2026, 2), ("all", None, 5)],
    )


def test_approx_season_overlap_is_within_tolerance(spark, root):
    season_teams = teams_by_season(root)
    actual = sorted(sketches.approx_season_overlap(spark, root).collect())
    assert [row[:2] for row in actual] == list(itertools.combinations(season_teams, 2))
    for year_a, year_b, intersection_size, union_size in actual:
        expected = len(season_teams[year_a] & season_teams[year_b]), len(
            season_teams[year_a] | season_teams[year_b]
        )
        assert (intersection_size, union_size) == pytest.approx(
            expected, abs=0.05 * expected[1]
        )
        assert 0 <= intersection_size <= union_size


def test_quantile_rank_error_is_within_tolerance(spark, root):
    sides_by_level = group_sides(
        [side for side in read_played_sides(root) if side.colour == "red"],
        "year",
        "comp_level",
    )
    actual = sketches.approx_score_quantiles(spark, root).collect()
    assert len(actual) == 6 * len(sides_by_level)
    for year, level, percentile, count, estimate in actual:
        scores = [
            max(side.score, side.other_score) for side in sides_by_level[year, level]
        ]
        assert count == len(scores) and estimate in scores
        assert (
            100 * sum(score <= estimate for score in scores) >= (percentile - 1) * count
        )
        assert (
            100 * sum(score < estimate for score in scores) <= (percentile + 1) * count
        )


def test_approx_busiest_teams_finds_all_heavy_hitters(spark, root):
    rosters = [
        row[column] or ()
        for row in read_export(root, "matches")
        for column in ("red_teams", "blue_teams")
    ]
    exact_counts = Counter(
        team for roster in rosters for team in roster if team is not None
    )
    total = exact_counts.total()
    actual = sketches.approx_busiest_teams(spark, root).collect()
    assert {row.team for row in actual} >= {
        team for team, count in exact_counts.items() if count >= 0.001 * total
    }
    for team, appearances, total_entries in actual:
        assert total_entries == total and exact_counts[team] >= 0.0005 * total
        assert appearances == pytest.approx(exact_counts[team], abs=0.0005 * total)
