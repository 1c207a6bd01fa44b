"""Check queries against hand-computed results for a synthetic five-team league, independently of any reference SQL."""

import datetime
import statistics

import pytest

from seasonlake.plans import (
    awards,
    incoming,
    loads,
    momentum,
    phase_traces,
    quality,
    schedules,
    seasons,
    team_records,
)
from tests.builders import (
    award,
    breakdown,
    event,
    hub_side,
    match,
    match_record,
    response,
    team,
    write_export,
)
from tests.compare import assert_rows_equal

A, B, C, D, E = (f"team{number}" for number in range(1, 6))


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    def make_record(key: str, red_score: int, blue_score: int) -> dict:
        return match_record(match(key, red_score=red_score, blue_score=blue_score))

    root = write_export(
        tmp_path_factory.mktemp("league"),
        matches=[
            *[match("2026a_qm1", (1, 2), (3, 4), 30, 10, time=100)] * 2,
            match("2026a_qm2", (1, 3), (2, 4), 20, 20, time=200),
            match("2026a_f1", (1, 2), (3, 4), 35, 50, time=300),
            match("2026b_qm1", (1,), (2,), 8, 4, time=400),
            match("2025c_qm1", (1,), (9,), -1, -1),
        ],
        score_breakdowns=[
            breakdown(
                "2026a_qm1",
                {
                    "red": hub_side(30, 0, 12, 5),
                    "blue": hub_side(10, 12, 0, 0, 0, 1, 2),
                },
            ),
            breakdown(
                "2026a_f1",
                {
                    "red": hub_side(35, 0, 0, 0, 0, 0, 0),
                    "blue": hub_side(50, 15, 0, 0, 0, 9, 0),
                },
            ),
            *(breakdown(key, None) for key in ("2026a_qm2", "2026b_qm1", "2026b_qm7")),
        ],
        events=[
            event(
                "2026a",
                "Alpha",
                1,
                start_date="2026-03-04",
                district="North",
                state_prov="X",
            ),
            event("2026b", "Beta", 3, start_date="2026-03-16"),
            event("2026z", "Zeta", 99, district="North"),
        ],
        teams=[
            team(n, rookie_year=2025 if n % 2 else 2026, state_prov="XY"[n == 3])
            for n in range(1, 6)
        ],
        awards=[
            *[award("2026a", 1, "Cup")] * 2,
            award("2025c", 1, "Bowl"),
            award("2023c", 1, "Bowl", team_key=None),
        ],
        award_types=[{"award_type": 1, "name": "Bowl"}],
        feed_matches=[
            response(
                1, [make_record("2026a_qm1", 30, 10), make_record("2026a_qm2", 20, 20)]
            ),
            response(
                2,
                [
                    make_record("2026a_qm1", 9, 10),
                    make_record("2026a_qm2", 20, 20),
                    make_record("2026a_qm3", 1, 2),
                    {},
                ],
            ),
            response(3, "<html>", event_key="2026b"),
        ],
        **dict.fromkeys(("feed_events", "feed_awards", "feed_teams"), ()),
    )
    return lambda query: query(spark, root)


def test_team_season_records(answer):
    expected = [
        (2026, A, 2, 1, 1, 2, 93 / 4, 35, 9 / 4),
        (2026, B, 1, 2, 1, 2, 89 / 4, 35, 1 / 4),
        *((2026, team_key, 1, 1, 1, 1, 80 / 3, 50, -5 / 3) for team_key in (C, D)),
    ]
    assert_rows_equal(answer(team_records.team_season_records), expected)


def test_team_career_summary(answer):
    expected = [
        (A, 4, 2, 1, 2, 2026, 2026, 1, 2),
        (B, 4, 1, 1, 2, 2026, 2026, 1, 0),
        *((team_key, 3, 1, 1, 1, 2026, 2026, 0, 0) for team_key in (C, D)),
        (E, 0, 0, 0, 0, None, None, 0, 0),
    ]
    assert_rows_equal(
        answer(team_records.team_career_summary).drop("nickname"), expected
    )


def test_event_qualification_standings(answer):
    expected = [("2026a", team_key, 2, 1, 1, 50, 1) for team_key in (A, B)]
    expected += [("2026a", team_key, 2, 0, 1, 30, 3) for team_key in (C, D)]
    expected += [("2026b", A, 1, 1, 0, 8, 1), ("2026b", B, 1, 0, 0, 4, 2)]
    assert_rows_equal(answer(team_records.event_qualification_standings), expected)


def test_head_to_head_records(answer):
    expected = [(A, B, 2, 1, 0, 1), (A, C, 2, 1, 1, 0), (A, D, 3, 1, 1, 1)]
    expected += [(B, C, 3, 1, 1, 1), (B, D, 2, 1, 1, 0), (C, D, 1, 0, 0, 1)]
    assert_rows_equal(
        answer(team_records.head_to_head_records), [(*row, 2026) for row in expected]
    )


def test_top_alliance_partners(answer):
    expected = [
        (team_key, 1, partner, 2, 1)
        for team_key, partner in zip((A, B, C, D), (B, A, D, C))
    ]
    expected += [
        (team_key, 2, partner, 1, 0)
        for team_key, partner in zip((A, B, C, D), (C, D, A, B))
    ]
    assert_rows_equal(answer(team_records.top_alliance_partners), expected)


def test_season_record_progression(answer):
    expected = [
        (2026, "2026a_qm1", "2026a", 100, 30, None),
        (2026, "2026a_f1", "2026a", 300, 50, 30),
    ]
    assert_rows_equal(answer(seasons.season_record_progression), expected)


def test_weekly_score_trend(answer):
    first_week = datetime.date(2026, 3, 2)
    third_week = datetime.date(2026, 3, 16)
    expected = [
        (2026, first_week, 3, 1, 100 / 3, 30.0, None),
        (2026, third_week, 1, 1, 8.0, 8.0, -22.0),
    ]
    assert_rows_equal(answer(seasons.weekly_score_trend), expected)


def test_district_season_summary(answer):
    assert_rows_equal(
        answer(seasons.district_season_summary), [(2026, "North", 2, 3, 4, 2, 1, 1)]
    )


def test_rookie_cohort_retention(answer):
    expected = [
        (2025, 2025, 3, 1, 1 / 3),
        (2025, 2026, 3, 2, 2 / 3),
        (2026, 2026, 2, 2, 1.0),
    ]
    assert_rows_equal(answer(seasons.rookie_cohort_retention), expected)


def test_schedule_strength(answer):
    expected = [("2026a", team_key, 2, 10.0, 0.0, -5.0, 5.0) for team_key in (A, B)]
    expected += [("2026a", team_key, 2, -10.0, 0.0, 5.0, -5.0) for team_key in (C, D)]
    expected += [
        ("2026b", A, 1, 4.0, None, -4.0, None),
        ("2026b", B, 1, -4.0, None, 4.0, None),
    ]
    assert_rows_equal(answer(schedules.schedule_strength), expected)


def test_playoff_upset_rates(answer):
    assert_rows_equal(answer(schedules.playoff_upset_rates), [(2026, "f", 1, 1, 1.0)])


def test_momentum_rollup(answer):
    """The duplicate row is counted, so percentile ranks at Alpha are 2/3 and 1/3 for red, and 1/3 and 1 for blue."""
    deltas = [-100 / 3, 100 / 3, 0, 200 / 3]
    alpha_std = statistics.stdev(deltas)
    overall_std = statistics.stdev([*deltas, 0, 0])
    expected = [
        ("event", 2026, "Alpha", 4, 50 / 3, alpha_std, 4),
        ("event", 2026, "Beta", 2, 0.0, 0.0, 2),
    ]
    expected += [
        ("season", 2026, None, 6, 100 / 9, overall_std, 4),
        ("all", None, None, 6, 100 / 9, overall_std, 4),
    ]
    assert_rows_equal(answer(momentum.momentum_rollup), expected)


def test_phase_comeback_rates(answer):
    expected = [
        ("Auto", 10, 2, 1, 0.5),
        ("Transition", 10, 1, 0, 0.0),
        ("1st Shift", 10, 1, 0, 0.0),
    ]
    expected += [("2nd Shift", 0, 1, 1, 1.0), ("2nd Shift", 20, 1, 0, 0.0)]
    assert_rows_equal(answer(phase_traces.phase_comeback_rates), expected)


def test_award_name_history(answer):
    expected = [(1, 2023, 2025, "Bowl", 2, True), (1, 2026, 2026, "Cup", 1, False)]
    assert_rows_equal(answer(awards.award_name_history), expected)


def test_event_inventory(answer):
    expected = [
        (2026, "2026a", True, 4, 4, 3, 2),
        (2026, "2026b", True, 1, 1, 0, 0),
        (2026, "2026z", True, 0, 0, 0, 0),
    ]
    expected += [(2025, "2025c", False, 1, 0, 0, 1), (2023, "2023c", False, 0, 0, 0, 1)]
    assert_rows_equal(answer(loads.event_inventory), expected)


def test_lake_integrity_audit(answer):
    expected = [
        ("repeated_match", "2026a_qm1", 2),
        ("match_without_breakdown", "2025c_qm1", 1),
        ("breakdown_without_match", "2026b_qm7", 1),
        ("match_without_event", "2025c", 1),
        ("unknown_roster_team", "team9", 1),
        ("award_without_event", "2025c", 1),
        ("award_without_event", "2023c", 1),
        ("unknown_event_type", "99", 1),
    ]
    assert_rows_equal(answer(quality.lake_integrity_audit), expected)


def test_feed_validation_report(answer):
    assert_rows_equal(
        answer(quality.feed_validation_report), [("matches", 2026, 3, 1, 2, 1, 4, 1)]
    )


def test_season_reload_diff(answer):
    expected = [
        (2026, "2026a_qm1", "rescored", 30, 10, 9, 10),
        (2026, "2026a_qm3", "added", None, None, 1, 2),
        (2026, "2026a_f1", "removed", 35, 50, None, None),
        (2026, "2026b_qm1", "removed", 8, 4, None, None),
    ]
    assert_rows_equal(answer(quality.season_reload_diff), expected)


def test_score_corrections(answer):
    assert_rows_equal(
        answer(incoming.score_corrections),
        [(2026, "2026a_qm1", 2, 30, 10, 9, 10, True)],
    )
