import itertools
import math
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from seasonlake.operators.top_odds import top_odds
from seasonlake.plans import playoffs
from tests.builders import award, match
from tests.compare import assert_rows_equal, rows_of


def playoff_match(event_key, comp_level, key_suffix, *match_args):
    return match(f"{event_key}_{comp_level}1", *match_args) | {
        "key": f"{event_key}_{comp_level}{key_suffix}"
    }


def test_series_are_decided_by_wins_and_finals_are_reconciled_with_awards(
    spark, export
):
    matches = [
        *[playoff_match("2026a", "sf", "2m1", (1,), (2,), 5, 9)] * 2,
        playoff_match("2026a", "sf", "02m2", (1,), (3, None, 2), 5, 5),
        playoff_match("2026a", "sf", "2m3", (1,), (4,), -1, -1),
        playoff_match("2026a", "sf", "3"),
        *(
            playoff_match(f"2026{code}", "f", "1m1", (2, 1), (3,), 9, 5)
            for code in "abcd"
        ),
        playoff_match("2026e", "f", "1m1", (1,), (2,), None, 5),
        playoff_match("2026f", "f", "1m1", None, (2,), 9, 5),
    ]
    winners = {"a": (1, 2), "b": (1,), "c": (3,), "e": (1,), "f": (1,)}
    awards = [
        award(f"2026{code}", 1, team_key=f"team{n}")
        for code, teams in winners.items()
        for n in teams
    ] * 2
    result_df = playoffs.playoff_series_results(
        spark, export(matches=matches, awards=[*awards, award("2026d", 0)]).root
    )
    red_win_fields = ("f", 1, 1, 1, 0, "Red", ["team1", "team2"])
    expected = [
        ("2026a", "sf", 2, 2, 0, 1, "Blue", ["team2", "team3"], None),
        ("2026a", *red_win_fields, "agrees"),
        ("2026b", *red_win_fields, "partial"),
        ("2026c", *red_win_fields, "differs"),
        ("2026d", *red_win_fields, "no_award"),
        ("2026e", "f", 1, 0, 0, 0, None, None, "undecided"),
        ("2026f", "f", 1, 1, 1, 0, "Red", [], "differs"),
    ]
    assert_rows_equal(result_df, expected)


def test_simulated_odds_approximate_exact_probabilities(spark, export):
    played_matches = [((1,), (2,)), ((1,), (3,)), ((4,), (3,))]
    unplayed_matches = [
        ((1, 2), (3, 4)),
        ((2,), (4,)),
        ((3,), ()),
        ((2, 3), (2, 5)),
        ((5,), (1,)),
    ]
    matches = [match(f"2026a_qm{n}", *sides) for n, sides in enumerate(played_matches)]
    matches += [
        match(f"2026a_qm{n}", *sides, -1, None)
        for n, sides in enumerate(unplayed_matches, 10)
    ]
    matches += [match(f"2026b_qm{n}", (n,), (9,)) for n in range(3)]
    wins = {1: 2, 2: 0, 3: 0, 4: 1, 5: 0}
    strength = {1: 3 / 4, 2: 1 / 3, 3: 1 / 4, 4: 2 / 3, 5: 1 / 2}

    def mean_strength(teams):
        return sum(map(strength.get, teams)) / len(teams) if teams else 0.5

    exact_mean_wins = dict.fromkeys(wins, 0)
    exact_top_prob = dict.fromkeys(wins, 0)
    for winners in itertools.product(*unplayed_matches):
        prob = math.prod(
            mean_strength(winner) / sum(map(mean_strength, sides))
            for winner, sides in zip(winners, unplayed_matches)
        )
        final_wins = {
            team: wins[team] + sum(team in winner for winner in winners)
            for team in wins
        }
        for team, team_wins in final_wins.items():
            exact_mean_wins[team] += prob * team_wins
            exact_top_prob[team] += prob * (
                sum(other_wins > team_wins for other_wins in final_wins.values()) < 2
            )

    odds = sorted(
        rows_of(
            playoffs.qualification_odds(
                spark, export(matches=matches * 2).root, places=2
            )
        )
    )
    for team, (_, _, current_wins, remaining, mean_wins, top_prob) in zip(wins, odds):
        assert (current_wins, remaining) == (
            wins[team],
            sum(team in side for sides in unplayed_matches for side in sides),
        )
        assert (mean_wins, top_prob) == (
            pytest.approx(exact_mean_wins[team]),
            pytest.approx(exact_top_prob[team], abs=0.03),
        )
    assert [row[-1] for row in odds[5:]] == [1, 1, 1, 0]


def test_top_probabilities_per_event_sum_to_at_least_available_places(spark, any_root):
    odds_by_event = playoffs.qualification_odds(spark, any_root).groupBy("event_key")
    assert (
        odds_by_event.agg(F.expr("least(8, count(*)) - sum(top_probability) AS lack"))
        .filter("lack > 1e-9")
        .isEmpty()
    )


def build_league_playoff_odds(spark, num_members):
    """Compute top-three odds for one league where 90% of members have an unplayed match against an adjacent ID."""
    members_df = spark.range(num_members).selectExpr("'a' AS league", "id AS member")
    unplayed_df = members_df.filter("member % 20 > 1").selectExpr(
        "*", "member div 2 AS key", "0.4D AS chance", "member % 2 = 0 AS wins_on_hit"
    )
    return top_odds(
        members_df.selectExpr("*", "member % 17 AS wins"),
        unplayed_df,
        "league",
        "member",
        places=3,
        trials=4096,
    )


def test_group_odds_are_independent_of_sharding(spark, monkeypatch):
    expected = rows_of(build_league_playoff_odds(spark, 60))
    monkeypatch.setattr("seasonlake.operators.top_odds.TERMS_PER_SHARD", 2)
    assert_rows_equal(build_league_playoff_odds(spark, 60), expected)
    assert len(expected) == 60 and any(0 < odds < 1 for *_, odds in expected)


def test_per_member_trials_are_not_checkpointed(spark):
    checkpoint_dir = Path(urlparse(spark.conf.get("spark.checkpoint.dir")).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    assert len(rows_of(build_league_playoff_odds(spark, 3000))) == 3000
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 3000 * 100
    )
