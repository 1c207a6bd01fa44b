"""Tests for the fitted models: prediction coverage, performance on held-out matches and data leakage."""

from collections import defaultdict

import numpy as np

from seasonlake.operators.phases import HUB_FIELDS
from seasonlake.plans import forecasts, phase_models
from tests.brute_force import read_sides_with_breakdowns, read_played_sides
from tests.builders import award, breakdown, hub_side, match, read_export
from tests.compare import assert_rows_equal, rows_of

HUB_PATHS = [f"hubScore.{field}" for field in HUB_FIELDS]


def test_match_forecasts_cover_all_decided_matches(spark, any_root):
    red_sides = [
        side
        for side in read_played_sides(any_root)
        if side.colour == "red" and side.match["year"] == 2026
    ]
    forecast_df = forecasts.predict_match_winner(spark, any_root).where(
        "red_win_probability BETWEEN 0 AND 1"
    )
    expected = [
        (side.match["key"], side.score > side.other_score)
        for side in red_sides
        if side.score != side.other_score
    ]
    assert_rows_equal(forecast_df.select("key", "red_won"), expected)


def test_match_forecast_brier_score_beats_chance(spark, sample_root):
    forecast_pdf = forecasts.predict_match_winner(spark, sample_root).toPandas()
    assert (
        (forecast_pdf.red_win_probability - forecast_pdf.red_won) ** 2
    ).mean() < 0.21


def test_target_season_scores_do_not_leak_into_match_forecasts(
    spark, awkward_root, export
):
    swapped_matches = [
        (
            {**row, "red_score": row["blue_score"], "blue_score": row["red_score"]}
            if row["year"] >= 2026
            else row
        )
        for row in read_export(awkward_root, "matches")
    ]
    before_df, after_df = (
        forecasts.predict_match_winner(spark, root).drop("red_won")
        for root in (awkward_root, export(matches=swapped_matches).root)
    )
    assert_rows_equal(after_df, rows_of(before_df))


def test_win_probability_is_half_without_history(spark, export):
    forecast_df = forecasts.predict_match_winner(
        spark, export(matches=[match("2026a_qm1", None, ())]).root
    )
    assert_rows_equal(forecast_df, [("2026a_qm1", True, 0.5)])


def test_award_forecasts_cover_all_candidates(spark, any_root):
    recipients = {
        (row["event_key"], row["team_key"]) for row in read_export(any_root, "awards")
    }
    event_keys = {event_key for event_key, _ in recipients}
    candidates = {
        (side.match["event_key"], team)
        for side in read_played_sides(any_root)
        for team in side.teams
        if (side.match["year"], side.match["comp_level"]) == (2025, "qm")
        and side.match["event_key"] in event_keys
    }
    forecast_df = forecasts.predict_award_winners(spark, any_root).where(
        "award_probability BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        forecast_df.drop("award_probability"),
        [(*pair, pair in recipients) for pair in candidates],
    )


def test_award_forecast_auc_exceeds_threshold(spark, sample_root):
    forecast_pdf = forecasts.predict_award_winners(spark, sample_root).toPandas()
    positive_probs, negative_probs = (
        forecast_pdf.award_probability[forecast_pdf.won_award == won].to_numpy()
        for won in (True, False)
    )
    assert np.greater.outer(positive_probs, negative_probs).mean() > 0.65


def test_target_season_awards_and_playoffs_do_not_leak_into_award_forecasts(
    spark, awkward_root, export
):
    matches = [
        row
        for row in read_export(awkward_root, "matches")
        if row["year"] < 2025 or row["comp_level"] == "qm"
    ]
    awards = read_export(awkward_root, "awards")
    awards = [
        {**row, "team_key": "team7"} if row["year"] >= 2025 else row for row in awards
    ]
    before_df, after_df = (
        forecasts.predict_award_winners(spark, root).drop("won_award")
        for root in (awkward_root, export(matches=matches, awards=awards).root)
    )
    assert_rows_equal(after_df, rows_of(before_df))


def test_award_forecasts_handle_single_class_training_data(spark, export):
    matches = [match("2024a_qm1", (1,), ()), match("2025a_qm1", (1,), ())]
    root = export(
        matches=matches, awards=[award("2024a"), award("2025a", team_key=None)]
    ).root
    assert_rows_equal(
        forecasts.predict_award_winners(spark, root), [("2025a", "team1", False, 2 / 3)]
    )


def test_win_probability_slopes_maximise_the_posterior(spark, any_root):
    running_totals = defaultdict(dict)
    for side, points in read_sides_with_breakdowns(any_root, HUB_PATHS):
        running_totals[side.match["key"]][np.sign(side.score - side.other_score)] = (
            np.cumsum(points)[[0, 1, 3, 5]]
        )
    winner_leads = np.array(
        [sides[1] - sides[-1] for sides in running_totals.values() if len(sides) == 2],
        dtype=float,
    )

    expected = []
    for stage, leads in zip(
        ("Auto", "Transition", "1st Shift", "2nd Shift"), winner_leads.T
    ):
        low, high = -10.0, 10.0
        for _ in range(200):
            slope = (low + high) / 2
            gradient_is_positive = (
                leads @ np.exp(-np.logaddexp(0, slope * leads)) > slope
            )
            low, high = (slope, high) if gradient_is_positive else (low, slope)
        expected.append(
            (stage, len(leads), slope, float(np.logaddexp(0, -slope * leads).mean()))
        )
    assert_rows_equal(phase_models.phase_win_probability(spark, any_root), expected)


def test_final_score_forecasts_cover_all_playoff_sides_with_breakdowns(spark, any_root):
    expected = [
        (side.match["key"], side.colour.title(), points[0])
        for side, points in read_sides_with_breakdowns(
            any_root, ["totalPoints", *HUB_PATHS[:4]]
        )
        if side.match["comp_level"] != "qm"
    ]
    forecast_df = phase_models.predict_final_score(spark, any_root).where(
        "abs(predicted_points) < double('inf')"
    )
    assert_rows_equal(forecast_df.drop("predicted_points"), expected)


def test_final_score_rmse_beats_mean_baseline(spark, sample_root):
    forecast_pdf = phase_models.predict_final_score(spark, sample_root).toPandas()
    rmse = (
        (forecast_pdf.predicted_points - forecast_pdf.total_points) ** 2
    ).mean() ** 0.5
    assert rmse < 0.5 * forecast_pdf.total_points.std()


def test_final_score_model_trains_only_on_qualification_matches(spark, export):
    sides = {f"2026a_qm{n}": hub_side(10 + 3 * n, n, 0, 0, 0) for n in range(9)}
    sides["2026a_f1"] = hub_side(999, 20, 0, 0, 0)
    breakdowns = [breakdown(key, {"red": side}) for key, side in sides.items()]
    root = export(matches=map(match, sides), score_breakdowns=breakdowns).root
    assert_rows_equal(
        phase_models.predict_final_score(spark, root),
        [("2026a_f1", "Red", 999, 70.0)],
        tolerance=1e-3,
    )


def test_style_shares_are_exact(spark, any_root):
    totals = defaultdict(lambda: np.zeros(4))
    for side, points in read_sides_with_breakdowns(any_root, HUB_PATHS):
        for team in side.teams if min(points) >= 0 else ():
            totals[team] += np.add.reduceat(points, [0, 1, 2, 4])
    expected = [
        (team, *(phase_totals / phase_totals.sum()).tolist())
        for team, phase_totals in totals.items()
        if phase_totals.any()
    ]
    teams_df = phase_models.cluster_team_styles(spark, any_root)
    assert_rows_equal(teams_df.where("style IN (0, 1, 2, 3)").drop("style"), expected)


def test_four_style_clusters_explain_most_variance(spark, sample_root):
    teams_pdf = phase_models.cluster_team_styles(spark, sample_root).toPandas()
    shares = teams_pdf.filter(like="_share")
    within_cluster_sse = (
        ((shares - shares.groupby(teams_pdf["style"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        teams_pdf["style"].nunique() == 4
        and within_cluster_sse < 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_teams_with_equal_shares_are_in_same_cluster(spark, export):
    breakdown_row = breakdown(
        "2026a_qm1",
        {"red": hub_side(0, 1, 1, 1, 1, 1, 1), "blue": hub_side(0, 2, 2, 2, 2, 2, 2)},
    )
    root = export(matches=[match("2026a_qm1")], score_breakdowns=[breakdown_row]).root
    assert_rows_equal(
        phase_models.cluster_team_styles(spark, root).select("style"), [(0,), (0,)]
    )
