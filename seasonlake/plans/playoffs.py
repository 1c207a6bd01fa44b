"""Playoff qualification probabilities and series results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.functions.matches import in_season, is_played, is_qualification
from seasonlake.league import (
    BLUE,
    DEFAULT_SEASON,
    FINAL,
    PLAYOFF_LEVELS,
    RED,
    WINNER_AWARD,
)
from seasonlake.operators.alliances import appearances, deduplicate_matches
from seasonlake.operators.top_odds import top_odds
from seasonlake.schemas import AWARDS, MATCHES
from seasonlake.sources.lake import Lake


def playoff_series_results(spark: SparkSession, root: str) -> DataFrame:
    """Return each playoff series' win counts and winner, reconciling finals with the event's winner award.

    Matches are grouped into series by the set number parsed from the match key, e.g. 2 in ``_sf2m1``.
    """
    lake = Lake(spark, root)
    series_key = ["event_key", "comp_level", "set_number"]
    level, set_number = (
        F.regexp_extract("key", r"_([a-z]+)([0-9]{1,9})m[0-9]+\z", group)
        for group in (1, 2)
    )
    matches = lake.read(MATCHES).filter(
        F.col("comp_level").isin(*PLAYOFF_LEVELS) & (F.col("comp_level") == level)
    )
    lead = F.when(is_played(), F.col("red_score") - F.col("blue_score")).alias("lead")
    series_matches = checkpoint(
        deduplicate_matches(
            matches.withColumn("set_number", set_number.try_cast("int")),
            *series_key,
            "red_teams",
            "blue_teams",
            lead,
        )
    )
    winner = F.when(F.expr("red_wins > blue_wins"), RED).when(
        F.expr("blue_wins > red_wins"), BLUE
    )
    win_aggs = F.expr("count_if(lead > 0) AS red_wins"), F.expr(
        "count_if(lead < 0) AS blue_wins"
    )
    series = (
        series_matches.groupBy(*series_key)
        .agg(F.count("lead").alias("played"), *win_aggs)
        .withColumn("winner", winner)
    )

    awards = lake.read(AWARDS).filter(F.col("award_type") == WINNER_AWARD)
    awarded_teams = (
        awards.selectExpr("event_key", "team_key AS team", "true AS is_awarded")
        .dropna()
        .distinct()
    )
    winning_roster = F.when(F.col("winner") == RED, F.col("red_teams")).otherwise(
        F.col("blue_teams")
    )
    winners = (
        series_matches.filter("lead IS NOT NULL")
        .join(series.filter("winner IS NOT NULL"), series_key)
        .select(*series_key, F.explode(winning_roster).alias("team"))
        .distinct()
        .join(awarded_teams, ["event_key", "team"], "left")
        .groupBy(*series_key)
        .agg(
            F.sort_array(F.collect_list("team")).alias("teams"),
            F.count("is_awarded").alias("shared"),
        )
    )
    award_check = f"""CASE
        WHEN comp_level <> '{FINAL}' THEN NULL
        WHEN awarded IS NULL THEN 'no_award'
        WHEN winner IS NULL THEN 'undecided'
        WHEN shared = awarded AND shared = size(teams) THEN 'agrees'
        WHEN shared > 0 THEN 'partial'
        ELSE 'differs' END"""
    return (
        series.join(winners, series_key, "left")
        .join(
            awarded_teams.groupBy("event_key").agg(F.count("*").alias("awarded")),
            "event_key",
            "left",
        )
        .selectExpr(
            *series.columns,
            "IF(winner IS NULL, NULL, nvl(teams, array())) AS winner_teams",
            f"{award_check} AS award_check",
        )
    )


def qualification_odds(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    places: int = 8,
    trials: int = 4096,
) -> DataFrame:
    """Return each team's current wins, expected final wins and probability of a top-``places`` finish per event.

    Team strength is the Laplace-smoothed win rate (one win and one loss added), and side strength is the mean over
    its teams. A side's probability of winning an unplayed match is proportional to its strength. With 4096
    ``trials``, each estimated probability has a standard error below 0.008.
    """
    key_cols = ["event_key", "team"]
    matches = (
        Lake(spark, root).read(MATCHES).filter(in_season(season) & is_qualification())
    )
    is_unplayed = ~is_played().eqNullSafe(True)
    team_appearances = appearances(
        matches.withColumn("is_open", is_unplayed), "event_key", "is_open"
    )
    standings = save_with_metrics(
        team_appearances.groupBy(*key_cols).agg(
            F.expr("count_if(NOT is_open AND score > other_score) AS wins"),
            F.expr("count_if(NOT is_open) AS played"),
            F.expr("count_if(is_open) AS remaining"),
        )
    )
    unplayed = checkpoint(
        appearances(matches.filter(is_unplayed), "event_key").select(
            "key", *key_cols, "side"
        )
    )
    red, blue = (
        f"nvl(avg((wins + 1) / (played + 2)) FILTER (WHERE side = {side}), 0.5)"
        for side in (0, 1)
    )
    red_win_probs = (
        unplayed.join(standings.for_join(), key_cols)
        .groupBy("key")
        .agg(F.expr(f"{red} / ({red} + {blue}) AS chance"))
    )
    simulation_inputs = checkpoint(
        unplayed.join(red_win_probs, "key").selectExpr(
            *key_cols, "key", "chance", "side = 0 AS wins_on_hit"
        )
    )

    expected_gains = simulation_inputs.groupBy(*key_cols).agg(
        F.expr("sum(IF(wins_on_hit, chance, 1 - chance)) AS gain")
    )
    top_probs = top_odds(
        standings.rows.select(*key_cols, "wins"),
        simulation_inputs,
        *key_cols,
        places=places,
        trials=trials,
    )
    return (
        standings.rows.join(expected_gains, key_cols, "left")
        .join(top_probs, key_cols)
        .selectExpr(
            *key_cols,
            "wins",
            "remaining",
            "wins + nvl(gain, 0) AS expected_wins",
            "odds AS top_probability",
        )
    )
