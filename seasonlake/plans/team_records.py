"""Team win-loss records by season, event, career, opponent and alliance partner.

Duplicate matches are counted once, and unplayed matches are excluded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.functions.matches import is_played, is_qualification
from seasonlake.league import CHAMPIONSHIP_EVENT_TYPES
from seasonlake.operators.alliances import (
    appearances,
    group_by_team_pair,
    group_by_team,
    aggregate_by_event,
    lineups,
    meetings,
    is_tie,
    won,
)
from seasonlake.operators.ranks import build_rank_table
from seasonlake.schemas import AWARDS, EVENTS, MATCHES, TEAMS
from seasonlake.sources.lake import Lake


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Return wins, losses, ties, event count and scoring statistics per team and season."""
    matches = _read_played_matches(spark, root)
    event_stats = aggregate_by_event(
        matches,
        F.count("*").alias("played"),
        F.count_if(won()).alias("wins"),
        F.count_if(is_tie()).alias("ties"),
        F.max("score").alias("best_score"),
        F.expr("sum(double(score)) AS points"),
        F.expr("sum(double(score - other_score)) AS margin"),
    )
    return group_by_team(event_stats, matches, "year").agg(
        F.sum("wins").alias("wins"),
        F.expr("sum(played - wins - ties) AS losses"),
        F.sum("ties").alias("ties"),
        F.count_distinct("event_key").alias("events"),
        F.expr("sum(points) / sum(played) AS avg_score"),
        F.max("best_score").alias("best_score"),
        F.expr("sum(margin) / sum(played) AS avg_margin"),
    )


def team_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return career statistics for every registered team, including those that never played."""
    lake = Lake(spark, root)
    championship_events = lake.read(EVENTS).filter(
        F.col("event_type").isin(*CHAMPIONSHIP_EVENT_TYPES)
    )
    championships = save_with_metrics(
        championship_events.selectExpr("key AS event_key", "key AS championship")
    )
    matches = _read_played_matches(spark, root)
    event_stats = aggregate_by_event(
        matches, F.count("*").alias("appearances"), F.count_if(won()).alias("wins")
    )
    # A team has few seasons and championships, so use collect_set; more distinct counts would need another shuffle.
    career_stats = group_by_team(
        event_stats.join(championships.for_join(), "event_key", "left"), matches
    ).agg(
        F.sum("appearances").alias("appearances"),
        F.sum("wins").alias("wins"),
        F.expr("bigint(size(collect_set(year))) AS seasons"),
        F.count_distinct("event_key").alias("events"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.expr("bigint(size(collect_set(championship))) AS championships"),
    )
    awards_by_team = lake.read(AWARDS).groupBy(F.col("team_key").alias("team"))
    award_counts = awards_by_team.agg(
        F.count_distinct("event_key", "award_type").alias("awards")
    )
    teams = lake.read(TEAMS).selectExpr("key AS team", "nickname")
    profiles = teams.join(career_stats, "team", "left").join(
        award_counts, "team", "left"
    )
    return profiles.fillna(
        0, ["appearances", "wins", "seasons", "events", "championships", "awards"]
    )


def event_qualification_standings(spark: SparkSession, root: str) -> DataFrame:
    """Rank the teams at each event by qualification wins, then ties, then points. Tied teams share a rank."""
    records = checkpoint(
        appearances(
            _read_played_matches(spark, root).filter(is_qualification()), "event_key"
        )
        .groupBy("event_key", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won()).alias("wins"),
            F.count_if(is_tie()).alias("ties"),
            F.sum("score").alias("points"),
        )
    )
    sort_keys = {f"minus_{name}": -F.col(name) for name in ("wins", "ties", "points")}
    keyed = records.withColumns(sort_keys)
    ranked = keyed.join(
        build_rank_table(keyed, ["event_key"], list(sort_keys)),
        ["event_key", *sort_keys],
    )
    return ranked.select(*records.columns, F.col("rank").alias("standing"))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other, with ``team_a`` sorting first."""
    matches = _read_played_matches(spark, root)
    normalized_pairs = meetings(matches, "year").selectExpr(
        "year",
        "least(red, blue) AS team_a",
        "greatest(red, blue) AS team_b",
        "IF(red < blue, red_score - blue_score, blue_score - red_score) AS a_margin",
    )
    return group_by_team_pair(normalized_pairs, matches, "team_a", "team_b").agg(
        F.count("*").alias("meetings"),
        F.expr("count_if(a_margin > 0) AS a_wins"),
        F.expr("count_if(a_margin < 0) AS b_wins"),
        F.expr("count_if(a_margin = 0) AS ties"),
        F.max("year").alias("last_year"),
    )


def top_alliance_partners(spark: SparkSession, root: str, *, top: int = 3) -> DataFrame:
    """Return each team's ``top`` alliance partners, ranked by wins together, then by matches together."""
    matches = _read_played_matches(spark, root)
    alliance_pairs = (
        lineups(matches)
        .withColumn("team", F.explode("teams"))
        .withColumn("partner", F.explode("teams"))
    )
    # Aggregate each unordered pair once, then emit a row for each direction.
    outcomes = alliance_pairs.filter("team < partner").select(
        "team", "partner", won().alias("won")
    )
    pair_stats = group_by_team_pair(outcomes, matches, "team", "partner").agg(
        F.count("*").alias("together"), F.count_if("won").alias("wins")
    )
    symmetric_pairs_expr = (
        "inline(array(struct(team, partner), struct(partner AS team, team AS partner)))"
    )
    partnerships = pair_stats.selectExpr(symmetric_pairs_expr, "together", "wins")
    # Spark applies the row_number limit in each task before the shuffle, so teams with many partners cause no skew.
    rank_window = Window.partitionBy("team").orderBy(
        F.desc("wins"), F.desc("together"), "partner"
    )
    ranked = partnerships.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= top).select(
        "team", "position", "partner", "together", "wins"
    )


def _read_played_matches(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).read(MATCHES).filter(is_played())
