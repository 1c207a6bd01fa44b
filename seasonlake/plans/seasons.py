"""Season-level aggregates: high score records, weekly trends, district summaries and rookie cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.functions.lookup import season_array
from seasonlake.functions.matches import (
    is_played,
    is_standard_event,
    has_valid_time,
    winning_score,
)
from seasonlake.functions.text import iso_date
from seasonlake.operators.alliances import deduplicate_matches, roster_places
from seasonlake.operators.events import get_standard_event_results
from seasonlake.operators.tallies import sum_tallies
from seasonlake.schemas import AWARDS, EVENTS, MATCHES, TEAMS
from seasonlake.sources.lake import Lake, collect_seasons


def season_record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Return the matches at standard events that set a new season high score, with the previous record."""
    lake = Lake(spark, root)
    results = get_standard_event_results(
        lake.read(MATCHES).filter(has_valid_time()), lake.read(EVENTS)
    )
    # Only the first match with a given score can set a record, so reduce to one row per score before the window.
    first_per_score = results.groupBy("year", "score").agg(
        F.min(F.struct("time", "key", "event_key")).alias("match")
    )
    preceding_window = (
        Window.partitionBy("year")
        .orderBy("match")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_per_score.withColumn(
            "previous_record", F.max("score").over(preceding_window)
        )
        .filter("previous_record IS NULL OR score > previous_record")
        .select(
            "year",
            "match.key",
            "match.event_key",
            "match.time",
            "score",
            "previous_record",
        )
    )


def weekly_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compute the mean and exact median winning score at standard events, grouped by event start week."""
    lake = Lake(spark, root)
    week_start = F.trunc(iso_date(F.col("start_date")), "week")
    events = lake.read(EVENTS).filter(is_standard_event())
    events = events.select(
        F.col("key").alias("event_key"), week_start.alias("week_start")
    ).dropna()
    matches = deduplicate_matches(
        lake.read(MATCHES).filter(is_played()),
        "year",
        "event_key",
        winning_score().alias("score"),
    )
    # Pre-aggregate by score to keep both the join input and the median's aggregation state small.
    weekly_stats = (
        matches.groupBy("year", "event_key", "score")
        .agg(F.count("*").alias("matches"))
        .join(events, "event_key")
        .groupBy("year", "week_start")
        .agg(
            F.sum("matches").alias("match_count"),
            F.count_distinct("event_key").alias("event_count"),
            F.expr("sum(double(score) * matches) / sum(matches) AS avg_score"),
            F.expr("percentile(score, 0.5, matches) AS median_score"),
        )
    )
    prev_median = F.lag("median_score").over(
        Window.partitionBy("year").orderBy("week_start")
    )
    return weekly_stats.withColumn("median_change", F.col("median_score") - prev_median)


def district_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count events, matches, teams, rookies, out-of-state teams and awards per season and district."""
    lake = Lake(spark, root)
    group_cols = ["year", "district"]
    events = lake.read(EVENTS).filter("district IS NOT NULL")
    events = events.selectExpr(
        "key AS event_key", *group_cols, "state_prov AS venue_state"
    )
    matches = lake.read(MATCHES)

    def count_per_event(df: DataFrame, count_col: str) -> DataFrame:
        counts = df.groupBy("event_key").agg(F.count("*").alias(count_col))
        return counts.join(events, "event_key").select(*group_cols, count_col)

    team_counts = (
        roster_places(matches, "event_key")
        .distinct()
        .join(events, "event_key")
        .groupBy(*group_cols, "team")
        .agg(
            F.min("venue_state").alias("least_state"),
            F.max("venue_state").alias("greatest_state"),
        )
        .join(lake.read(TEAMS).withColumnRenamed("key", "team"), "team", "left")
        .selectExpr(
            *group_cols,
            "1 AS team_count",
            "int(rookie_year = year) AS rookie_count",
            "int(state_prov <> least_state OR state_prov <> greatest_state) AS visitor_count",
        )
    )
    return sum_tallies(
        group_cols,
        events.selectExpr(*group_cols, "1 AS event_count"),
        count_per_event(deduplicate_matches(matches, "event_key"), "match_count"),
        team_counts,
        count_per_event(
            lake.read(AWARDS).select("event_key", "award_type").distinct(),
            "award_count",
        ),
    )


def rookie_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Compute the fraction of each rookie cohort on a roster in each stored season from its rookie year onwards."""
    lake = Lake(spark, root)
    matches = lake.read(MATCHES)
    teams = (
        lake.read(TEAMS)
        .filter("rookie_year IS NOT NULL")
        .selectExpr("key AS team", "rookie_year")
    )
    exploded_seasons = F.explode(season_array(collect_seasons(matches))).alias("year")
    cohorts = (
        teams.groupBy("rookie_year")
        .agg(F.count("*").alias("cohort_size"))
        .select("*", exploded_seasons)
    )
    active_teams = roster_places(matches, "year").distinct().join(teams, "team")
    return (
        sum_tallies(
            ["rookie_year", "year"],
            cohorts,
            active_teams.selectExpr("rookie_year", "year", "1 AS active_teams"),
        )
        .filter("year >= rookie_year")
        .withColumn("retention", F.expr("active_teams / cohort_size"))
    )
