"""Common queries on seasons, teams and score breakdowns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.lookup import lookup
from seasonlake.functions.matches import has_team, in_season, is_qualification
from seasonlake.functions.sampling import DEFAULT_SEED, in_sample
from seasonlake.operators.alliances import explode_sides, deduplicate_matches
from seasonlake.operators.documents import with_int_fields
from seasonlake.operators.tallies import sum_tallies
from seasonlake.schemas import EVENTS, MATCHES, SCORE_BREAKDOWNS, TEAMS
from seasonlake.sources.lake import Lake

_RED_AUTO = {"red_auto": "red.autoPoints"}


def available_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Return the seasons with at least one event, newest first."""
    return (
        Lake(spark, root)
        .read(EVENTS)
        .select("year")
        .dropna()
        .distinct()
        .orderBy(F.desc("year"))
    )


def avg_red_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Return the mean red score per season, newest first, over all rows including unplayed matches."""
    matches_by_year = Lake(spark, root).read(MATCHES).groupBy("year")
    return matches_by_year.agg(F.avg("red_score").alias("avg_score")).orderBy(
        F.desc("year")
    )


def avg_alliance_score_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Return the mean alliance score per season, newest first, over all rows where both scores are non-null."""
    matches_by_year = Lake(spark, root).read(MATCHES).groupBy("year")
    mean_alliance_score = F.expr("(bigint(red_score) + blue_score) / 2")
    return matches_by_year.agg(
        F.avg(mean_alliance_score).alias("avg_total_score")
    ).orderBy(F.desc("year"))


def avg_auto_points(spark: SparkSession, root: str, *, season: int = 2024) -> DataFrame:
    """Return the red alliance's mean autonomous points over a season's score breakdowns."""
    breakdowns = Lake(spark, root).read(SCORE_BREAKDOWNS).filter(in_season(season))
    return with_int_fields(breakdowns, _RED_AUTO).agg(
        F.avg("red_auto").alias("avg_auto_points")
    )


def match_auto_points(
    spark: SparkSession, root: str, *, season: int = 2024, rows: int = 10
) -> DataFrame:
    """Preview qualification matches joined to their score breakdowns, returning the first rows in key order.

    Duplicate keys fan out as in a regular join, but the row count is computed without materializing the pairs.
    A breakdown may be stored under a different year than its match, so same-season pairs are only used to bound
    the key range, which is then searched across all seasons. JSON is read only for the previewed keys.
    """
    lake = Lake(spark, root)
    matches = (
        lake.read(MATCHES)
        .filter(in_season(season) & is_qualification())
        .selectExpr("key", "1 AS matches")
    )
    breakdowns = lake.read(SCORE_BREAKDOWNS)
    key = F.col("key")

    def collect_join_counts(df: DataFrame, predicate: Column) -> dict[str, int]:
        counts = sum_tallies(
            ["key"],
            matches.filter(predicate),
            df.filter(predicate).selectExpr("key", "1 AS documents"),
        )
        join_counts = counts.selectExpr("key", "matches * documents AS pairs").filter(
            "pairs > 0"
        )
        return dict(join_counts.orderBy("key").limit(rows).collect())

    in_range = key >= F.lit(matches.agg(F.min("key")).first()[0])
    same_season_counts = collect_join_counts(
        breakdowns.filter(in_season(season)), in_range
    )
    if same_season_counts and sum(same_season_counts.values()) >= rows:
        in_range &= key <= max(same_season_counts)
    preview_counts = collect_join_counts(breakdowns, in_range)
    preview_df = breakdowns.filter(key.isin(list(preview_counts))).withColumn(
        "pairs", lookup(preview_counts, key)
    )
    points = with_int_fields(preview_df, _RED_AUTO).select("key", "red_auto", "pairs")
    repeated_points = F.array_repeat(
        "red_auto", F.least("pairs", F.lit(rows)).cast("int")
    )
    return (
        points.distinct()
        .select("key", F.explode(repeated_points).alias("red_auto"))
        .orderBy("key")
        .limit(rows)
    )


def team_event_history(
    spark: SparkSession, root: str, *, team: str = "team7"
) -> DataFrame:
    """Return every event at which the team was on a roster."""
    return (
        _get_team_events(Lake(spark, root), team)
        .select("name", "year", "city")
        .distinct()
    )


def team_events_in_year(
    spark: SparkSession, root: str, *, team: str = "team7", season: int = 2024
) -> DataFrame:
    """Return the name and location of each event where the team had matches in the given season."""
    return (
        _get_team_events(Lake(spark, root), team, season)
        .select("name", "city", "state_prov")
        .distinct()
    )


def teams_in_city(
    spark: SparkSession, root: str, *, city: str = "Brindlemoor", state: str = "Orrow"
) -> DataFrame:
    """Return the teams whose city and state exactly match the given values."""
    teams = (
        Lake(spark, root)
        .read(TEAMS)
        .filter((F.col("city") == city) & (F.col("state_prov") == state))
    )
    return teams.select("team_number", "nickname", "rookie_year")


def sample_whole_matches(
    spark: SparkSession, root: str, *, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of matches, one row per alliance. Each match keeps both rows or neither."""
    sampled_df = (
        Lake(spark, root).read(MATCHES).filter(in_sample(F.col("key"), fraction, seed))
    )
    scores = explode_sides(score="{own}_score", other_score="{other}_score")
    sides_df = deduplicate_matches(
        sampled_df, "event_key", "red_score", "blue_score"
    ).select("key", "event_key", scores)
    return sides_df.select("key", "alliance", "event_key", "score", "other_score")


def _get_team_events(lake: Lake, team: str, season: int | None = None) -> DataFrame:
    matches = lake.read(MATCHES).filter(in_season(season) & has_team(team))
    return lake.read(EVENTS).join(
        matches.selectExpr("event_key AS key").distinct(), "key", "left_semi"
    )
