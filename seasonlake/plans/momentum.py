"""Measure how team performance changes during an event.

To make seasons with different games comparable, each alliance score is normalized to its percentile
among the season's qualification scores for that colour. A team's momentum at an event is the change in
that percentile from its first match to its last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.matches import in_season, is_played, is_qualification
from seasonlake.functions.text import iso_date
from seasonlake.league import DEFAULT_SEASON, LAST_STANDARD_EVENT_TYPE
from seasonlake.operators import kept
from seasonlake.operators.alliances import (
    explode_sides,
    first_and_last,
    with_play_order,
)
from seasonlake.operators.ranks import build_rank_table
from seasonlake.schemas import EVENTS, MATCHES
from seasonlake.sources.lake import Lake

# Placeholder for a missing event name.
_PLACEHOLDER_NAME = "_"


def match_percentiles(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return a season's played qualification matches with their red and blue score percentiles."""
    matches = _read_qualification_matches(Lake(spark, root), season)
    percentiles = _build_percentile_table(matches)
    for side, colour in enumerate(("red", "blue")):
        lookup = percentiles.filter(F.col("side") == side).selectExpr(
            "year", f"score AS {colour}_score", f"percentile AS {colour}_percentile"
        )
        matches = matches.join(lookup, ["year", f"{colour}_score"])
    return matches.select(
        "key",
        "time",
        "event_key",
        "year",
        "comp_level",
        "red_teams",
        "blue_teams",
        "red_percentile",
        "blue_percentile",
    )


def team_momentum(
    spark: SparkSession, root: str, *, season: int | None = DEFAULT_SEASON
) -> DataFrame:
    """Return the first and last qualification score percentiles and their difference per event and team."""
    matches = _read_qualification_matches(Lake(spark, root), season)
    alliances = with_play_order(matches).select(
        "*", explode_sides(teams="{own}_teams", score="{own}_score")
    )
    first_last_df = (
        alliances.withColumn("team", F.explode("teams"))
        .groupBy("event_key", "team", "year")
        .agg(*first_and_last("score"))
    )
    # Join after aggregating, so only each team's first and last scores are looked up.
    percentiles = _build_percentile_table(matches)
    for position in ("first", "last"):
        lookup = percentiles.selectExpr(
            "year", "side", "score", f"percentile AS {position}_p"
        )
        keyed_df = first_last_df.withColumns(
            {"side": F.col(f"{position}.side"), "score": F.col(f"{position}.score")}
        )
        first_last_df = keyed_df.join(lookup, ["year", "side", "score"])
    return first_last_df.selectExpr(
        "year", "event_key", "team", "first_p", "last_p", "last_p - first_p AS delta"
    )


def event_momentum(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return the mean and standard deviation of team momentum per event name, sorted by name.

    Events with the same name are aggregated together. The result is cached as ``event_momentum_<season>``
    and invalidated by a write to either source table.
    """

    def compute() -> DataFrame:
        momentum_df = _get_regular_event_momentum(spark, root, season).filter(
            F.col("event_name") != _PLACEHOLDER_NAME
        )
        event_stats = momentum_df.groupBy("year", "event_name").agg(
            F.weekofyear(F.min("start_date")).alias("week"),
            F.avg("first_p").alias("avg_start_percentile"),
            F.avg("last_p").alias("avg_end_percentile"),
            F.avg("delta").cast("float").alias("avg_momentum"),
            F.stddev_samp("delta").alias("volatility"),
            F.count_distinct("team").cast("int").alias("team_count"),
        )
        metric_cols = [
            "avg_start_percentile",
            "avg_end_percentile",
            "avg_momentum",
            "volatility",
            "team_count",
        ]
        return event_stats.select("year", "week", "event_name", *metric_cols).orderBy(
            "event_name"
        )

    version = Lake(spark, root).version(MATCHES, EVENTS)
    return kept.cache_if_absent(spark, f"event_momentum_{season}", compute, version)


def momentum_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Roll up team momentum across all seasons at three levels: ``event`` (by name), ``season`` and ``all``."""
    rollup_df = (
        _get_regular_event_momentum(spark, root, season=None)
        .rollup("year", "event_name")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'event' WHEN 1 THEN 'season' ELSE 'all' END AS level"
            ),
            F.count("*").alias("pairs"),
            F.avg("delta").alias("avg_momentum"),
            F.stddev_samp("delta").alias("volatility"),
            F.count_distinct("team").alias("team_count"),
        )
    )
    return rollup_df.select(
        "level",
        "year",
        "event_name",
        "pairs",
        "avg_momentum",
        "volatility",
        "team_count",
    )


def _read_qualification_matches(lake: Lake, season: int | None) -> DataFrame:
    return lake.read(MATCHES).filter(
        in_season(season) & is_qualification() & is_played()
    )


def _build_percentile_table(matches: DataFrame) -> DataFrame:
    """Compute the ``percentile`` of each ``score`` within its ``year`` and ``side``, across all event types."""
    return build_rank_table(
        matches.select("year", explode_sides(score="{own}_score")),
        ["year", "side"],
        ["score"],
    )


def _get_regular_event_momentum(
    spark: SparkSession, root: str, season: int | None
) -> DataFrame:
    """Return team momentum for standard events in the events table, including unlabelled negative type codes."""
    events = (
        Lake(spark, root)
        .read(EVENTS)
        .filter(F.col("event_type") <= LAST_STANDARD_EVENT_TYPE)
    )
    events = events.select(
        F.col("key").alias("event_key"),
        F.col("name").alias("event_name"),
        iso_date(F.col("start_date")).alias("start_date"),
    )
    return team_momentum(spark, root, season=season).join(events, "event_key")
