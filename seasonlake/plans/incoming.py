"""Parse the landing feeds into the typed rows a load would write, without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import ensure_parallelism
from seasonlake.functions.matches import is_played
from seasonlake.schemas import AWARD_FEED, EVENT_FEED, MATCH_FEED, TEAM_FEED, Feed
from seasonlake.sources import feeds, flatten
from seasonlake.sources.lake import Lake


def ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Return the events from the latest landed listings."""
    return flatten.event_rows(_read_latest_entries(Lake(spark, root), EVENT_FEED))


def ingest_matches(spark: SparkSession, root: str) -> DataFrame:
    """Return the matches from the latest landed responses."""
    return flatten.match_rows(
        _read_latest_entries(Lake(spark, root), MATCH_FEED.without_verbatim())
    )


def ingest_score_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Return the score breakdowns from the latest landed responses, one row per match."""
    return flatten.breakdown_rows(_read_latest_entries(Lake(spark, root), MATCH_FEED))


def ingest_awards(spark: SparkSession, root: str) -> DataFrame:
    """Return the award recipients from the latest landed responses."""
    return flatten.award_rows(_read_latest_entries(Lake(spark, root), AWARD_FEED))


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    """Return the teams from the landed listing, up to its first empty page."""
    return flatten.extract_teams(
        flatten.filter_team_listing(_read_latest_entries(Lake(spark, root), TEAM_FEED))
    )


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Return the first and latest scores of matches for which the API reported more than one distinct result.

    A load keeps only the latest response, so use this report to assess the reliability of newly reported results.
    """
    feed = MATCH_FEED.without_verbatim()
    entries = feeds.parse_all_entries(
        ensure_parallelism(Lake(spark, root).read(feed.landing)), feed
    )
    match_versions = flatten.match_rows(
        entries, feeds.recency().alias("recency")
    ).filter(is_played())
    results = match_versions.groupBy(
        "year", "key", F.struct("red_score", "blue_score").alias("result")
    ).agg(F.min("recency").alias("since"), F.max("recency").alias("until"))
    matches = results.groupBy("year", "key").agg(
        F.count("*").alias("results"),
        F.min_by("result", "since").alias("first"),
        F.max_by("result", "until").alias("latest"),
    )
    return matches.filter("results > 1").selectExpr(
        "year",
        "key",
        "results",
        "first.red_score AS first_red",
        "first.blue_score AS first_blue",
        "latest.red_score AS latest_red",
        "latest.blue_score AS latest_blue",
        "sign(first_red - first_blue) <> sign(latest_red - latest_blue) AS winner_changed",
    )


def _read_latest_entries(lake: Lake, feed: Feed) -> DataFrame:
    return feeds.parse_latest_entries(lake.read(feed.landing), feed)
