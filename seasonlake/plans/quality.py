"""Data quality checks and reload diffs for the landed feeds and stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import (
    checkpoint,
    map_concurrently,
    persisted,
    ensure_parallelism,
)
from seasonlake.functions import text
from seasonlake.functions.matches import is_played, roster_entries
from seasonlake.jobs.load import quarantine
from seasonlake.league import EVENT_TYPE_LABELS
from seasonlake.operators.alliances import explode_sides
from seasonlake.operators.documents import with_int_fields
from seasonlake.operators.json_profile import profile_leaf_fields
from seasonlake.operators.tallies import sum_tallies
from seasonlake.schemas import (
    AWARD_TYPES,
    AWARDS,
    EVENTS,
    FEEDS,
    MATCH_FEED,
    MATCHES,
    SCORE_BREAKDOWNS,
    TEAMS,
    Feed,
    Table,
)
from seasonlake.sources import feeds, flatten
from seasonlake.sources.lake import Lake, collect_seasons


def feed_validation_report(
    spark: SparkSession, root: str, *, quarantine_root: str | None = None
) -> DataFrame:
    """Count responses, requests and records per feed and season, and how many of each a load would drop.

    Invalid responses and records are written to quarantine tables under ``quarantine_root``, which defaults
    to scratch space.
    """
    lake = Lake(spark, root)
    quarantine_lake = (
        Lake(spark, quarantine_root) if quarantine_root else Lake.scratch(spark)
    )

    def validate_feed(feed: Feed) -> DataFrame:
        responses = lake.read(feed.landing)
        year_expr = "year" if feed.landing.seasonal else "int(NULL) AS year"
        with persisted(
            feeds.parse_latest_entries(responses, feed.without_verbatim()).drop(
                "record"
            )
        ) as entries:
            quarantine(quarantine_lake, entries, feed)
            response_counts = (
                responses.selectExpr(year_expr, "fetch_id")
                .distinct()
                .selectExpr("year", "1 AS responses")
            )
            request_counts = feeds.summarize_requests(entries, feed).selectExpr(
                year_expr,
                "unusable",
                "1 AS requests",
                "int(NOT answered) AS unanswered",
                "records",
                "rejected",
            )
            counts = sum_tallies(["year"], response_counts, request_counts)
            return checkpoint(counts.select(F.lit(feed.name).alias("feed"), "*"))

    return reduce(DataFrame.union, map_concurrently(spark, validate_feed, FEEDS))


def season_reload_diff(spark: SparkSession, root: str) -> DataFrame:
    """Return the matches that would be ``added``, ``removed`` or ``rescored`` by reloading the landed seasons."""
    lake = Lake(spark, root)
    entries = feeds.parse_latest_entries(
        lake.read(MATCH_FEED.landing), MATCH_FEED.without_verbatim()
    )
    scores = F.struct("red_score", "blue_score")
    landed = checkpoint(
        flatten.match_rows(entries, feeds.recency().alias("recency"))
        .groupBy("year", "key")
        .agg(F.max_by(scores, "recency").alias("new"))
    )
    affected_matches = lake.read(MATCHES).filter(
        F.col("year").isin(collect_seasons(landed))
    )
    stored = affected_matches.dropDuplicates(["year", "key"]).select(
        "year", "key", scores.alias("old")
    )
    changed = stored.join(landed, ["year", "key"], "full").filter("NOT old <=> new")
    return changed.selectExpr(
        "year",
        "key",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'rescored' END AS change",
        "old.red_score AS old_red",
        "old.blue_score AS old_blue",
        "new.red_score AS new_red",
        "new.blue_score AS new_blue",
    )


def lake_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Report duplicate match keys and orphaned foreign keys, with the row count for each."""
    lake = Lake(spark, root)
    matches = lake.read(MATCHES)
    awards = lake.read(AWARDS)

    def count_by_value(check_name: str, df: DataFrame, column: Column) -> DataFrame:
        value_counts = (
            df.select(column.alias("value")).dropna().groupBy("value").count()
        )
        return value_counts.select(
            F.lit(check_name).alias("problem"), F.col("value").cast("string"), "count"
        )

    def find_orphaned_keys(
        check_name: str, df: DataFrame, foreign_key: Column, parent_table: Table
    ) -> DataFrame:
        parent_keys = lake.read(parent_table).select(
            F.col(parent_table.columns[0]).cast("string").alias("value")
        )
        return count_by_value(check_name, df, foreign_key).join(
            parent_keys, "value", "left_anti"
        )

    # Aggregate the two largest tables together so that three checks share a single shuffle.
    key_counts = sum_tallies(
        ["key"],
        matches.selectExpr("key", "1 AS matches"),
        lake.read(SCORE_BREAKDOWNS).selectExpr("key", "1 AS breakdowns"),
    )
    key_checks = key_counts.selectExpr(
        "key AS value",
        "IF(matches > 1, matches, 0) AS repeated_match",
        "IF(breakdowns = 0, matches, 0) AS match_without_breakdown",
        "IF(matches = 0, breakdowns, 0) AS breakdown_without_match",
    )
    unknown_type_events = lake.read(EVENTS).filter(
        ~F.col("event_type").isin(*EVENT_TYPE_LABELS)
    )
    violations = [
        key_checks.unpivot("value", None, "problem", "count").filter("count > 0"),
        find_orphaned_keys("match_without_event", matches, F.col("event_key"), EVENTS),
        find_orphaned_keys(
            "unknown_roster_team",
            matches,
            F.explode(F.array_distinct(roster_entries())),
            TEAMS,
        ),
        find_orphaned_keys("award_without_event", awards, F.col("event_key"), EVENTS),
        find_orphaned_keys("unknown_award_team", awards, F.col("team_key"), TEAMS),
        find_orphaned_keys(
            "unknown_award_type", awards, F.col("award_type"), AWARD_TYPES
        ),
        count_by_value("unknown_event_type", unknown_type_events, F.col("event_type")),
    ]
    return reduce(DataFrame.unionByName, violations).selectExpr(
        "problem", "value", "count AS row_count"
    )


def breakdown_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the fields in each season's score breakdowns: their JSON types, counts and ranges."""
    return profile_leaf_fields(
        Lake(spark, root).read(SCORE_BREAKDOWNS), "score_breakdown"
    )


def breakdown_score_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Return the sides of played matches whose breakdown total is missing or differs from the recorded score."""
    lake = Lake(spark, root)
    # Early seasons use snake case for the total field.
    paths = {
        f"{side}_{name}": f"{side}.{name}"
        for side in ("red", "blue")
        for name in ("totalPoints", "total_points")
    }
    breakdowns = ensure_parallelism(
        lake.read(SCORE_BREAKDOWNS).filter("score_breakdown IS NOT NULL")
    )
    totals = (
        with_int_fields(breakdowns, paths).select("key", *paths).dropDuplicates(["key"])
    )
    matches = lake.read(MATCHES).filter(is_played()).dropDuplicates(["key"])
    per_side = explode_sides(
        score="{own}_score", document_total="nvl({own}_totalPoints, {own}_total_points)"
    )
    return (
        matches.join(totals, "key")
        .select("key", "year", "event_key", per_side)
        .filter("NOT document_total <=> score")
        .withColumn("difference", F.expr("bigint(document_total) - score"))
        .select(
            "key",
            "alliance",
            "year",
            "event_key",
            "score",
            "document_total",
            "difference",
        )
    )


def normalize_team_keys(spark: SparkSession, root: str) -> DataFrame:
    """Map each raw team key in the awards table to its normalized key and flag whether that team exists."""
    lake = Lake(spark, root)
    raw_key_counts = (
        lake.read(AWARDS)
        .selectExpr("team_key AS raw_key")
        .dropna()
        .groupBy("raw_key")
        .count()
    )
    teams = lake.read(TEAMS).select("key")
    return (
        raw_key_counts.withColumn("team_key", text.team_key(F.col("raw_key")))
        .join(teams, F.expr("team_key = key"), "left")
        .selectExpr(
            "raw_key", "team_key", "key IS NOT NULL AS known", "count AS award_rows"
        )
    )
