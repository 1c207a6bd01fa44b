"""Queries for award recipients and award name history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.schemas import AWARD_TYPES, AWARDS
from seasonlake.sources.lake import Lake


def award_winners_by_name(
    spark: SparkSession, root: str, *, pattern: str = "%lodestar%"
) -> DataFrame:
    """Return recipients, newest first, of awards whose first-seen name matches a case-insensitive LIKE pattern.

    Matching on the first-seen name also covers the seasons after an award was renamed.
    """
    return _get_award_recipients(Lake(spark, root), F.col("name").ilike(pattern))


def award_winners_by_type(
    spark: SparkSession, root: str, *, award_type: int = 0
) -> DataFrame:
    """Return the recipients of a known award type, newest first."""
    return _get_award_recipients(Lake(spark, root), F.col("award_type") == award_type)


def team_award_counts(
    spark: SparkSession, root: str, *, team: str = "team7"
) -> DataFrame:
    """Count the team's awards by first-seen name, in descending order of count."""
    lake = Lake(spark, root)
    counts_df = (
        lake.read(AWARDS)
        .filter(F.col("team_key") == team)
        .groupBy("award_type")
        .count()
    )
    named_counts_df = counts_df.join(lake.read(AWARD_TYPES), "award_type")
    return (
        named_counts_df.groupBy("name")
        .agg(F.sum("count").alias("times_won"))
        .orderBy(F.desc("times_won"), "name")
    )


def award_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Return the season ranges during which each award type's name was unchanged.

    A season's name is the one used at the most events. Seasons without the award do not split a range.
    """
    lake = Lake(spark, root)
    awards_df = lake.read(AWARDS).filter("name IS NOT NULL")
    name_counts_df = awards_df.groupBy("award_type", "year", "name").agg(
        F.count_distinct("event_key").alias("events")
    )
    yearly_df = name_counts_df.groupBy("award_type", "year").agg(
        F.expr("min_by(name, struct(-events, name)) AS name")
    )

    # Each award type has one row per season here, so the window partitions are small.
    season_window = Window.partitionBy("award_type").orderBy("year")
    name_ranges_df = (
        yearly_df.withColumn(
            "renamed", ~F.lag("name").over(season_window).eqNullSafe(F.col("name"))
        )
        .withColumn("run", F.count_if("renamed").over(season_window))
        .groupBy("award_type", "run", "name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("seasons"),
        )
    )
    award_types_df = lake.read(AWARD_TYPES).withColumnRenamed("name", "stored_name")
    return name_ranges_df.join(award_types_df, "award_type", "left").selectExpr(
        "award_type",
        "first_year",
        "last_year",
        "name",
        "seasons",
        "name <=> stored_name AS is_stored_name",
    )


def _get_award_recipients(lake: Lake, award_filter: Column) -> DataFrame:
    recipients_df = lake.read(AWARDS).join(
        lake.read(AWARD_TYPES).filter(award_filter), "award_type", "left_semi"
    )
    # The secondary sort keys avoid skew by letting a large season span many partitions.
    return recipients_df.select("year", "event_key", "team_key").orderBy(
        F.desc("year"), "event_key", "team_key"
    )
