"""Flatten parsed feed entries into rows for the lake tables.

The JSON parser has already replaced unpaired surrogates with ``?``, so strings need no sanitizing here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.functions.json_text import null_if_empty
from seasonlake.schemas import AWARDS, EVENTS
from seasonlake.sources.feeds import is_accepted, is_empty_response


def event_rows(entries: DataFrame) -> DataFrame:
    """Return one row per event. The year comes from the request because the record's own year can be wrong."""
    events = entries.filter(is_accepted()).select("year", "record.*")
    return events.withColumn("district", F.col("district.display_name")).select(
        *EVENTS.columns
    )


def match_rows(entries: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per match, with columns for both alliances. Negative times are placeholders and become null."""
    return entries.filter(is_accepted()).select(
        "record.key",
        "record.event_key",
        "year",
        "record.comp_level",
        "record.match_number",
        F.col("record.alliances.red.team_keys").alias("red_teams"),
        F.col("record.alliances.blue.team_keys").alias("blue_teams"),
        F.col("record.alliances.red.score").alias("red_score"),
        F.col("record.alliances.blue.score").alias("blue_score"),
        F.expr("CASE WHEN record.time >= 0 THEN record.time END").alias("time"),
        *extra_columns,
    )


def breakdown_rows(entries: DataFrame) -> DataFrame:
    """Return one row per match with its score breakdown, which is null if the match has none."""
    breakdown = null_if_empty(F.col("record.score_breakdown"))
    return entries.filter(is_accepted()).select(
        "record.key", "year", breakdown.alias("score_breakdown")
    )


def award_rows(entries: DataFrame) -> DataFrame:
    """Return one row per award recipient, using the request's event key. Awards without recipients are dropped."""
    recipients = entries.filter(is_accepted()).selectExpr(
        "event_key",
        "year",
        "record.award_type",
        "record.name",
        "inline(record.recipient_list)",
    )
    return recipients.select(*AWARDS.columns)


def extract_award_types(awards: DataFrame) -> DataFrame:
    """Return one row per award type with its name from the earliest season, breaking ties by ascending name."""
    earliest_name = F.min(F.struct("year", "name"))["name"]
    return awards.groupBy("award_type").agg(earliest_name.alias("name"))


def filter_team_listing(entries: DataFrame) -> DataFrame:
    """Return the team entries from page 0 up to the first empty page, which marks the end of pagination."""
    pages = entries.filter(F.col("page") >= 0)
    first_empty_page = pages.filter(is_empty_response()).agg(F.min("page")).first()[0]
    return (
        pages
        if first_empty_page is None
        else pages.filter(F.col("page") < first_empty_page)
    )


def extract_teams(entries: DataFrame) -> DataFrame:
    return entries.filter(is_accepted()).select("record.*")
