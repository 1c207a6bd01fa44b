"""Dry runs of the load jobs that preview the resulting lake contents.

Each function copies the tables it needs to scratch space, runs the real job on the copy with the
responses landed under ``root``, and reports on the written tables. To modify a lake in place, use
``seasonlake.jobs.load``.
"""

from collections.abc import Sequence
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.matches import in_season, is_played
from seasonlake.jobs import load, migrate
from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators.documents import with_totals
from seasonlake.operators.evolution import union_with_schema_evolution
from seasonlake.operators.tallies import sum_tallies
from seasonlake.schemas import (
    AWARD_TYPES,
    AWARDS,
    EVENTS,
    LEGACY_MATCHES,
    MATCHES,
    SCORE_BREAKDOWNS,
    TEAMS,
    Table,
)
from seasonlake.sources.lake import Lake


def backfill_events(spark: SparkSession, root: str) -> DataFrame:
    """Return the events table after overwriting every season that has landed data."""
    return _load_and_read_table(Lake(spark, root), EVENTS)


def backfill_matches(spark: SparkSession, root: str) -> DataFrame:
    """Return the matches table after overwriting every season that has landed data."""
    return _load_and_read_table(Lake(spark, root), MATCHES)


def backfill_score_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Return the score breakdowns after a load, with the totals parsed from each JSON document."""
    breakdowns = _load_and_read_table(Lake(spark, root), SCORE_BREAKDOWNS)
    return with_totals(
        breakdowns.withColumn("has_document", F.col("score_breakdown").isNotNull())
    )


def backfill_awards(spark: SparkSession, root: str) -> DataFrame:
    """Return the awards table, one row per recipient, after overwriting every season that has landed data."""
    return _load_and_read_table(Lake(spark, root), AWARDS)


def merge_award_types(spark: SparkSession, root: str) -> DataFrame:
    """Return the award types after inserting new codes. Existing codes keep their names."""
    return _load_and_read_table(Lake(spark, root), AWARD_TYPES)


def backfill_teams(
    spark: SparkSession, root: str, *, strict: bool = False
) -> DataFrame:
    """Return the teams table after overwriting it with the landed listing."""
    source = Lake(spark, root)
    scratch_lake = source.working_copy(TEAMS)
    load.load_teams(scratch_lake, landing=source, strict=strict)
    return scratch_lake.read_or_empty(TEAMS)


def replace_season(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return the matches table after overwriting only the given season with its landed data."""
    return _load_and_read_table(Lake(spark, root), MATCHES, season)


def backfill_season_range(
    spark: SparkSession,
    root: str,
    *,
    first: int = 2015,
    last: int = 2025,
    strict: bool = False
) -> DataFrame:
    """Backfill a season range and return before/after row counts and a ``reloaded`` flag per table and season."""
    source = Lake(spark, root)
    scratch_lake = source.working_copy(*load.LOADED_TABLES)
    replaced_seasons = load.backfill(
        scratch_lake, first, last, landing=source, strict=strict
    )

    def compare_row_counts(table: Table) -> DataFrame:
        before = source.read_or_empty(table).selectExpr("year", "1 AS rows_before")
        after = scratch_lake.read_or_empty(table).selectExpr("year", "1 AS rows_after")
        reloaded = F.col("year").isin(replaced_seasons[table]).alias("reloaded")
        return sum_tallies(["year"], before, after).select(
            F.lit(table.name).alias("table_name"), "*", reloaded
        )

    return reduce(DataFrame.union, map(compare_row_counts, load.SEASON_TABLES))


def refresh_current_season(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    strict: bool = False
) -> DataFrame:
    """Return the event inventory after the daily refresh of the current season."""
    source = Lake(spark, root)
    scratch_lake = source.working_copy(*load.LOADED_TABLES)
    load.refresh(scratch_lake, season, landing=source, strict=strict)
    return event_inventory(spark, scratch_lake.root)


def event_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Count match rows (total, played and with a breakdown) and award rows per season and event.

    ``listed`` indicates whether the event exists in the events table.
    """
    lake = Lake(spark, root)
    breakdowns = lake.read_or_empty(SCORE_BREAKDOWNS).filter(
        "score_breakdown IS NOT NULL"
    )
    breakdown_keys = breakdowns.selectExpr("key", "true AS documented").distinct()
    match_counts = (
        lake.read_or_empty(MATCHES)
        .groupBy("year", "event_key", "key")
        .agg(
            F.count("*").alias("match_rows"),
            F.count_if(is_played()).alias("played_rows"),
        )
        .join(breakdown_keys, "key", "left")
        .withColumn("documented_rows", F.when(F.col("documented"), F.col("match_rows")))
        .drop("key", "documented")
    )
    inventory = sum_tallies(
        ["year", "event_key"],
        lake.read_or_empty(EVENTS).selectExpr(
            "year", "key AS event_key", "1 AS listed"
        ),
        match_counts,
        lake.read_or_empty(AWARDS).selectExpr("year", "event_key", "1 AS award_rows"),
    )
    return inventory.withColumn("listed", F.col("listed") > 0)


class _SimulatedFailure(Exception):
    """Raised to abort the first run of a failure recovery simulation."""


def backfill_restart(
    spark: SparkSession, root: str, *, stop_after: str = MATCHES.name
) -> DataFrame:
    """Simulate failure recovery: load into an empty lake, abort after writing ``stop_after``, then rerun.

    Return each season's row counts and score sum, which match those of an uninterrupted load.
    """
    source = Lake(spark, root)
    scratch_lake = Lake.scratch(spark)

    def inject_failure(table: Table) -> None:
        if table.name == stop_after:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        load.load_seasons(scratch_lake, landing=source, on_written=inject_failure)
    load.load_seasons(scratch_lake, landing=source)

    score_sum_expr = "bigint(nvl(red_score, 0)) + nvl(blue_score, 0) AS score_sum"
    counts = sum_tallies(
        ["year"],
        scratch_lake.read_or_empty(EVENTS).selectExpr("year", "1 AS event_rows"),
        scratch_lake.read_or_empty(MATCHES).selectExpr(
            "year", "1 AS match_rows", score_sum_expr
        ),
        scratch_lake.read_or_empty(SCORE_BREAKDOWNS).selectExpr(
            "year", "1 AS breakdown_rows"
        ),
        scratch_lake.read_or_empty(AWARDS).selectExpr("year", "1 AS award_rows"),
    )
    return counts.select(
        "year", "event_rows", "match_rows", "breakdown_rows", "award_rows", "score_sum"
    )


def migrate_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Split score breakdowns out of the legacy wide matches table and return the union of both tables.

    The migration runs twice to demonstrate that it is idempotent.
    """
    scratch_lake = Lake.scratch(spark)
    scratch_lake.overwrite(MATCHES, Lake(spark, root).read(LEGACY_MATCHES))
    migrate.split_breakdowns(scratch_lake)
    migrate.split_breakdowns(scratch_lake)
    return _union_tables(scratch_lake, [MATCHES, SCORE_BREAKDOWNS])


def _load_and_read_table(
    source: Lake, table: Table, season: int | None = None
) -> DataFrame:
    scratch_lake = source.working_copy(table)
    load.load_seasons(scratch_lake, in_season(season), landing=source, tables=[table])
    return scratch_lake.read_or_empty(table)


def _union_tables(lake: Lake, tables: Sequence[Table]) -> DataFrame:
    """Union the tables using their on-disk schemas, tagging each row with its ``table_name``."""
    table_dfs = {
        table.name: lake.read_as_stored(table) or lake.read_or_empty(table)
        for table in tables
    }
    return union_with_schema_evolution(
        [
            df.select(F.lit(name).alias("table_name"), "*")
            for name, df in table_dfs.items()
        ]
    )
