"""Explode matches into one row per side, team appearance, or pair of opposing teams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import estimate_num_partitions, save_with_metrics
from seasonlake.functions.matches import roster_entries, roster_teams
from seasonlake.league import BLUE, RED

# Sort order for a team's matches at an event: time (nulls last), then match number, key and side.
PLAY_ORDER = ("untimed", "time", "match_number", "key", "side")

# Target number of matches per task when exploding into appearances or team pairs.
MATCHES_PER_TASK = 100_000

# Maximum factor by which a task may exceed MATCHES_PER_TASK to let the shuffle stream to disk.
_MAX_STRETCH = 8

# Large events are salted into buckets sized so that this many fill a task, which lets hashing distribute them evenly.
_PARTS_PER_TASK = 20

_RESULT = ("red_teams", "blue_teams", "red_score", "blue_score")


def explode_sides(**columns: str) -> Column:
    """Return a generator column that emits a red and a blue row, producing both sides in a single scan.

    Each keyword defines an output column as a SQL template, with ``{own}`` and ``{other}`` as placeholders for the
    two colours. ``alliance`` names the side, and ``side`` sorts red before blue.
    """

    def build_side_struct(side: int, alliance: str, own: str, other: str) -> str:
        fields = (
            f"{template.format(own=own, other=other)} AS {name}"
            for name, template in columns.items()
        )
        return f"struct({side} AS side, '{alliance}' AS alliance, {', '.join(fields)})"

    return F.inline(
        F.expr(
            f"array({build_side_struct(0, RED, 'red', 'blue')}, {build_side_struct(1, BLUE, 'blue', 'red')})"
        )
    )


def deduplicate_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the match key and the given columns, dropping duplicates.

    Rows with the same key are exact duplicates, so ``distinct`` suffices, and it deduplicates before the shuffle.
    """
    return matches.select("key", *columns).distinct()


def sides(matches: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each match row into one row per side, with its roster as ``teams``, ``score`` and ``other_score``."""
    return matches.select(
        *keep_cols,
        explode_sides(
            teams="{own}_teams", score="{own}_score", other_score="{other}_score"
        ),
    )


def lineups(
    matches: DataFrame, *keep_cols: str, together: Sequence[str] = ()
) -> DataFrame:
    """Return ``sides`` for deduplicated matches, with only distinct, non-null values in ``teams``.

    ``together`` names the kept columns to partition by. Each partition key should have few matches to avoid skew.
    """
    return sides(
        _distinct_match_results(matches, *keep_cols, together=together),
        "key",
        *keep_cols,
    ).withColumn("teams", roster_teams("teams"))


def appearances(
    matches: DataFrame, *keep_cols: str, together: Sequence[str] = ()
) -> DataFrame:
    """Return one row per match, side and ``team``. A team listed on both sides gets a row for each."""
    return (
        lineups(matches, *keep_cols, together=together)
        .withColumn("team", F.explode("teams"))
        .drop("teams")
    )


def aggregate_by_event(matches: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate appearances with ``agg_exprs`` by ``team``, ``year``, ``event_key`` and the salt column ``part``.

    Only large events have multiple salt buckets. Each bucket is aggregated in the task that explodes its matches, so
    appearances are never shuffled.
    """
    partition_cols = ("event_key", "part")
    team_appearances = appearances(
        _with_event_salt(matches), "year", *partition_cols, together=partition_cols
    )
    return team_appearances.groupBy("team", "year", *partition_cols).agg(*agg_exprs)


def group_by_team(
    event_aggregates: DataFrame, matches: DataFrame, *group_cols: str
) -> GroupedData:
    """Group ``aggregate_by_event`` output by ``group_cols`` and team, scaling the partition count with ``matches``."""
    num_partitions = estimate_num_partitions(
        matches.sparkSession, matches.count(), MATCHES_PER_TASK
    )
    return event_aggregates.repartition(num_partitions, *group_cols, "team").groupBy(
        *group_cols, "team"
    )


def roster_places(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-null ``team`` entry in either roster, keeping duplicate rows and entries."""
    return matches.select(*keep_cols, F.explode(roster_entries()).alias("team")).filter(
        "team IS NOT NULL"
    )


def meetings(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per match and (``red``, ``blue``) team pair with both scores, excluding self-pairs.

    Pairs come from exploding the two short rosters within each row, so no self-join is needed.
    """
    return (
        _distinct_match_results(matches, *keep_cols)
        .withColumn("blue_teams", roster_teams("blue_teams"))
        .withColumn("red", F.explode(roster_teams("red_teams")))
        .select(
            *keep_cols,
            "red_score",
            "blue_score",
            "red",
            F.explode("blue_teams").alias("blue"),
        )
        .filter("red <> blue")
    )


def group_by_team_pair(
    pairs: DataFrame, matches: DataFrame, first: str, second: str
) -> GroupedData:
    """Group the team pairs derived from ``matches``, scaling the partition count with the number of matches.

    Pairs repeat too rarely to benefit from map-side aggregation, and a hot team's pairs spread across all partitions.
    """
    num_partitions = estimate_num_partitions(
        matches.sparkSession, matches.count(), MATCHES_PER_TASK
    )
    return pairs.repartition(num_partitions, first, second).groupBy(first, second)


def with_play_order(rows: DataFrame) -> DataFrame:
    """Add the ``untimed`` flag, the first sort key in ``PLAY_ORDER``."""
    return rows.withColumn("untimed", F.col("time").isNull())


def first_and_last(*values: str) -> list[Column]:
    """Return ``first`` and ``last`` struct aggregates holding ``values`` from the first and last rows in ``PLAY_ORDER``.

    Unlike a ``row_number`` window, these support map-side aggregation and can be kept as streaming state.
    """
    sort_struct = F.struct(*PLAY_ORDER, *values)
    return [F.min(sort_struct).alias("first"), F.max(sort_struct).alias("last")]


def won() -> Column:
    return F.expr("score > other_score")


def is_tie() -> Column:
    return F.expr("score = other_score")


def _with_event_salt(matches: DataFrame) -> DataFrame:
    """Add a salt column, ``part``, that splits large events into buckets of bounded size. Duplicates share a salt."""
    num_buckets = F.ceil(F.count("*") * _PARTS_PER_TASK / MATCHES_PER_TASK).alias(
        "parts"
    )
    large_events = save_with_metrics(
        matches.groupBy(F.col("event_key").alias("large_event"))
        .agg(num_buckets)
        .filter("parts > 1")
    )
    with_bucket_counts = matches.join(
        large_events.for_join(), F.expr("event_key <=> large_event"), "left"
    )
    return with_bucket_counts.select(
        *matches.columns, F.expr("pmod(xxhash64(key), nvl(parts, 1)) AS part")
    )


def _distinct_match_results(
    matches: DataFrame, *keep_cols: str, together: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated match rosters and scores in partitions of bounded size. Triggers an eager count.

    Spark would size partitions by bytes, ignoring the fan-out from exploding each match. Range partitioning by key
    co-locates an event's matches, so its recurring teams are partially aggregated before the next shuffle.
    """
    results = matches.select("key", *keep_cols, *_RESULT)
    row_count = results.count()
    num_partitions = _num_match_partitions(results.sparkSession, row_count)
    if together:
        results = results.repartition(num_partitions, *together)
    elif row_count > MATCHES_PER_TASK:
        results = results.repartitionByRange(num_partitions, "key")
    return deduplicate_matches(results, *keep_cols, *_RESULT)


def _num_match_partitions(spark: SparkSession, count: int) -> int:
    """Return the number of shuffle partitions for ``count`` matches.

    Spark only streams shuffle output to disk when the partition count is within the bypass merge threshold. Above it,
    each scan task buffers its whole split in memory, which can be millions of matches. Using somewhat larger
    partitions takes far less memory.
    """
    num_partitions = estimate_num_partitions(spark, count, MATCHES_PER_TASK)
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    min_partitions = estimate_num_partitions(
        spark, count, _MAX_STRETCH * MATCHES_PER_TASK
    )
    return (
        min(num_partitions, bypass_threshold)
        if min_partitions <= bypass_threshold
        else num_partitions
    )
