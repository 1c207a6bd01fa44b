"""Streaming jobs over matches, each with a query that replays the stored matches through it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.cluster import save_with_metrics
from seasonlake.functions.bins import bin_start
from seasonlake.functions.matches import (
    is_played,
    is_qualification,
    is_standard_event,
    has_valid_time,
    roster_teams,
    winning_score,
)
from seasonlake.operators.alliances import first_and_last, sides, with_play_order
from seasonlake.operators.documents import with_totals
from seasonlake.schemas import EVENTS, MATCHES, SCORE_BREAKDOWNS
from seasonlake.sources.lake import Lake
from seasonlake.streaming.job import StreamJob, deduplicate_stream
from seasonlake.streaming.replay import replay

# Number of salt buckets per join key when the events table is too large to broadcast.
_SALT_BUCKETS = 32


def winning_score_counts_job(
    matches: DataFrame, folder: str, *, events: DataFrame, bin_width: int = 20
) -> StreamJob:
    """Count played matches at standard events by season, level, event type and winning-score bin."""
    standard_events = events.filter(is_standard_event()).selectExpr(
        "key AS event_key", "event_type"
    )
    key_columns = ["year", "comp_level", "event_type", "bin_lo"]
    binned = matches.filter(is_played()).withColumn(
        "bin_lo", bin_start(winning_score(), bin_width).cast("int")
    )
    counts = (
        _join_static(binned, standard_events, "event_key")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
    )
    return StreamJob.keyed_by(counts, folder, key_columns)


def team_progress_job(matches: DataFrame, folder: str) -> StreamJob:
    """Track each team's first and latest qualification score per event, regardless of arrival order."""
    played = deduplicate_stream(
        matches.filter(is_played() & is_qualification()).drop("year", "comp_level"),
        "key",
    )
    first_last_scores = (
        with_play_order(sides(played, "key", "event_key", "time", "match_number"))
        .withColumn("team", F.explode(roster_teams("teams")))
        .groupBy("event_key", "team")
        .agg(F.count("*").alias("played"), *first_and_last("score"))
    )
    progress = first_last_scores.selectExpr(
        "event_key",
        "team",
        "played",
        "first.score AS first_score",
        "last.score AS last_score",
        "last.score - first.score AS change",
    )
    return StreamJob.keyed_by(progress, folder, ["event_key", "team"])


def play_sessions_job(
    matches: DataFrame, folder: str, *, max_gap: int = 1800
) -> StreamJob:
    """Sessionize each event's matches, allowing at most ``max_gap`` seconds between consecutive matches.

    The state holds one aggregate per event and ``max_gap``-second time slot. A slot never spans two sessions,
    so a late match updates one slot, and adjacent slots are merged on read. Session windows would
    instead send all of an event's matches through one task and rewrite every session on every micro-batch.
    """
    timed_matches = deduplicate_stream(
        matches.filter(has_valid_time()).select("key", "event_key", "time"), "key"
    )
    slots = timed_matches.groupBy(
        "event_key", bin_start(F.col("time"), max_gap).alias("slot")
    ).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("match_count"),
    )
    return StreamJob.keyed_by(
        slots,
        folder,
        ["event_key", "slot"],
        present=partial(_merge_slots, max_gap=max_gap),
    )


def match_breakdown_join_job(
    matches: DataFrame, breakdowns: DataFrame, folder: str
) -> StreamJob:
    """Join each match to its score breakdown totals, regardless of which arrives first.

    Keys are unique except for exact duplicates, so the join is implemented as an aggregation over the union
    of both streams. This removes duplicates map-side and keeps one small state row per key, whereas a
    stream-stream join of two deduplicated streams would keep six.
    """
    scores = matches.select(
        "key",
        "event_key",
        "year",
        "red_score",
        "blue_score",
        F.lit(True).alias("has_match"),
    )
    totals = with_totals(breakdowns).select(
        "key", "red_total", "blue_total", F.lit(True).alias("has_breakdown")
    )
    unioned = scores.unionByName(totals, allowMissingColumns=True)
    merged = unioned.groupBy("key").agg(
        *(F.max(name).alias(name) for name in unioned.drop("key").columns)
    )
    joined = merged.filter("has_match AND has_breakdown").drop(
        "has_match", "has_breakdown"
    )
    return StreamJob.keyed_by(joined, folder, ["key"])


def stream_winning_score_counts(spark: SparkSession, root: str) -> DataFrame:
    """Replay all stored matches and return the counts used by the winning-score dashboards."""
    lake = Lake(spark, root)
    return replay(
        lake, [MATCHES], partial(winning_score_counts_job, events=lake.read(EVENTS))
    )


def stream_team_progress(spark: SparkSession, root: str) -> DataFrame:
    """Replay all stored matches and return each team's first and last qualification score per event."""
    return replay(Lake(spark, root), [MATCHES], team_progress_job)


def stream_play_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Replay all stored matches and return each event's play sessions with their average cycle time."""
    return replay(Lake(spark, root), [MATCHES], play_sessions_job)


def stream_match_breakdown_join(spark: SparkSession, root: str) -> DataFrame:
    """Replay the stored matches and score breakdowns and return each match joined to its breakdown totals."""
    return replay(
        Lake(spark, root), [MATCHES, SCORE_BREAKDOWNS], match_breakdown_join_job
    )


def _join_static(
    stream_df: DataFrame, static_df: DataFrame, join_key: str
) -> DataFrame:
    """Run a stream-static join, salting the join key if the static side is too large to broadcast.

    Salting is needed because stateful streaming queries run without adaptive skew handling.
    """
    materialized = save_with_metrics(static_df)
    if materialized.fits_broadcast:
        return stream_df.join(materialized.for_join(), join_key)
    salted = stream_df.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    replicated = materialized.rows.withColumn(
        "_salt", F.explode(F.lit(list(range(_SALT_BUCKETS))))
    )
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")


def _merge_slots(slots: DataFrame, max_gap: int) -> DataFrame:
    """Merge time slots into sessions, starting a new session after a gap of more than ``max_gap`` seconds.

    Window partition size is bounded by an event's duration rather than its match count.
    """
    event_window = Window.partitionBy("event_key").orderBy("slot")
    gap = F.col("first_time") - F.lag("last_time").over(event_window)
    return (
        slots.withColumn("opens", gap > max_gap)
        .withColumn("session", F.count_if("opens").over(event_window))
        .groupBy("event_key", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("match_count").alias("match_count"),
        )
        .withColumn(
            "avg_cycle_seconds",
            F.expr("try_divide(last_time - first_time, match_count - 1)"),
        )
        .drop("session")
    )
