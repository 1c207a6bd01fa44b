"""Streaming jobs over landed feed responses, each with a helper that replays the stored feed through it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import persisted
from seasonlake.functions.json_text import array_length
from seasonlake.operators.evolution import common_schema
from seasonlake.schemas import AWARD_FEED, MATCH_FEED, MATCHES
from seasonlake.sources import feeds, flatten
from seasonlake.sources.lake import Lake
from seasonlake.streaming.job import StreamJob, deduplicate_stream
from seasonlake.streaming.keyed_table import KeyedTable
from seasonlake.streaming.replay import replay

_RESPONSE_VERSION = ("fetched_at", "fetch_id")
_RECORD_VERSION = (*_RESPONSE_VERSION, "position")


def match_upsert_job(
    responses: DataFrame, folder: str, *, stored: DataFrame
) -> StreamJob:
    """Build a job that upserts the latest landed record per match key into a table seeded from ``stored``.

    Rows are never deleted. Record versions come from the response, so arrival order does not matter.
    Unusable responses and rejected records are written to ``match_quarantine``.
    """
    spark = responses.sparkSession
    entries = feeds.parse_all_entries(responses, MATCH_FEED.without_verbatim())
    schema = common_schema(
        [flatten.match_rows(entries, *_RECORD_VERSION).schema, stored.schema]
    )
    match_table = KeyedTable(spark, f"{folder}/table", schema, ["key"], _RECORD_VERSION)
    # Seed rows get a null version, so any landed record supersedes them.
    match_table.seed(stored)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as cached_batch:
            match_quarantine(spark, folder).upsert(
                feeds.get_quarantine_rows(cached_batch, MATCH_FEED), batch_id
            )
            match_table.upsert(
                flatten.match_rows(cached_batch, *_RECORD_VERSION), batch_id
            )

    return StreamJob(
        entries,
        folder,
        match_table,
        lambda df: df.select(*MATCHES.columns, "fetch_id"),
        write_batch,
    )


def match_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the quarantine table of unusable responses and rejected records for the match job in ``folder``."""
    schema = MATCH_FEED.quarantine.schema
    return KeyedTable(
        spark, f"{folder}/quarantine", schema, ["fetch_id", "position"], ["fetched_at"]
    )


def award_refresh_job(responses: DataFrame, folder: str) -> StreamJob:
    """Build a job that keeps the awards from each request's latest usable response, removing withdrawn awards.

    The table holds one row per request. An empty response is kept as a tombstone row with no records, so an
    older, late-arriving response cannot restore its awards.
    """
    request_columns = AWARD_FEED.request_columns

    def explode_recipients(latest_responses: DataFrame) -> DataFrame:
        awards = latest_responses.select(*request_columns, F.inline("records"))
        return awards.select(
            *request_columns, "award_type", "name", F.inline("recipient_list")
        )

    parsed = feeds.parse_record_arrays(responses, AWARD_FEED)
    return StreamJob.keyed_by(
        parsed,
        folder,
        request_columns,
        version=_RESPONSE_VERSION,
        present=explode_recipients,
    )


def feed_health_job(responses: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts responses, failures, empty responses and records per UTC hour.

    Redelivered responses are deduplicated by ``fetch_id``.
    """
    record_counts = responses.select(
        "fetch_id", "fetched_at", array_length(F.col("body")).alias("length")
    )
    hour_start = F.expr(
        "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600)"
    ).alias("hour_start")
    hourly_metrics = (
        deduplicate_stream(record_counts, "fetch_id")
        .groupBy(hour_start)
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(length IS NULL) AS unusable"),
            F.expr("count_if(length = 0) AS empty"),
            F.expr("nvl(sum(length), 0) AS records"),
        )
    )
    return StreamJob.keyed_by(hourly_metrics, folder, ["hour_start"])


def score_corrections_job(responses: DataFrame, folder: str) -> StreamJob:
    """Build a job that records an alert whenever a match's scores change between consecutive reports.

    A report is the last accepted record for a key in a response, provided it has both scores. The state holds each
    key's deduplicated reports, and the table holds its alerts in one row. When a response arrives out of order,
    that row is replaced, which updates or retracts any alerts that are no longer valid.
    """
    records = flatten.match_rows(
        feeds.parse_all_entries(responses, MATCH_FEED.without_verbatim()),
        *_RECORD_VERSION,
    )
    record = F.struct(
        *_RECORD_VERSION,
        "year",
        "event_key",
        F.struct("red_score", "blue_score").alias("result"),
    )
    is_last_in_response = "NOT r.fetch_id <=> get(records, i + 1).fetch_id"
    is_report = f"{is_last_in_response} AND r.result.red_score >= 0 AND r.result.blue_score >= 0"
    consecutive_pairs = "transform(reports, (r, i) -> struct(r AS new, get(reports, i - 1).result AS old))"
    alerts = (
        records.groupBy("key")
        .agg(F.sort_array(F.collect_set(record)).alias("records"))
        .filter("size(records) > 1")
        .selectExpr("key", f"filter(records, (r, i) -> {is_report}) AS reports")
        .selectExpr(
            "key",
            f"filter({consecutive_pairs}, pair -> pair.new.result <> pair.old) AS alerts",
        )
    )

    def explode_alerts(df: DataFrame) -> DataFrame:
        return df.select("key", F.inline("alerts")).selectExpr(
            "key",
            *(
                f"new.{name}"
                for name in ("fetch_id", "fetched_at", "year", "event_key")
            ),
            "old.red_score AS old_red",
            "old.blue_score AS old_blue",
            "new.result.red_score AS new_red",
            "new.result.blue_score AS new_blue",
            "sign(old_red - old_blue) <> sign(new_red - new_blue) AS winner_changed",
        )

    return StreamJob.keyed_by(alerts, folder, ["key"], present=explode_alerts)


def stream_match_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert all landed match responses into a copy of the stored matches and return the result."""
    lake = Lake(spark, root)
    return replay(
        lake,
        [MATCH_FEED.landing],
        partial(match_upsert_job, stored=lake.read_or_empty(MATCHES)),
    )


def stream_award_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay all landed award responses and return the current award recipients."""
    return replay(Lake(spark, root), [AWARD_FEED.landing], award_refresh_job)


def stream_feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Replay all landed match responses and return the hourly feed health metrics."""
    return replay(Lake(spark, root), [MATCH_FEED.landing], feed_health_job)


def stream_score_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Replay all landed match responses and return the final score correction alerts."""
    return replay(Lake(spark, root), [MATCH_FEED.landing], score_corrections_job)
