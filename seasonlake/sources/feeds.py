"""Parse raw API responses into typed records.

A request can have multiple responses, including redeliveries and error pages. A response is *usable* if its
body is a valid JSON array; the latest usable one takes precedence. Parsing yields *entries*, one row for each:

- accepted record: its array index in ``position`` and the typed ``record``;
- rejected record: the same, with a ``reason`` and the offending ``payload``;
- unusable response: a null ``position``, a ``reason`` and the body as ``payload``;
- empty response: null ``position`` and ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.functions import json_text
from seasonlake.schemas import Feed


def is_accepted() -> Column:
    return F.expr("position IS NOT NULL AND reason IS NULL")


def is_rejected() -> Column:
    return F.expr("position IS NOT NULL AND reason IS NOT NULL")


def is_unusable() -> Column:
    return F.expr("position IS NULL AND reason IS NOT NULL")


def is_empty_response() -> Column:
    return F.expr("position IS NULL AND reason IS NULL")


def recency() -> Column:
    """Return a sort key that orders records from oldest to newest by fetch time, fetch ID and array position."""
    return F.struct("fetched_at", "fetch_id", "position")


def select_best_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest usable response per request, falling back to the latest unusable one."""
    best_responses = _max_per_group(_with_usable_flag(responses), feed.request_columns)
    return best_responses.select(*feed.landing.columns)


def parse_latest_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse each request's latest usable response and all unusable responses, deduplicating redeliveries."""
    # Each failed fetch gets its own group, so one shuffle selects the latest usable responses and keeps all failures.
    failure_key = F.expr("CASE WHEN NOT usable THEN fetch_id END AS failure")
    return _explode_entries(
        _max_per_group(
            _with_usable_flag(responses), [*feed.request_columns, failure_key]
        ),
        feed,
    )


def parse_all_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse all responses into entries, including superseded ones. Requires no shuffle and supports streaming."""
    return _explode_entries(_with_usable_flag(responses), feed)


def parse_record_arrays(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the usable responses, replacing ``body`` with a ``records`` array of accepted records."""
    body = F.col("body")
    typed_records = F.transform(
        json_text.parse_records(body, feed.record, feed.verbatim),
        lambda raw: json_text.cast_record(raw, feed.record, feed.verbatim),
    )
    accepted_records = F.filter(
        typed_records, lambda record: _missing_required_fields(record, feed) == ""
    )
    return (
        responses.filter(json_text.is_array(body))
        .withColumn("records", accepted_records)
        .drop("body")
    )


def get_quarantine_rows(entries: DataFrame, feed: Feed) -> DataFrame:
    """Return unusable responses and rejected records in the schema of the feed's quarantine table."""
    return entries.filter("reason IS NOT NULL").select(*feed.quarantine.columns)


def summarize_requests(entries: DataFrame, feed: Feed) -> DataFrame:
    """Return an ``answered`` flag and the ``unusable``, ``records`` and ``rejected`` counts for each request."""
    return entries.groupBy(*feed.request_columns).agg(
        F.bool_or(~is_unusable()).alias("answered"),
        F.count_if(is_unusable()).alias("unusable"),
        F.count("position").alias("records"),
        F.count_if(is_rejected()).alias("rejected"),
    )


def _with_usable_flag(responses: DataFrame) -> DataFrame:
    return responses.withColumn("usable", json_text.is_array(F.col("body")))


def _max_per_group(responses: DataFrame, group_cols: list) -> DataFrame:
    """Return the latest response per group, preferring usable ones.

    Uses an aggregate rather than a window, so heavily repeated requests are partially aggregated before the shuffle.
    """
    best_response = F.expr(
        "max_by(struct(usable, fetched_at, fetch_id, body), struct(usable, fetched_at, fetch_id))"
    )
    return (
        responses.groupBy(*group_cols)
        .agg(best_response.alias("greatest"))
        .select("*", "greatest.*")
        .drop("greatest")
    )


def _explode_entries(responses: DataFrame, feed: Feed) -> DataFrame:
    metadata_cols = ["fetch_id", *feed.request_columns, "fetched_at"]
    usable, body = F.col("usable"), F.col("body")
    raw_records = F.when(
        usable, json_text.parse_records(body, feed.record, feed.verbatim)
    )
    exploded = (
        responses.withColumn("failed_body", F.when(~usable, body))
        .select(
            *metadata_cols,
            usable,
            "failed_body",
            F.posexplode_outer(raw_records).alias("position", "raw")
        )
        .withColumn(
            "record", json_text.cast_record(F.col("raw"), feed.record, feed.verbatim)
        )
    )
    missing_fields = _missing_required_fields(F.col("record"), feed)
    rejected = F.col("position").isNotNull() & (missing_fields != "")
    reason = F.when(~usable, "body is not a JSON array").when(
        rejected, F.concat(F.lit("missing or unreadable: "), missing_fields)
    )
    payload = F.when(rejected, F.to_json("raw")).otherwise(F.col("failed_body"))
    return exploded.select(
        *metadata_cols,
        "position",
        "record",
        reason.alias("reason"),
        payload.alias("payload")
    )


def _missing_required_fields(record: Column, feed: Feed) -> Column:
    """Return the comma-separated names of required fields that are null, or an empty string if there are none."""
    return F.concat_ws(
        ", ", *(F.when(record[name].isNull(), name) for name in feed.required)
    )
