"""DuckDB cross-check queries for the final results of ``feed_jobs``."""

from seasonlake.sources.feeds_sql import AWARD_FEED_TABLES, MATCH_FEED_TABLES

STREAM_MATCH_UPSERT = f"""
    WITH {MATCH_FEED_TABLES}
    SELECT * EXCLUDE (document, is_answer, fetched_at, place) FROM match_records
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
    UNION ALL
    SELECT DISTINCT *, NULL FROM lake_matches ANTI JOIN match_records USING (key)
"""

STREAM_AWARD_REFRESH = f"WITH {AWARD_FEED_TABLES} FROM award_recipients"

STREAM_FEED_HEALTH = f"""
    WITH {MATCH_FEED_TABLES}
    SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS responses,
           count(*) - count(elements) AS unusable, count(*) FILTER (len(elements) = 0) AS empty,
           coalesce(sum(len(elements)), 0)::BIGINT AS records
    FROM matches_responses GROUP BY ALL
"""

STREAM_SCORE_CORRECTIONS = f"""
    WITH {MATCH_FEED_TABLES},
    reports AS (FROM match_records QUALIFY row_number() OVER (PARTITION BY key, fetch_id ORDER BY place DESC) = 1)
    SELECT *, sign(old_red - old_blue) <> sign(new_red - new_blue) AS winner_changed
    FROM (
        SELECT key, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, year, event_key,
               lag(red_score) OVER turns AS old_red, lag(blue_score) OVER turns AS old_blue,
               red_score AS new_red, blue_score AS new_blue
        FROM reports WHERE red_score >= 0 AND blue_score >= 0
        WINDOW turns AS (PARTITION BY key ORDER BY reports.fetched_at, fetch_id)
    )
    WHERE old_red <> new_red OR old_blue <> new_blue
"""
