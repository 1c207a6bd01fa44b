"""DuckDB SQL equivalents of the ``fetches`` plans."""

from seasonlake.sources.feeds_sql import SEASON_FEED_TABLES, parse_json_sql

FETCH_EVENT_FANOUT = f"""
    WITH {SEASON_FEED_TABLES},
    requests AS (
        SELECT DISTINCT year, key AS event_key, unnest(['matches', 'awards']) AS resource
        FROM event_records WHERE key IS NOT NULL
    ),
    responses AS (
        SELECT 'matches' AS resource, * FROM matches_responses
        UNION ALL
        SELECT 'awards', * FROM awards_responses
    )
    SELECT year, event_key, resource, count(DISTINCT page) AS pages,
           pages - count(*) FILTER (is_answer) AS failed_pages,
           coalesce(sum(len(elements)) FILTER (is_answer), 0)::BIGINT AS records,
           CASE WHEN pages = 0 THEN 'missing' WHEN failed_pages > 0 THEN 'failed'
                WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM requests LEFT JOIN responses USING (year, event_key, resource)
    GROUP BY year, event_key, resource
"""

LANDED_RESPONSES = f"""
    SELECT DISTINCT feed, year, event_key, page, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           strlen(body)::INTEGER AS body_bytes,
           IF(json_type({parse_json_sql("body")}) = 'ARRAY', json_array_length({parse_json_sql("body")}), NULL)::INTEGER AS records
    FROM (
        SELECT 'events' AS feed, * FROM feed_events
        UNION ALL BY NAME SELECT 'matches' AS feed, * FROM feed_matches
        UNION ALL BY NAME SELECT 'awards' AS feed, * FROM feed_awards
        UNION ALL BY NAME SELECT 'teams' AS feed, * FROM feed_teams
    )
"""

COMPACT_FEEDS = f"""
    FROM ({LANDED_RESPONSES})
    QUALIFY row_number() OVER (
        PARTITION BY feed, year, event_key, page ORDER BY records IS NULL, fetched_at DESC, fetch_id DESC
    ) = 1
"""
