"""DuckDB SQL equivalents of the ``incoming`` plans."""

from seasonlake.sources.feeds_sql import (
    AWARD_FEED_TABLES,
    EVENT_FEED_TABLES,
    MATCH_FEED_TABLES,
    TEAM_FEED_TABLES,
)

INGEST_EVENTS = f"WITH {EVENT_FEED_TABLES} FROM new_events"

INGEST_MATCHES = f"WITH {MATCH_FEED_TABLES} FROM new_matches"

# The breakdowns match Spark's output as parsed JSON, but string escaping may differ.
INGEST_SCORE_BREAKDOWNS = f"WITH {MATCH_FEED_TABLES} FROM new_breakdowns"

INGEST_AWARDS = f"WITH {AWARD_FEED_TABLES} FROM new_awards"

INGEST_TEAMS = f"WITH {TEAM_FEED_TABLES} FROM new_teams"

SCORE_CORRECTIONS = f"""
    WITH {MATCH_FEED_TABLES}
    SELECT year, key, count(DISTINCT (red_score, blue_score)) AS results,
           first(red_score ORDER BY fetched_at, fetch_id, place) AS first_red,
           first(blue_score ORDER BY fetched_at, fetch_id, place) AS first_blue,
           last(red_score ORDER BY fetched_at, fetch_id, place) AS latest_red,
           last(blue_score ORDER BY fetched_at, fetch_id, place) AS latest_blue,
           sign(first_red - first_blue) <> sign(latest_red - latest_blue) AS winner_changed
    FROM match_records WHERE red_score >= 0 AND blue_score >= 0
    GROUP BY year, key HAVING results > 1
"""
