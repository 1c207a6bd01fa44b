"""DuckDB SQL equivalents of the ``loads`` plans with their default arguments."""

from seasonlake.operators.documents_sql import number
from seasonlake.sources.feeds_sql import (
    AWARD_FEED_TABLES,
    EVENT_FEED_TABLES,
    MATCH_FEED_TABLES,
    SEASON_FEED_TABLES,
    TEAM_FEED_TABLES,
)


def _reload_sql(table: str, season_filter: str = "true") -> str:
    return f"""
        SELECT * FROM lake_{table} WHERE year NOT IN (SELECT year FROM new_{table} WHERE {season_filter})
        UNION ALL
        SELECT * FROM new_{table} WHERE {season_filter}
    """


def _range_counts_sql(table_label: str, table: str) -> str:
    return f"""
        SELECT '{table_label}' AS table_name, year, coalesce(old.n, 0) AS rows_before,
               coalesce(new.n, old.n) AS rows_after, new.n IS NOT NULL AS reloaded
        FROM (SELECT year, count(*) AS n FROM lake_{table} GROUP BY year) AS old
        FULL JOIN (
            SELECT year, count(*) AS n FROM new_{table} WHERE year BETWEEN 2015 AND 2025 GROUP BY year
        ) AS new USING (year)
    """


BACKFILL_EVENTS = f"WITH {EVENT_FEED_TABLES} {_reload_sql('events')}"

BACKFILL_MATCHES = f"WITH {MATCH_FEED_TABLES} {_reload_sql('matches')}"

REPLACE_SEASON = f"WITH {MATCH_FEED_TABLES} {_reload_sql('matches', 'year = 2026')}"

BACKFILL_AWARDS = f"WITH {AWARD_FEED_TABLES} {_reload_sql('awards')}"

# The breakdowns match Spark's output as parsed JSON, but string escaping may differ.
BACKFILL_SCORE_BREAKDOWNS = f"""
    WITH {MATCH_FEED_TABLES}
    SELECT *, score_breakdown IS NOT NULL AS has_document,
           {number("red.totalPoints")} AS red_total, {number("blue.totalPoints")} AS blue_total
    FROM ({_reload_sql("breakdowns")})
"""

MERGE_AWARD_TYPES = f"""
    WITH {AWARD_FEED_TABLES}
    SELECT * FROM lake_award_types
    UNION ALL
    SELECT award_type, first(name ORDER BY year, name)
    FROM new_awards ANTI JOIN lake_award_types USING (award_type)
    GROUP BY award_type
"""

BACKFILL_TEAMS = f"""
    WITH {TEAM_FEED_TABLES}
    SELECT * FROM new_teams
    UNION ALL
    SELECT * FROM lake_teams WHERE NOT EXISTS (FROM new_teams)
"""

BACKFILL_SEASON_RANGE = f"""
    WITH {SEASON_FEED_TABLES}
    {_range_counts_sql("events", "events")}
    UNION ALL {_range_counts_sql("matches", "matches")}
    UNION ALL {_range_counts_sql("score_breakdowns", "breakdowns")}
    UNION ALL {_range_counts_sql("awards", "awards")}
"""

_INVENTORY_TEMPLATE = """
    SELECT year, event_key, listed IS NOT NULL AS listed, coalesce(match_rows, 0) AS match_rows,
           coalesce(played_rows, 0) AS played_rows, coalesce(documented_rows, 0) AS documented_rows,
           coalesce(award_rows, 0) AS award_rows
    FROM (SELECT DISTINCT year, key AS event_key, true AS listed FROM {0}_events)
    FULL JOIN (
        SELECT year, event_key, count(*) AS match_rows,
               count(*) FILTER (red_score >= 0 AND blue_score >= 0) AS played_rows,
               count(*) FILTER (
                   key IN (SELECT key FROM {0}_breakdowns WHERE score_breakdown IS NOT NULL)
               ) AS documented_rows
        FROM {0}_matches GROUP BY ALL
    ) USING (year, event_key)
    FULL JOIN (SELECT year, event_key, count(*) AS award_rows FROM {0}_awards GROUP BY ALL) USING (year, event_key)
"""

EVENT_INVENTORY = _INVENTORY_TEMPLATE.format("lake")

REFRESH_CURRENT_SEASON = f"""
    WITH {SEASON_FEED_TABLES},
    fresh_events AS ({_reload_sql("events", "year = 2026")}),
    fresh_matches AS ({_reload_sql("matches", "year = 2026")}),
    fresh_breakdowns AS ({_reload_sql("breakdowns", "year = 2026")}),
    fresh_awards AS ({_reload_sql("awards", "year = 2026")})
    {_INVENTORY_TEMPLATE.format("fresh")}
"""

BACKFILL_RESTART = f"""
    WITH {SEASON_FEED_TABLES}
    SELECT year, coalesce(event_rows, 0) AS event_rows, coalesce(match_rows, 0) AS match_rows,
           coalesce(match_rows, 0) AS breakdown_rows, coalesce(award_rows, 0) AS award_rows,
           (coalesce(red, 0) + coalesce(blue, 0))::BIGINT AS score_sum
    FROM (SELECT year, count(*) AS event_rows FROM new_events GROUP BY year)
    FULL JOIN (
        SELECT year, count(*) AS match_rows, sum(red_score) AS red, sum(blue_score) AS blue
        FROM new_matches GROUP BY year
    ) USING (year)
    FULL JOIN (SELECT year, count(*) AS award_rows FROM new_awards GROUP BY year) USING (year)
"""

MIGRATE_BREAKDOWNS = """
    SELECT 'matches' AS table_name, * EXCLUDE (score_breakdown) FROM legacy_matches
    UNION ALL BY NAME
    SELECT 'score_breakdowns' AS table_name, key, year, score_breakdown FROM legacy_matches
"""
