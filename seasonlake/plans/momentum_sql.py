"""DuckDB SQL equivalents of the ``momentum`` plans with their default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES

START_DATE = r"TRY_CAST(regexp_extract(start_date, '^\d{4}-\d{2}-\d{2}$') AS DATE)"

_MOMENTUM_TABLES = f"""
    {APPEARANCE_CTES},
    ranked AS (
        SELECT *, 100 * percent_rank() OVER (PARTITION BY year, alliance ORDER BY score) AS percentile
        FROM all_sides WHERE comp_level = 'qm' AND score >= 0 AND other_score >= 0
    ),
    momentum AS (
        SELECT year, event_key, team,
               first(percentile ORDER BY time NULLS LAST, match_number, key, alliance DESC) AS first_p,
               last(percentile ORDER BY time NULLS LAST, match_number, key, alliance DESC) AS last_p,
               last_p - first_p AS delta
        FROM (SELECT *, unnest(teams) AS team FROM ranked)
        GROUP BY year, event_key, team
    ),
    at_events AS (
        SELECT momentum.*, name AS event_name, {START_DATE} AS starts
        FROM momentum JOIN lake_events ON event_key = key WHERE event_type <= 5
    )
"""

MATCH_PERCENTILES = """
    SELECT key, time, event_key, year, comp_level, red_teams, blue_teams,
           100 * (rank() OVER (ORDER BY red_score) - 1) / greatest(count(*) OVER () - 1, 1) AS red_percentile,
           100 * (rank() OVER (ORDER BY blue_score) - 1) / greatest(count(*) OVER () - 1, 1) AS blue_percentile
    FROM lake_matches WHERE year = 2026 AND comp_level = 'qm' AND red_score >= 0 AND blue_score >= 0
"""

TEAM_MOMENTUM = f"WITH {_MOMENTUM_TABLES} FROM momentum WHERE year = 2026"

EVENT_MOMENTUM = f"""
    WITH {_MOMENTUM_TABLES}
    SELECT year, weekofyear(min(starts))::INTEGER AS week, event_name, avg(first_p) AS avg_start_percentile,
           avg(last_p) AS avg_end_percentile, avg(delta)::REAL AS avg_momentum, stddev_samp(delta) AS volatility,
           count(DISTINCT team)::INTEGER AS team_count
    FROM at_events WHERE year = 2026 AND event_name <> '_'
    GROUP BY ALL ORDER BY event_name
"""

MOMENTUM_ROLLUP = f"""
    WITH {_MOMENTUM_TABLES}
    SELECT level, year, event_name, count(*) AS pairs, avg(delta) AS avg_momentum,
           stddev_samp(delta) AS volatility, count(DISTINCT team) AS team_count
    FROM (
        SELECT 'event' AS level, year, event_name, team, delta FROM at_events
        UNION ALL SELECT 'season', year, NULL, team, delta FROM at_events
        UNION ALL SELECT 'all', NULL, NULL, team, delta FROM at_events
    )
    GROUP BY ALL
"""
