"""DuckDB SQL for the final results of ``match_jobs`` with its default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES
from seasonlake.operators.documents_sql import number
from seasonlake.plans.winning_scores_sql import RESULT_TABLES

STREAM_WINNING_SCORE_COUNTS = f"""
    WITH {RESULT_TABLES}
    SELECT year, comp_level, event_type, score // 20 * 20 AS bin_lo, count(*) AS n FROM results GROUP BY ALL
"""

STREAM_TEAM_PROGRESS = f"""
    WITH {APPEARANCE_CTES}
    SELECT event_key, team, count(*) AS played,
           first(score ORDER BY time NULLS LAST, match_number, key, alliance DESC) AS first_score,
           last(score ORDER BY time NULLS LAST, match_number, key, alliance DESC) AS last_score,
           last_score - first_score AS change
    FROM appearances WHERE comp_level = 'qm' GROUP BY event_key, team
"""

STREAM_PLAY_SESSIONS = """
    WITH paced AS (
        SELECT *, coalesce(time - lag(time) OVER (PARTITION BY event_key ORDER BY time) > 1800, true) AS opens
        FROM (SELECT DISTINCT key, event_key, time FROM lake_matches WHERE time > 0)
    )
    SELECT event_key, min(time) AS first_time, max(time) AS last_time, count(*) AS match_count,
           (last_time - first_time) / nullif(match_count - 1, 0) AS avg_cycle_seconds
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY event_key ORDER BY time) AS block FROM paced)
    GROUP BY event_key, block
"""

STREAM_MATCH_BREAKDOWN_JOIN = f"""
    SELECT DISTINCT key, event_key, lake_matches.year, red_score, blue_score,
           {number("red.totalPoints")} AS red_total, {number("blue.totalPoints")} AS blue_total
    FROM lake_matches JOIN lake_breakdowns USING (key)
"""
