"""DuckDB SQL equivalents of the ``lookups`` plans with their default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES
from seasonlake.operators.documents_sql import number

AVAILABLE_SEASONS = (
    "SELECT DISTINCT year FROM lake_events WHERE year IS NOT NULL ORDER BY year DESC"
)

AVG_RED_SCORE_BY_YEAR = """
    SELECT year, avg(red_score) AS avg_score FROM lake_matches GROUP BY ALL ORDER BY 1 DESC
"""

AVG_ALLIANCE_SCORE_BY_YEAR = """
    SELECT year, avg(red_score::BIGINT + blue_score) / 2 AS avg_total_score
    FROM lake_matches GROUP BY ALL ORDER BY 1 DESC
"""

AVG_AUTO_POINTS = f"""
    SELECT avg({number("red.autoPoints")}) AS avg_auto_points FROM lake_breakdowns WHERE year = 2024
"""

MATCH_AUTO_POINTS = f"""
    SELECT key, {number("red.autoPoints")} AS red_auto
    FROM (FROM lake_matches WHERE year = 2024 AND comp_level = 'qm') JOIN lake_breakdowns USING (key)
    ORDER BY key LIMIT 10
"""

TEAM_EVENT_HISTORY = f"""
    WITH {APPEARANCE_CTES}
    SELECT DISTINCT name, year, city FROM lake_events
    WHERE key IN (SELECT event_key FROM scheduled WHERE team = 'team7')
"""

TEAM_EVENTS_IN_YEAR = f"""
    WITH {APPEARANCE_CTES}
    SELECT DISTINCT name, city, state_prov FROM lake_events
    WHERE key IN (SELECT event_key FROM scheduled WHERE team = 'team7' AND year = 2024)
"""

TEAMS_IN_CITY = """
    SELECT team_number, nickname, rookie_year FROM lake_teams WHERE city = 'Brindlemoor' AND state_prov = 'Orrow'
"""

SAMPLE_WHOLE_MATCHES = f"""
    WITH {APPEARANCE_CTES}
    SELECT DISTINCT key, alliance, event_key, score, other_score FROM all_sides
    WHERE ('0x' || left(md5('42:' || key), 8))::BIGINT < 0.1 * pow(2, 32)
"""
