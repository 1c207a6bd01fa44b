"""DuckDB SQL equivalents of the ``seasons`` queries."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES
from seasonlake.plans.momentum_sql import START_DATE
from seasonlake.plans.winning_scores_sql import RESULT_TABLES

SEASON_RECORD_PROGRESSION = f"""
    WITH {RESULT_TABLES}
    SELECT year, key, event_key, time, score, max(score) OVER (
        PARTITION BY year ORDER BY time, key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_record
    FROM (SELECT DISTINCT * FROM results WHERE time > 0)
    QUALIFY score > coalesce(previous_record, -1)
"""

WEEKLY_SCORE_TREND = f"""
    WITH {RESULT_TABLES}
    SELECT *, median_score - lag(median_score) OVER (PARTITION BY year ORDER BY week_start) AS median_change
    FROM (
        SELECT year, date_trunc('week', {START_DATE})::DATE AS week_start, count(*) AS match_count,
               count(DISTINCT event_key) AS event_count, avg(score) AS avg_score,
               median(score::DOUBLE) AS median_score
        FROM (SELECT DISTINCT * FROM results) WHERE week_start IS NOT NULL GROUP BY ALL
    )
"""

DISTRICT_SEASON_SUMMARY = f"""
    WITH {APPEARANCE_CTES},
    venues AS (SELECT key AS event_key, year, district, state_prov FROM lake_events WHERE district IS NOT NULL)
    SELECT year, district, event_count, coalesce(COLUMNS('^(match|team|rookie|visitor|award)_count$'), 0)
    FROM (SELECT year, district, count(*) AS event_count FROM venues GROUP BY ALL)
    LEFT JOIN (
        SELECT venues.year, district, count(DISTINCT key) AS match_count
        FROM venues JOIN lake_matches USING (event_key) GROUP BY ALL
    ) USING (year, district)
    LEFT JOIN (
        SELECT venues.year, district, count(DISTINCT team) AS team_count,
               count(DISTINCT team) FILTER (rookie_year = venues.year) AS rookie_count,
               count(DISTINCT team) FILTER (lake_teams.state_prov <> venues.state_prov) AS visitor_count
        FROM venues JOIN scheduled USING (event_key) LEFT JOIN lake_teams ON lake_teams.key = team GROUP BY ALL
    ) USING (year, district)
    LEFT JOIN (
        SELECT venues.year, district, count(DISTINCT (event_key, award_type)) AS award_count
        FROM venues JOIN lake_awards USING (event_key) GROUP BY ALL
    ) USING (year, district)
"""

ROOKIE_COHORT_RETENTION = f"""
    WITH {APPEARANCE_CTES}
    SELECT rookie_year, year, count(*) AS cohort_size, count(active) AS active_teams,
           active_teams / cohort_size AS retention
    FROM (
        SELECT key AS team, rookie_year, unnest((SELECT list(DISTINCT year) FROM lake_matches)) AS year
        FROM lake_teams
    )
    LEFT JOIN (SELECT DISTINCT team, year, true AS active FROM scheduled) USING (team, year)
    WHERE year >= rookie_year
    GROUP BY rookie_year, year
"""
