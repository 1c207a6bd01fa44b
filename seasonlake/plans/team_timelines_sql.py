"""DuckDB SQL equivalents of the ``team_timelines`` queries with their default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES

TEAM_MATCH_LOG = f"""
    WITH {APPEARANCE_CTES}
    SELECT key, alliance, team, year, event_key, time, score, other_score,
           row_number() OVER (schedule ORDER BY time NULLS LAST, match_number, key, alliance DESC) AS seq,
           count(*) OVER schedule AS appearances
    FROM scheduled WINDOW schedule AS (PARTITION BY event_key, team)
"""

TEAM_WIN_STREAKS = f"""
    WITH {APPEARANCE_CTES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY team ORDER BY time, key, alliance DESC) AS seq
        FROM appearances WHERE time > 0
    ),
    won AS (
        SELECT *, seq - row_number() OVER (PARTITION BY team ORDER BY seq) AS streak
        FROM numbered WHERE score > other_score
    )
    SELECT team, count(*) AS wins, arg_min(key, seq) AS first_match, arg_max(key, seq) AS last_match
    FROM won GROUP BY team, streak
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, min(seq)) = 1
"""

TEAM_FORM_BEFORE_MATCH = f"""
    WITH {APPEARANCE_CTES},
    numbered AS (
        SELECT *, row_number() OVER (season ORDER BY time, key, alliance DESC) AS seq,
               rank() OVER (season ORDER BY time) AS first_of_moment
        FROM appearances WHERE time > 0 WINDOW season AS (PARTITION BY team, year)
    )
    SELECT now.key, now.alliance, now.team, count(past.key)::INTEGER AS recent_matches,
           avg(past.score) AS recent_score, min(now.time - past.time) AS rest_seconds
    FROM (SELECT *, first_of_moment - unnest([1, 2, 3, 4, 5]) AS wanted FROM numbered) AS now
    LEFT JOIN numbered AS past ON past.team = now.team AND past.year = now.year AND past.seq = wanted
    GROUP BY ALL
"""
