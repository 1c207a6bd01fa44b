"""DuckDB SQL equivalents of the ``schedules`` queries."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES

_RATED_TABLES = f"""
    {APPEARANCE_CTES},
    rated AS (
        FROM appearances JOIN (
            SELECT event_key, team, avg(score - other_score) AS strength
            FROM appearances WHERE comp_level = 'qm' GROUP BY ALL
        ) USING (event_key, team)
    )
"""

SCHEDULE_STRENGTH = f"""
    WITH {_RATED_TABLES}
    SELECT own.event_key, own.team, count(DISTINCT (key, own.alliance)) AS played, own.strength,
           avg(met.strength) FILTER (met.alliance = own.alliance AND met.team <> own.team) AS partner_strength,
           avg(met.strength) FILTER (met.alliance <> own.alliance) AS opponent_strength,
           partner_strength - opponent_strength AS draw_luck
    FROM rated AS own JOIN rated AS met USING (key)
    WHERE own.comp_level = 'qm'
    GROUP BY own.event_key, own.team, own.strength
"""

PLAYOFF_UPSET_RATES = f"""
    WITH {_RATED_TABLES}
    SELECT year, comp_level, count(*) AS match_count, count(*) FILTER (winner < loser) AS upsets,
           upsets / match_count AS upset_rate
    FROM (
        SELECT key, year, comp_level, avg(strength) FILTER (score > other_score) AS winner,
               avg(strength) FILTER (score < other_score) AS loser
        FROM rated WHERE comp_level <> 'qm' GROUP BY ALL
    )
    WHERE abs(winner - loser) > 1e-6
    GROUP BY year, comp_level
"""
