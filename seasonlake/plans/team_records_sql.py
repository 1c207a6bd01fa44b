"""DuckDB SQL equivalents of the ``team_records`` queries with their default arguments."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES

TEAM_SEASON_RECORDS = f"""
    WITH {APPEARANCE_CTES}
    SELECT year, team, count(*) FILTER (score > other_score) AS wins,
           count(*) FILTER (score < other_score) AS losses, count(*) FILTER (score = other_score) AS ties,
           count(DISTINCT event_key) AS events, avg(score) AS avg_score, max(score) AS best_score,
           avg(score - other_score) AS avg_margin
    FROM appearances GROUP BY ALL
"""

TEAM_CAREER_SUMMARY = f"""
    WITH {APPEARANCE_CTES}
    SELECT registered.key AS team, nickname, count(played.key) AS appearances,
           count(*) FILTER (score > other_score) AS wins, count(DISTINCT played.year) AS seasons,
           count(DISTINCT event_key) AS events, min(played.year) AS first_year, max(played.year) AS last_year,
           count(DISTINCT event_key) FILTER (event_type IN (3, 4)) AS championships,
           (SELECT count(DISTINCT (event_key, award_type)) FROM lake_awards WHERE team_key = registered.key) AS awards
    FROM lake_teams AS registered
    LEFT JOIN appearances AS played ON played.team = registered.key
    LEFT JOIN lake_events ON lake_events.key = event_key
    GROUP BY registered.key, nickname
"""

EVENT_QUALIFICATION_STANDINGS = f"""
    WITH {APPEARANCE_CTES}
    SELECT *, rank() OVER (PARTITION BY event_key ORDER BY wins DESC, "ties" DESC, points DESC) AS standing
    FROM (
        SELECT event_key, team, count(*) AS played, count(*) FILTER (score > other_score) AS wins,
               count(*) FILTER (score = other_score) AS ties, sum(score)::BIGINT AS points
        FROM appearances WHERE comp_level = 'qm' GROUP BY ALL
    )
"""

HEAD_TO_HEAD_RECORDS = f"""
    WITH {APPEARANCE_CTES}
    SELECT a.team AS team_a, b.team AS team_b, count(*) AS meetings, count(*) FILTER (a.score > b.score) AS a_wins,
           count(*) FILTER (a.score < b.score) AS b_wins, count(*) FILTER (a.score = b.score) AS ties,
           max(a.year) AS last_year
    FROM appearances AS a JOIN appearances AS b USING (key)
    WHERE a.alliance <> b.alliance AND a.team < b.team
    GROUP BY ALL
"""

TOP_ALLIANCE_PARTNERS = f"""
    WITH {APPEARANCE_CTES}
    SELECT team,
           row_number() OVER (PARTITION BY team ORDER BY wins DESC, together DESC, partner)::INTEGER AS position,
           partner, together, wins
    FROM (
        SELECT a.team, b.team AS partner, count(*) AS together, count(*) FILTER (a.score > a.other_score) AS wins
        FROM appearances AS a JOIN appearances AS b USING (key, alliance)
        WHERE a.team <> b.team GROUP BY ALL
    )
    QUALIFY position <= 3
"""
