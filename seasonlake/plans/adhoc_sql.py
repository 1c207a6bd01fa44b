"""DuckDB reference queries for the examples in ``adhoc``."""

from seasonlake.plans.winning_scores_sql import EVENT_TYPE_TABLE, NICE_BIN_WIDTHS

AWARD_BY_COUNTRY = """
    SELECT year, country, count(*) AS award_rows, count(DISTINCT team_key) AS teams
    FROM lake_awards JOIN lake_teams ON team_key = key
    WHERE year >= 2015 AND name = 'Jury''s Pick'
    GROUP BY ALL
"""

SCORES_BY_LABEL = """
    SELECT game.year, label, count(*) AS match_rows, avg(greatest(red_score, blue_score)) AS avg_score
    FROM lake_matches AS game JOIN lake_events ON event_key = lake_events.key
    JOIN (
        VALUES (0, 'Regional'), (1, 'District'), (2, 'District CMP'), (3, 'CMP Division'), (4, 'CMP Finals'),
               (5, 'District Championship Division')
    ) AS labels (event_type, label) USING (event_type)
    WHERE red_score >= 0 AND blue_score >= 0
    GROUP BY ALL
"""

MATCH_MARGINS_DASHBOARD = f"""
    WITH {EVENT_TYPE_TABLE},
    charted AS (
        SELECT game.year, comp_level, label, greatest(red_score, blue_score) AS score,
               abs(red_score - blue_score) AS margin
        FROM lake_matches AS game JOIN lake_events ON event_key = lake_events.key JOIN labels USING (event_type)
        WHERE red_score >= 0 AND blue_score >= 0
    ),
    chosen AS (
        SELECT *, (
            SELECT min(width) FROM {NICE_BIN_WIDTHS} WHERE width * 25 >= (SELECT max(score) - min(score) FROM charted)
        ) AS width
        FROM charted WHERE year = 2026
    )
    SELECT chart, NULL::VARCHAR AS name, field, value, bin_width, NULL::VARCHAR AS stack, count(*) AS n,
           n::DOUBLE AS measure, measure AS height, NULL::BIGINT AS position
    FROM (
        SELECT 1 AS chart, 'year' AS field, year::VARCHAR AS value, NULL::DOUBLE AS bin_width FROM charted
        UNION ALL SELECT 2, 'score', (score // width * width)::VARCHAR, width FROM chosen
        UNION ALL SELECT 3, 'margin', (margin // 25 * 25)::VARCHAR, 25 FROM chosen
        UNION ALL SELECT 4, 'comp_level', comp_level, NULL FROM chosen
        UNION ALL SELECT 5, 'event_type', label, NULL FROM chosen
    )
    GROUP BY chart, field, value, bin_width
"""
