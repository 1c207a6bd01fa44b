"""DuckDB SQL equivalents of the ``winning_scores`` queries with their default arguments."""

from seasonlake.league import EVENT_TYPE_LABELS

EVENT_TYPE_TABLE = f"labels (event_type, label) AS (VALUES {', '.join(map(str, EVENT_TYPE_LABELS.items()))})"

NICE_BIN_WIDTHS = (
    "(SELECT unnest([1, 2, 5]) * pow(10, range)::BIGINT AS width FROM range(10))"
)

RESULT_TABLES = f"""
    {EVENT_TYPE_TABLE},
    results AS (
        SELECT game.*, greatest(red_score, blue_score) AS score, name AS event_name, event_type, start_date,
               label AS event_type_enum
        FROM lake_matches AS game JOIN lake_events ON event_key = lake_events.key JOIN labels USING (event_type)
        WHERE red_score >= 0 AND blue_score >= 0 AND event_type BETWEEN 0 AND 5
    )
"""

WINNING_SCORES = f"""
    WITH {RESULT_TABLES} SELECT score, comp_level, event_name, event_type_enum FROM results WHERE year = 2026
"""

WINNING_SCORES_ALL_YEARS = f"""
    WITH {RESULT_TABLES} SELECT score, comp_level, year, event_name, event_type_enum FROM results
"""

WINNING_SCORE_FACETS = f"""
    WITH {RESULT_TABLES},
    judged AS (
        SELECT *, score BETWEEN 100 AND 200 AS by_score, comp_level IN ('qm', 'f') AS by_level,
               event_type_enum IN ('Regional', 'District') AS by_type
        FROM results WHERE year = 2026
    )
    SELECT *, count(*) AS n FROM (
        SELECT 'score' AS facet, (score // 20 * 20)::VARCHAR AS value FROM judged WHERE by_level AND by_type
        UNION ALL SELECT 'comp_level', comp_level FROM judged WHERE by_score AND by_type
        UNION ALL SELECT 'event_type', event_type_enum FROM judged WHERE by_score AND by_level
    )
    GROUP BY ALL
"""

WINNING_SCORE_EXPLORER = f"""
    WITH {RESULT_TABLES},
    judged AS (
        SELECT *, score BETWEEN 100 AND 200 AS by_score, year = 2026 AS by_year, (
            SELECT min(width) FROM {NICE_BIN_WIDTHS} WHERE width * 25 >= (SELECT max(score) - min(score) FROM results)
        )::INTEGER AS width
        FROM results
    )
    SELECT facet, value, count(*) AS n, bin_width FROM (
        SELECT 'score' AS facet, (score // width * width)::VARCHAR AS value, width AS bin_width
        FROM judged WHERE by_year
        UNION ALL SELECT 'year', year::VARCHAR, NULL FROM judged WHERE by_score
        UNION ALL SELECT 'comp_level', comp_level, NULL FROM judged WHERE by_score AND by_year
        UNION ALL SELECT 'event_type', event_type::VARCHAR, NULL FROM judged WHERE by_score AND by_year
    )
    GROUP BY ALL
"""

CACHED_SEASON_RESULTS = """
    SELECT step, year, comp_level, count(*) AS match_rows, max(greatest(red_score, blue_score)) AS top_score
    FROM lake_matches JOIN (VALUES (1, 2024), (2, 2024), (3, 2026)) AS shown (step, year) USING (year)
    WHERE red_score >= 0 AND blue_score >= 0
    GROUP BY ALL
"""
