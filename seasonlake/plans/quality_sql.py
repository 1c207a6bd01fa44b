"""DuckDB SQL equivalents of the ``quality`` queries."""

from seasonlake.operators.alliances_sql import APPEARANCE_CTES
from seasonlake.operators.documents_sql import PARSED_DOCUMENT_SQL, number
from seasonlake.sources.feeds_sql import (
    MATCH_FEED_TABLES,
    SEASON_FEED_TABLES,
    TEAM_FEED_TABLES,
)


def _validation_sql(
    feed: str, request_cols: str, accepted_table: str, year: str = "year"
) -> str:
    return f"""
        SELECT landed.*, records - coalesce(accepted.n, 0) AS rejected
        FROM (
            SELECT '{feed}' AS feed, {year} AS year, count(*) AS responses,
                   responses - count(elements) AS unusable, count(DISTINCT ({request_cols})) AS requests,
                   requests - count(*) FILTER (is_answer) AS unanswered,
                   coalesce(sum(len(elements)) FILTER (is_answer), 0)::BIGINT AS records
            FROM {feed}_responses GROUP BY 1, 2
        ) AS landed
        LEFT JOIN (SELECT {year} AS year, count(*) AS n FROM {accepted_table} GROUP BY 1) AS accepted
            ON accepted.year IS NOT DISTINCT FROM landed.year
    """


FEED_VALIDATION_REPORT = f"""
    WITH {SEASON_FEED_TABLES}, {TEAM_FEED_TABLES}
    {_validation_sql("events", "page", "new_events")}
    UNION ALL {_validation_sql("matches", "event_key, page", "new_matches")}
    UNION ALL {_validation_sql("awards", "event_key, page", "award_records")}
    UNION ALL {_validation_sql("teams", "page", "team_records", year="NULL::INTEGER")}
"""

SEASON_RELOAD_DIFF = f"""
    WITH {MATCH_FEED_TABLES},
    landed AS (
        FROM match_records WHERE is_answer
        QUALIFY row_number() OVER (PARTITION BY year, key ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
    ),
    stored AS (SELECT DISTINCT * FROM lake_matches WHERE year IN (SELECT year FROM landed))
    SELECT year, key,
           CASE WHEN stored.key IS NULL THEN 'added'
                WHEN landed.key IS NULL THEN 'removed'
                WHEN stored.red_score IS DISTINCT FROM landed.red_score
                  OR stored.blue_score IS DISTINCT FROM landed.blue_score THEN 'rescored' END AS change,
           stored.red_score AS old_red, stored.blue_score AS old_blue,
           landed.red_score AS new_red, landed.blue_score AS new_blue
    FROM stored FULL JOIN landed USING (year, key)
    WHERE change IS NOT NULL
"""

LAKE_INTEGRITY_AUDIT = """
    SELECT problem, value, count(*) AS row_count FROM (
        SELECT 'repeated_match' AS problem, key AS value FROM lake_matches
        QUALIFY count(*) OVER (PARTITION BY key) > 1
        UNION ALL
        SELECT 'match_without_breakdown', key FROM lake_matches ANTI JOIN lake_breakdowns USING (key)
        UNION ALL
        SELECT 'breakdown_without_match', key FROM lake_breakdowns ANTI JOIN lake_matches USING (key)
        UNION ALL
        SELECT 'match_without_event', event_key FROM lake_matches ANTI JOIN lake_events e ON e.key = event_key
        UNION ALL
        SELECT 'unknown_roster_team', team
        FROM (SELECT unnest(list_distinct(list_concat(red_teams, blue_teams))) AS team FROM lake_matches)
        ANTI JOIN lake_teams ON key = team
        UNION ALL
        SELECT 'award_without_event', event_key FROM lake_awards ANTI JOIN lake_events ON key = event_key
        UNION ALL
        SELECT 'unknown_award_team', team_key FROM lake_awards ANTI JOIN lake_teams ON key = team_key
        UNION ALL
        SELECT 'unknown_award_type', award_type::VARCHAR
        FROM lake_awards ANTI JOIN lake_award_types USING (award_type)
        UNION ALL
        SELECT 'unknown_event_type', event_type::VARCHAR FROM lake_events WHERE event_type NOT BETWEEN 0 AND 7
    )
    WHERE value IS NOT NULL GROUP BY ALL
"""

BREAKDOWN_FIELD_PROFILE = f"""
    WITH RECURSIVE nodes (match, year, path, node) AS (
        SELECT DISTINCT key, year, NULL::VARCHAR, {PARSED_DOCUMENT_SQL} AS node FROM lake_breakdowns
        WHERE json_type(node) = 'OBJECT'
        UNION ALL
        SELECT match, year,
               IF(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)), child.value
        FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
    SELECT year, path, kind AS json_type, count(*) AS leaves, count(DISTINCT match) AS documents,
           min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS avg_value
    FROM (
        SELECT *, CASE coalesce(json_type(node), 'NULL')
                      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                      WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL ELSE 'number' END AS kind,
               IF(kind = 'number', TRY_CAST(node AS DOUBLE), NULL) AS amount
        FROM nodes
    )
    WHERE kind IS NOT NULL GROUP BY ALL
"""

BREAKDOWN_SCORE_MISMATCHES = f"""
    WITH {APPEARANCE_CTES}
    SELECT DISTINCT key, alliance, year, event_key, score,
           coalesce({number("totalPoints", "side")}, {number("total_points", "side")}) AS document_total,
           document_total::BIGINT - score AS difference
    FROM (
        SELECT all_sides.*, json_extract({PARSED_DOCUMENT_SQL}, '$.' || lower(alliance)) AS side
        FROM all_sides JOIN lake_breakdowns USING (key)
        WHERE score >= 0 AND other_score >= 0 AND score_breakdown IS NOT NULL
    )
    WHERE document_total IS DISTINCT FROM score
"""

NORMALIZE_TEAM_KEYS = r"""
    SELECT raw_key, team_key, EXISTS (FROM lake_teams WHERE key = team_key) AS known, award_rows
    FROM (
        SELECT *, CASE WHEN bare LIKE 'team%' THEN bare WHEN bare <> '' THEN 'team' || bare END AS team_key
        FROM (
            SELECT team_key AS raw_key, count(*) AS award_rows,
                   regexp_replace(team_key, '^[\s\v\pZ\x85\x{FEFF}]+|[\s\v\pZ\x85\x{FEFF}]+$', '', 'g') AS bare
            FROM lake_awards WHERE team_key IS NOT NULL GROUP BY team_key
        )
    )
"""
