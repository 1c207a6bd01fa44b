"""DuckDB SQL equivalents of the ``exports`` plans."""

from seasonlake.operators.documents_sql import PARSED_DOCUMENT_SQL

EXPORT_SORTED_LAKE = """
    SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY year, key, award_type) AS position,
           year, key, award_type
    FROM (
        SELECT 'awards' AS table_name, year, event_key AS key, award_type FROM lake_awards
        UNION ALL SELECT 'matches', year, key, NULL FROM lake_matches
        UNION ALL SELECT 'score_breakdowns', year, key, NULL FROM lake_breakdowns
        UNION ALL SELECT 'events', year, key, NULL FROM lake_events
        UNION ALL SELECT 'award_types', NULL, NULL, award_type FROM lake_award_types
    )
"""

# This query does not handle duplicate JSON keys or distinct paths that flatten to the same field name.
FLATTEN_BREAKDOWNS = f"""
    WITH RECURSIVE nodes (match, year, alliance, field, node) AS (
        SELECT DISTINCT key, year, alliance, NULL::VARCHAR, json_extract({PARSED_DOCUMENT_SQL}, '$.' || lower(alliance)) AS node
        FROM lake_breakdowns, unnest(['Red', 'Blue']) AS colours (alliance) WHERE json_type(node) = 'OBJECT'
        UNION ALL
        SELECT match, year, alliance,
               IF(json_type(node) = 'ARRAY', field || '[' || child.key || ']', concat_ws('.', field, child.key)),
               child.value
        FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    ),
    cells AS (
        SELECT *, node ->> '$' AS text,
               CASE WHEN json_type(node) = 'BOOLEAN' THEN 2
                    WHEN json_type(node) = 'VARCHAR' AND NOT regexp_full_match(text, '-?[0-9]+') THEN 3
                    ELSE 1 END AS kind
        FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
    ),
    kinds AS (
        SELECT year, field, first(kind ORDER BY n DESC, kind) AS kind
        FROM (SELECT year, field, kind, count(*) AS n FROM cells GROUP BY ALL) GROUP BY ALL
    )
    SELECT year, match AS key, alliance, field, IF(kind = 1, TRY_CAST(text AS DOUBLE), NULL) AS number_value,
           IF(kind = 2, text = 'true', NULL) AS boolean_value, IF(kind = 3, text, NULL) AS string_value
    FROM cells JOIN kinds USING (year, field, kind)
"""
