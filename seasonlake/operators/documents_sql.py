"""DuckDB SQL fragments that parse score breakdown JSON, shared by the cross-check queries."""

from seasonlake.sources.feeds_sql import parse_json_sql

PARSED_DOCUMENT_SQL = parse_json_sql("score_breakdown")


def number(path: str, json_expr: str = PARSED_DOCUMENT_SQL) -> str:
    """Build SQL that extracts the field at ``path`` if it is a quoted or unquoted 32-bit integer, else null."""
    return f"TRY_CAST(regexp_extract(json_extract_string({json_expr}, '$.{path}'), '^-?[0-9]+$') AS INTEGER)"


# One row per side of each match with a 2026 breakdown row. Must come after the appearance CTEs.
SIDE_POINTS_CTE = f"""
    side_points AS (
        SELECT DISTINCT key, event_key, comp_level, alliance, teams, score, other_score,
               {number("hubScore.autoPoints", "side")}::BIGINT AS auto,
               {number("hubScore.transitionPoints", "side")}::BIGINT AS transition,
               {number("hubScore.shift1Points", "side")}::BIGINT + {number("hubScore.shift2Points", "side")} AS early,
               {number("hubScore.shift3Points", "side")}::BIGINT + {number("hubScore.shift4Points", "side")} AS late,
               {number("totalPoints", "side")} AS total
        FROM (
            SELECT all_sides.*, json_extract({PARSED_DOCUMENT_SQL}, '$.' || lower(alliance)) AS side
            FROM all_sides JOIN lake_breakdowns AS breakdown USING (key)
            WHERE breakdown.year = 2026
        )
    )
"""
