"""DuckDB CTEs that parse the landed feeds, shared by the cross-check queries."""

_PROTECTED_ESCAPE = r"(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})"
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
_JSON_STRING_PATTERN = r'"(\\.|[^"\\])*"'
_INVALID_JSON_PATTERN = r"(?i)nan|inf|,\s*[\]}]"


def parse_json_sql(text_expr: str) -> str:
    """Build a SQL expression that parses ``text_expr`` as JSON, returning null if it is invalid.

    DuckDB rejects unpaired surrogates, so they are replaced with ``?`` before parsing. It also accepts NaN and
    trailing commas, which this expression treats as invalid.
    """
    marked = rf"regexp_replace({text_expr}, '{_PROTECTED_ESCAPE}|{_SURROGATE_ESCAPE}', '\1' || chr(1), 'g')"
    sanitized = rf"replace(regexp_replace({marked}, '{_PROTECTED_ESCAPE}\x01', '\1', 'g'), chr(1), '?')"
    is_invalid = f"regexp_matches(regexp_replace({text_expr}, '{_JSON_STRING_PATTERN}', '0', 'g'), '{_INVALID_JSON_PATTERN}')"
    return f"CASE WHEN NOT {is_invalid} THEN TRY_CAST({sanitized} AS JSON) END"


def _text_sql(path: str, column: str = "record") -> str:
    return f"CASE WHEN json_type({column}, '${path}') = 'VARCHAR' THEN json_extract_string({column}, '${path}') END"


def _integer_sql(path: str, sql_type: str = "INTEGER") -> str:
    cast_expr = f"TRY_CAST(json_extract_string(record, '${path}') AS {sql_type})"
    return f"CASE WHEN json_type(record, '${path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def _elements(path: str) -> str:
    return f"CASE WHEN json_type(record, '${path}') = 'ARRAY' THEN json_extract(record, '${path}[*]') END"


def _roster_sql(alliance: str) -> str:
    return f"list_transform({_elements(f'.alliances.{alliance}.team_keys')}, lambda entry: {_text_sql('', 'entry')})"


def _responses(feed: str, request_columns: str) -> str:
    """Build the deduplicated ``<feed>_responses`` CTE and the unnested ``<feed>_elements`` CTE.

    ``is_answer`` flags the latest usable response for each request.
    """
    return f"""
    {feed}_responses AS (
        SELECT *, elements IS NOT NULL AND row_number() OVER (
            PARTITION BY {request_columns} ORDER BY elements IS NULL, fetched_at DESC, fetch_id DESC
        ) = 1 AS is_answer
        FROM (
            SELECT * EXCLUDE (body), CASE WHEN json_type(body) = 'ARRAY' THEN body->'$[*]' END AS elements
            FROM (SELECT DISTINCT * REPLACE ({parse_json_sql("body")} AS body) FROM feed_{feed})
        )
    ),
    {feed}_elements AS (
        SELECT * EXCLUDE (elements), unnest(elements) AS record, generate_subscripts(elements, 1) AS place
        FROM {feed}_responses
    )"""


EVENT_FEED_TABLES = f"""{_responses("events", "year, page")},
    event_records AS (
        SELECT {_text_sql(".key")} AS key, {_text_sql(".name")} AS name, {_text_sql(".event_code")} AS event_code,
               {_integer_sql(".event_type")} AS event_type, {_text_sql(".city")} AS city,
               {_text_sql(".state_prov")} AS state_prov, {_text_sql(".country")} AS country,
               {_text_sql(".start_date")} AS start_date, {_text_sql(".end_date")} AS end_date, year,
               {_text_sql(".district.display_name")} AS district
        FROM events_elements WHERE is_answer
    ),
    new_events AS (FROM event_records WHERE COLUMNS(['key', 'name', 'event_code', 'event_type']) IS NOT NULL)
"""

MATCH_FEED_TABLES = f"""{_responses("matches", "year, event_key, page")},
    match_records AS (
        FROM (
            SELECT {_text_sql(".key")} AS key, {_text_sql(".event_key")} AS event_key, year,
                   {_text_sql(".comp_level")} AS comp_level, {_integer_sql(".match_number")} AS match_number,
                   {_roster_sql("red")} AS red_teams, {_roster_sql("blue")} AS blue_teams,
                   {_integer_sql(".alliances.red.score")} AS red_score,
                   {_integer_sql(".alliances.blue.score")} AS blue_score,
                   CASE WHEN {_integer_sql(".time", "BIGINT")} >= 0 THEN {_integer_sql(".time", "BIGINT")} END AS time,
                   (record->'$.score_breakdown')::VARCHAR AS document, is_answer, fetched_at, fetch_id, place
            FROM matches_elements WHERE json_type(record, '$.alliances') = 'OBJECT'
        )
        WHERE COLUMNS(['key', 'event_key', 'comp_level', 'match_number']) IS NOT NULL
    ),
    new_matches AS (
        SELECT * EXCLUDE (document, is_answer, fetched_at, fetch_id, place) FROM match_records WHERE is_answer
    ),
    new_breakdowns AS (
        SELECT key, year,
               IF(document IN ('null', '{{}}', '[]', '""', '0', 'false'), NULL, document) AS score_breakdown
        FROM match_records WHERE is_answer
    )
"""

AWARD_FEED_TABLES = f"""{_responses("awards", "year, event_key, page")},
    award_records AS (
        SELECT year, event_key, page, {_integer_sql(".award_type", "BIGINT")} AS award_type,
               {_text_sql(".name")} AS name, {_elements(".recipient_list")} AS recipients
        FROM awards_elements WHERE is_answer AND award_type IS NOT NULL AND name IS NOT NULL
    ),
    award_recipients AS (
        SELECT year, event_key, page, award_type, name,
               {_text_sql(".team_key", "recipient")} AS team_key, {_text_sql(".awardee", "recipient")} AS awardee
        FROM (SELECT *, unnest(recipients) AS recipient FROM award_records)
    ),
    new_awards AS (SELECT event_key, year, award_type, name, team_key, awardee FROM award_recipients)
"""

TEAM_FEED_TABLES = f"""{_responses("teams", "page")},
    team_records AS (
        SELECT page, {_text_sql(".key")} AS key, {_integer_sql(".team_number", "BIGINT")} AS team_number,
               {_text_sql(".nickname")} AS nickname, {_text_sql(".city")} AS city, {_text_sql(".state_prov")} AS state_prov,
               {_text_sql(".country")} AS country, {_integer_sql(".rookie_year", "BIGINT")} AS rookie_year
        FROM teams_elements WHERE is_answer AND key IS NOT NULL AND team_number IS NOT NULL
    ),
    new_teams AS (
        SELECT * EXCLUDE (page) FROM team_records AS team
        WHERE page >= 0 AND NOT EXISTS (
            FROM teams_responses WHERE is_answer AND len(elements) = 0 AND page BETWEEN 0 AND team.page
        )
    )
"""

SEASON_FEED_TABLES = f"{EVENT_FEED_TABLES}, {MATCH_FEED_TABLES}, {AWARD_FEED_TABLES}"
