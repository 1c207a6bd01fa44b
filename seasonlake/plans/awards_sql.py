"""DuckDB reference queries for ``awards`` with its default arguments."""

AWARD_WINNERS_BY_NAME = """
    SELECT year, event_key, team_key FROM lake_awards
    WHERE award_type IN (SELECT award_type FROM lake_award_types WHERE name ILIKE '%lodestar%')
    ORDER BY year DESC
"""

AWARD_WINNERS_BY_TYPE = """
    SELECT year, event_key, team_key FROM lake_awards SEMI JOIN lake_award_types USING (award_type)
    WHERE award_type = 0
    ORDER BY year DESC
"""

TEAM_AWARD_COUNTS = """
    SELECT name, count(*) AS times_won
    FROM (SELECT award_type FROM lake_awards WHERE team_key = 'team7') JOIN lake_award_types USING (award_type)
    GROUP BY name ORDER BY 2 DESC
"""

AWARD_NAME_HISTORY = """
    WITH yearly AS (
        SELECT award_type, year, name FROM lake_awards WHERE name IS NOT NULL
        GROUP BY award_type, year, name
        QUALIFY row_number() OVER (PARTITION BY award_type, year ORDER BY count(DISTINCT event_key) DESC, name) = 1
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY award_type ORDER BY year)
                  - row_number() OVER (PARTITION BY award_type, name ORDER BY year) AS run
        FROM yearly
    )
    SELECT award_type, min(year) AS first_year, max(year) AS last_year, runs.name, count(*) AS seasons,
           coalesce(bool_or(runs.name = stored.name), false) AS is_stored_name
    FROM runs LEFT JOIN lake_award_types AS stored USING (award_type)
    GROUP BY award_type, runs.name, run
"""
