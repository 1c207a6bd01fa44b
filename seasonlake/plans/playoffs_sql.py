"""DuckDB SQL equivalents of the ``playoffs`` queries."""

PLAYOFF_SERIES_RESULTS = """
    WITH games AS (
        SELECT DISTINCT *, red_score >= 0 AND blue_score >= 0 AS is_played,
               TRY_CAST(regexp_extract(key, '_' || comp_level || '([0-9]{1,9})m[0-9]+$', 1) AS INT) AS set_number
        FROM lake_matches WHERE comp_level IN ('ef', 'qf', 'sf', 'f')
    ),
    series AS (
        SELECT event_key, comp_level, set_number, count(*) FILTER (is_played) AS played,
               count(*) FILTER (is_played AND red_score > blue_score) AS red_wins,
               count(*) FILTER (is_played AND blue_score > red_score) AS blue_wins,
               CASE WHEN red_wins > blue_wins THEN 'Red' WHEN blue_wins > red_wins THEN 'Blue' END AS winner,
               list_sort(list_distinct(flatten(CASE winner WHEN 'Red' THEN list(red_teams) FILTER (is_played)
                   WHEN 'Blue' THEN list(blue_teams) FILTER (is_played) END))) AS winner_teams
        FROM games WHERE set_number IS NOT NULL GROUP BY event_key, comp_level, set_number
    ),
    awarded AS (
        SELECT event_key, list_sort(list(DISTINCT team_key)) AS teams
        FROM lake_awards WHERE award_type = 1 AND team_key IS NOT NULL GROUP BY ALL
    )
    SELECT series.*, CASE WHEN comp_level <> 'f' THEN NULL WHEN teams IS NULL THEN 'no_award'
                          WHEN winner IS NULL THEN 'undecided' WHEN teams = winner_teams THEN 'agrees'
                          WHEN list_has_any(teams, winner_teams) THEN 'partial' ELSE 'differs' END AS award_check
    FROM series LEFT JOIN awarded USING (event_key)
"""
