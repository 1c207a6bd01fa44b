"""DuckDB common table expressions (CTEs) for sides and appearances, shared by the cross-check queries."""

APPEARANCE_CTES = """
    all_sides AS (
        SELECT *, 'Red' AS alliance, red_teams AS teams, red_score AS score, blue_score AS other_score
        FROM lake_matches
        UNION ALL
        SELECT *, 'Blue', blue_teams, blue_score, red_score FROM lake_matches
    ),
    roster_places AS (FROM (SELECT *, unnest(teams) AS team FROM all_sides) WHERE team IS NOT NULL),
    scheduled AS (
        SELECT DISTINCT key, event_key, year, comp_level, match_number, time, alliance, team, score, other_score
        FROM roster_places
    ),
    appearances AS (FROM scheduled WHERE score >= 0 AND other_score >= 0)
"""
