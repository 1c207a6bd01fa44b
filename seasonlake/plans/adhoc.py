"""Ad hoc SQL queries and charts over the lake. The defaults also serve as examples."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators import kept
from seasonlake.operators.dashboard import Dashboard
from seasonlake.sources import catalog
from seasonlake.sources.lake import Lake
from seasonlake.sources.scripts import run_script

AWARD_BY_COUNTRY = """
    SELECT award.year, team.country, count(*) AS award_rows, count(DISTINCT team.key) AS teams
    FROM IDENTIFIER(:awards) AS award
    JOIN IDENTIFIER(:teams) AS team ON team.key = award.team_key
    WHERE award.year >= :first_season AND award.name = :award_name
    GROUP BY award.year, team.country
"""
AWARD_BY_COUNTRY_PARAMETERS = {
    "awards": "lake_awards",
    "teams": "lake_teams",
    "first_season": 2015,
    "award_name": "Jury's Pick",
}

SCORES_BY_LABEL = """
    DROP TABLE IF EXISTS scratch.type_labels;
    CREATE TABLE scratch.type_labels (id INT, label STRING) USING parquet;
    INSERT INTO scratch.type_labels
    VALUES (0, 'Regional'), (1, 'District'), (2, 'District CMP'), (3, 'CMP Division'), (4, 'CMP Finals');

    -- A known id keeps its label; only new ones are added.
    INSERT INTO scratch.type_labels
    SELECT * FROM VALUES (4, 'Finals; again'), (5, 'District Championship Division') AS offered (id, label)
    ANTI JOIN scratch.type_labels USING (id);

    CREATE OR REPLACE TEMPORARY VIEW IDENTIFIER(:result) AS
    SELECT game.*, kind.label
    FROM lake_matches AS game
    JOIN lake_events AS event ON event.key = game.event_key
    JOIN scratch.type_labels AS kind ON kind.id = event.event_type
    WHERE game.red_score >= 0 AND game.blue_score >= 0;
    CACHE LAZY TABLE IDENTIFIER(:result);

    SELECT year, label, count(*) AS match_rows, avg(greatest(red_score, blue_score)) AS avg_score
    FROM IDENTIFIER(:result)
    GROUP BY year, label;
"""

MATCH_MARGINS = """
    SELECT game.year, game.comp_level, kind.label AS event_type,
           greatest(game.red_score, game.blue_score) AS score, abs(game.red_score - game.blue_score) AS margin
    FROM lake_matches AS game
    JOIN lake_events AS event ON event.key = game.event_key
    JOIN lake_event_types AS kind USING (event_type)
    WHERE game.red_score >= 0 AND game.blue_score >= 0
"""


def _build_linked_plot(mark: str, x: Any, interactor: str) -> dict:
    mark_spec = {
        "mark": mark,
        "data": {"from": "chart_rows", "filterBy": "$linked"},
        "x": x,
        "y": {"count": None},
    }
    return {"plot": [mark_spec, {"select": interactor, "as": "$linked"}]}


MATCH_MARGINS_DASHBOARD = {
    "params": {"linked": {"select": "crossfilter"}},
    "vconcat": [
        {
            "input": "menu",
            "from": "chart_rows",
            "column": "year",
            "as": "$linked",
            "value": DEFAULT_SEASON,
        },
        _build_linked_plot("rectY", {"bin": "score"}, "intervalX"),
        _build_linked_plot("rectY", {"bin": "margin", "step": 25}, "intervalX"),
        _build_linked_plot("barY", "comp_level", "toggleX"),
        _build_linked_plot("barY", "event_type", "toggleX"),
    ],
}


def publish_catalog(
    spark: SparkSession, root: str, *, database: str = catalog.DEFAULT_DATABASE
) -> DataFrame:
    """Publish the lake as documented catalog views, and return each view's columns, types and row count."""
    return catalog.describe_views(
        spark, catalog.publish_views(Lake(spark, root), database)
    )


def sql_parameterized(
    spark: SparkSession,
    root: str,
    *,
    statement: str = AWARD_BY_COUNTRY,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL with named parameters for values and table names. The default counts one award by year and country."""
    if parameters is None and statement == AWARD_BY_COUNTRY:
        parameters = AWARD_BY_COUNTRY_PARAMETERS
    catalog.register_temp_views(Lake(spark, root))
    return catalog.run_sql(spark, statement, parameters)


def sql_script(
    spark: SparkSession,
    root: str,
    *,
    script: str = SCORES_BY_LABEL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL statements in order and return the last result. The default aggregates scores by custom labels."""
    if parameters is None and script == SCORES_BY_LABEL:
        parameters = {"result": "scores"}
    catalog.register_temp_views(Lake(spark, root))
    return run_script(spark, script, parameters)


def chart_spec_queries(
    spark: SparkSession,
    root: str,
    *,
    statement: str = MATCH_MARGINS,
    description: Mapping = MATCH_MARGINS_DASHBOARD,
    parameters: Mapping[str, Any] | None = None,
    choices: Mapping[str, Any] | None = None,
    name: str = "chart_rows",
) -> DataFrame:
    """Return the data for each chart in a dashboard spec: binned, filtered counts or individual points.

    ``statement`` may be a script, and its last result is cached as ``name``. Charts can read that result, any table or
    view the script creates, or any ``lake_`` view. ``choices`` sets the dashboard's controls by column.
    """
    result_df = sql_script(spark, root, script=statement, parameters=parameters)
    if result_df.columns:
        kept.keep(result_df, name)
    return Dashboard(spark, description, choices).data()
