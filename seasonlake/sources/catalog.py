"""Expose lake tables as documented SQL views and run user queries against them."""

import logging
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import map_concurrently
from seasonlake.league import EVENT_TYPE_LABELS
from seasonlake.schemas import (
    AWARD_TYPES,
    AWARDS,
    SCORE_BREAKDOWNS,
    STORED_TABLES,
    Table,
)
from seasonlake.sources import files
from seasonlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Both namespace the views to avoid collisions with common table names such as "events".
DEFAULT_DATABASE = "lake"
SESSION_PREFIX = "lake_"

EVENT_TYPES_VIEW = "event_types"
_EVENT_TYPES_DESCRIPTION = (
    "Labels of the event type codes. Codes 0 to 5 are the standard competitions."
)

# These tables may not exist yet in a new lake.
_OPTIONAL_TABLES = (SCORE_BREAKDOWNS, AWARDS, AWARD_TYPES)


class MissingParameterError(ValueError):
    """Raised when a SQL statement references an unbound parameter."""


def publish_views(lake: Lake, database: str = DEFAULT_DATABASE) -> dict[str, str]:
    """Create or replace a commented view in ``database`` for each table and for the event type labels.

    With a shared metastore, the views are visible to all sessions. They read the table directories, so they
    reflect later loads without being republished. Returns the qualified view names, keyed by table name.
    """
    definitions = {
        table.name: (table.description, _select_table(lake, table))
        for table in _iter_existing_tables(lake)
    }
    definitions[EVENT_TYPES_VIEW] = (_EVENT_TYPES_DESCRIPTION, _select_event_types())

    def create_view(name: str) -> str:
        view, (description, query) = (
            f"{_quote_identifier(database)}.{name}",
            definitions[name],
        )
        comment = _quote_literal(description)
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {comment} WITH SCHEMA EVOLUTION AS {query}"
        )
        return view

    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    return dict(
        zip(definitions, map_concurrently(lake.spark, create_view, definitions))
    )


def register_temp_views(lake: Lake) -> None:
    """Register the current state of each table as a session-scoped temp view, e.g. ``lake_matches``."""
    for table in STORED_TABLES:
        if lake.has(table):
            lake.read(table).createOrReplaceTempView(SESSION_PREFIX + table.name)
        else:
            lake.spark.catalog.dropTempView(SESSION_PREFIX + table.name)
    lake.spark.sql(_select_event_types()).createOrReplaceTempView(
        SESSION_PREFIX + EVENT_TYPES_VIEW
    )


def describe_views(spark: SparkSession, views: Mapping[str, str]) -> DataFrame:
    """Return one row per published view and column, with the view's row count and description."""

    def describe_view(name: str) -> DataFrame:
        view = spark.table(views[name])
        columns = F.posexplode(
            F.lit([list(name_and_type) for name_and_type in view.dtypes])
        )
        return (
            view.groupBy()
            .count()
            .select("count", columns)
            .select(
                F.lit(name).alias("view_name"),
                F.expr("col[0] AS column_name"),
                F.expr("pos + 1 AS position"),
                F.expr("col[1] AS data_type"),
                F.col("count").alias("row_count"),
                F.lit(spark.catalog.getTable(views[name]).description).alias(
                    "description"
                ),
            )
        )

    return reduce(DataFrame.union, map_concurrently(spark, describe_view, views))


def run_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run parameterized SQL, using ``:name`` for values and ``IDENTIFIER(:name)`` for table or column names.

    Parameters are bound rather than interpolated, which prevents SQL injection.
    """
    try:
        return spark.sql(statement, args=dict(parameters or {}))
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise MissingParameterError(
                f"No value for :{error.getMessageParameters()['name']}."
            ) from error
        raise


def _iter_existing_tables(lake: Lake) -> Iterator[Table]:
    for table in STORED_TABLES:
        if files.entries(lake.spark, lake.path(table)):
            yield table
        elif table in _OPTIONAL_TABLES:
            log.warning(
                "Skipping the view of %s, which has not been loaded", table.name
            )
        else:
            raise FileNotFoundError(
                f"The lake has no {table.name} table at {lake.path(table)}."
            )


def _select_table(lake: Lake, table: Table) -> str:
    """Build a SELECT of the declared columns in schema order, followed by any columns added by a reload."""
    column_list = ", ".join(map(_quote_identifier, table.columns))
    location = _quote_identifier(lake.location(table))
    return f"SELECT {column_list}, * EXCEPT ({column_list}) FROM parquet.{location}"


def _select_event_types() -> str:
    rows = ", ".join(
        f"({code}, {_quote_literal(label)})"
        for code, label in EVENT_TYPE_LABELS.items()
    )
    return f"SELECT * FROM VALUES {rows} AS labels (event_type, label)"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
