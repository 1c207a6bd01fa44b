"""Exports for external tools: lake tables as sorted Parquet, and score breakdowns as typed tables."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import map_concurrently, materialize, delete_materialized
from seasonlake.functions.json_text import STRING_MARKER
from seasonlake.operators import json_tree
from seasonlake.schemas import SCORE_BREAKDOWNS, STORED_TABLES, Table
from seasonlake.sources.lake import MAX_ROWS_PER_FILE, Lake

SORTED_TABLES = tuple(table for table in STORED_TABLES if table.sort_by)

# Spark column type for each JSON type, in tie-break priority order.
COLUMN_TYPES = {"number": "double", "boolean": "boolean", "string": "string"}

# Column limit across all seasons. Above it, the JSON keys are assumed to be data rather than a schema.
MAX_COLUMNS = 50_000


def export_sorted(
    lake: Lake,
    target: Lake,
    tables: Sequence[Table] = SORTED_TABLES,
    *,
    sort_by: Mapping[str, Sequence[str]] | None = None,
    row_group_rows: Mapping[str, int] | None = None,
) -> None:
    """Overwrite the tables in ``target`` with unpartitioned copies that are globally sorted across files.

    ``sort_by`` and ``row_group_rows`` are keyed by table name. They override the declared sort keys and the maximum
    rows per file, which also caps the row group size.
    """
    if any(target.location(table) == lake.location(table) for table in tables):
        raise ValueError("A lake cannot be exported onto itself.")

    def export_table(table: Table) -> None:
        df = lake.read_as_stored(table) or lake.read(table)
        if sort_keys := (sort_by or {}).get(table.name, table.sort_by):
            # Order among equal keys does not matter, so salt the sort to spread a skewed key across adjacent files.
            salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
            df = df.withColumn("_tie", salt).orderBy(*sort_keys, "_tie").drop("_tie")
        max_rows = (row_group_rows or {}).get(table.name, MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", max_rows).parquet(
            target.path(table), mode="overwrite"
        )

    map_concurrently(lake.spark, export_table, tables)


def export_alliance_tables(lake: Lake, output_dir: str) -> dict[int, str]:
    """Write one score breakdown table per season and return the paths by season.

    Each table has one row per match and alliance, and one typed column per field. A field is the JSON path from an
    alliance to a number, boolean or string; quoted integers count as numbers. Each field takes its most common type,
    and values of other types become null. Columns are named after their fields, with a suffix to resolve
    case-insensitive collisions. The ``field`` metadata key always holds the original name.
    """
    alliances_df = materialize(_extract_alliance_fields(lake), "year")
    cells_df = alliances_df.select(
        "year", F.explode_outer("cells").alias("path", "json")
    )
    # Count null values under a null field, so a season with only empty alliances still gets a table.
    json = F.col("json")
    field_cols = {
        "path": F.when(json.isNotNull(), F.col("path")),
        "json_type": F.when(json.isNotNull(), _infer_field_type(json)),
    }
    type_counts_df = (
        cells_df.withColumns(field_cols)
        .groupBy("year", *field_cols)
        .count()
        .withColumn("field", F.substr("path", F.lit(2)))
    )
    type_rank = F.array_position(F.lit(list(COLUMN_TYPES)), F.col("json_type"))
    most_common_type = F.max_by("json_type", F.struct("count", -type_rank))
    field_types_df = type_counts_df.groupBy("year", "field").agg(most_common_type)
    schema_rows = (
        field_types_df.orderBy("year", "field").limit(MAX_COLUMNS + 1).collect()
    )
    if len(schema_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The scoring documents have over {MAX_COLUMNS} fields, too many to make columns of."
        )
    season_schemas = {
        year: {field: json_type for _, field, json_type in rows if json_type}
        for year, rows in itertools.groupby(schema_rows, lambda row: row.year)
    }
    paths = {
        year: f"{output_dir}/breakdown_sides_{year}.parquet" for year in season_schemas
    }

    def write_season(year: int) -> None:
        _build_alliance_table(
            alliances_df.filter(F.col("year") == year), season_schemas[year]
        ).write.parquet(paths[year], mode="overwrite")

    map_concurrently(lake.spark, write_season, season_schemas)
    delete_materialized(alliances_df)
    return paths


def _extract_alliance_fields(lake: Lake) -> DataFrame:
    """Return one row per match and alliance, with ``cells`` mapping each ``.field`` path to its last JSON value."""
    members_df, levels = json_tree.explode_top_level_members(
        lake.read(SCORE_BREAKDOWNS), "key", "score_breakdown"
    )
    alliances_df = members_df.filter(
        "path IN ('red', 'blue') AND left(json, 1) = '{'"
    ).withColumn("alliance", F.initcap("path"))
    leaves_df = json_tree.collect_leaves(alliances_df, levels)
    return leaves_df.select(
        "year", "key", "alliance", F.map_from_entries("leaves").alias("cells")
    )


def _infer_field_type(json: Column) -> Column:
    is_quoted_integer = json.startswith(STRING_MARKER) & json.rlike(
        rf"\A{STRING_MARKER}-?[0-9]+\z"
    )
    return F.when(is_quoted_integer, "number").otherwise(json_tree.leaf_type(json))


def _build_alliance_table(
    alliances_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    columns, used_names = [], {"key", "alliance", ""}
    for field, json_type in field_types.items():
        candidate_names = itertools.chain(
            [field], (f"{field}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(name for name in candidate_names if name.lower() not in used_names)
        used_names.add(name.lower())
        json = F.col("cells")[f".{field}"]
        value = F.when(
            _infer_field_type(json) == json_type, json_tree.leaf_text(json)
        ).cast(COLUMN_TYPES[json_type])
        columns.append(value.alias(name, metadata={"field": field}))
    return alliances_df.select("key", "alliance", *columns)
