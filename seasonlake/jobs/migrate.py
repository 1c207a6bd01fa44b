"""One-time migrations from legacy storage layouts to the current one. Both are idempotent."""

import datetime
import logging
import re
from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.cluster import map_concurrently
from seasonlake.league import FIRST_SEASON
from seasonlake.operators.evolution import union_with_schema_evolution
from seasonlake.schemas import EVENTS, MATCHES, SCORE_BREAKDOWNS, Table
from seasonlake.sources import files
from seasonlake.sources.lake import Lake

log = logging.getLogger(__name__)

_DOCUMENT_COLUMN = "score_breakdown"


@dataclass(frozen=True)
class SeasonPartition:
    path: str
    schema: StructType


def find_season_partitions(
    spark: SparkSession, table_path: str, seasons: Container[int] | None = None
) -> list[SeasonPartition]:
    """List a table's non-empty ``year=Y`` partition directories, each with its own schema."""

    def is_selected_partition(entry: files.FileEntry) -> bool:
        year_match = re.fullmatch(r"year=(-?\d+)", entry.name)
        return year_match is not None and (
            seasons is None or int(year_match[1]) in seasons
        )

    def inspect_partition(entry: files.FileEntry) -> SeasonPartition | None:
        if not files.entries(spark, entry.path):
            return None
        return SeasonPartition(entry.path, spark.read.parquet(entry.path).schema)

    candidates = sorted(
        filter(is_selected_partition, files.entries(spark, table_path)),
        key=lambda entry: entry.name,
    )
    return [
        partition
        for partition in map_concurrently(spark, inspect_partition, candidates)
        if partition
    ]


def read_season_partitions(
    spark: SparkSession, table_path: str, partitions: Sequence[SeasonPartition]
) -> DataFrame:
    """Read and union the partitions under a merged schema, using one scan per distinct schema."""
    paths_by_schema: dict[StructType, list[str]] = {}
    for partition in partitions:
        paths_by_schema.setdefault(partition.schema, []).append(partition.path)
    dfs = [
        spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]
    return union_with_schema_evolution(dfs)


def split_breakdowns(lake: Lake) -> bool:
    """Move score breakdowns from the matches table to their own table. Returns whether any were moved.

    The breakdowns are written before they are dropped from the matches table, so an interrupted run loses no data.
    """
    path = lake.path(MATCHES)
    lake.require_writable(MATCHES)
    partitions = find_season_partitions(lake.spark, path)
    wide_partitions = [
        partition
        for partition in partitions
        if _DOCUMENT_COLUMN in partition.schema.fieldNames()
    ]
    if not wide_partitions:
        log.info("%s holds no scoring documents", path)
        return False

    wide_df = read_season_partitions(lake.spark, path, wide_partitions)
    breakdowns_df = wide_df.select(*SCORE_BREAKDOWNS.columns)
    if wide_partitions == partitions:
        lake.overwrite(SCORE_BREAKDOWNS, breakdowns_df)
    else:
        # An earlier run already migrated some seasons, whose breakdowns now exist only in the breakdowns table.
        lake.overwrite_seasons(SCORE_BREAKDOWNS, breakdowns_df)
    lake.overwrite_seasons(MATCHES, wide_df.drop(_DOCUMENT_COLUMN))
    return True


def consolidate(
    lake: Lake, legacy_root: str, *, first: int = FIRST_SEASON, last: int | None = None
) -> list[Table]:
    """Merge legacy ``events/year=Y`` and ``matches/year=Y`` partitions into the lake, reconciling their schemas.

    Reads seasons ``first`` through ``last`` (default: the current year), skipping missing ones. Each table is
    fully overwritten unless it has no input. Returns the tables that were written.
    """
    seasons = range(first, (last or datetime.date.today().year) + 1)

    def consolidate_table(table: Table) -> Table | None:
        legacy_path = f"{legacy_root}/{table.name}"
        partitions = find_season_partitions(lake.spark, legacy_path, seasons)
        log.info("Found %d season(s) under %s", len(partitions), legacy_path)
        if not partitions:
            return None
        lake.overwrite(
            table, read_season_partitions(lake.spark, legacy_path, partitions)
        )
        return table

    return [
        table
        for table in map_concurrently(lake.spark, consolidate_table, (EVENTS, MATCHES))
        if table
    ]
