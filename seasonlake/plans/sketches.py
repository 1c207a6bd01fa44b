"""Approximate aggregates using fixed-size sketches. Each task builds its own, and only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint
from seasonlake.functions.lookup import season_array
from seasonlake.functions.matches import is_played, winning_score
from seasonlake.jobs.summarise import count_active_teams, refresh_team_sketches
from seasonlake.operators.alliances import deduplicate_matches, roster_places
from seasonlake.schemas import MATCHES
from seasonlake.sources.lake import Lake, collect_seasons

# A theta sketch retains 2^14 hashes, for a standard error of about 0.8%.
_THETA_LOG_SIZE = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct teams per season and overall, from per-season sketches written to scratch storage."""
    scratch_lake = Lake.scratch(spark)
    refresh_team_sketches(scratch_lake, Lake(spark, root).read(MATCHES))
    return count_active_teams(scratch_lake)


def approx_season_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of seasons, estimate how many teams competed in both and how many in at least one."""
    roster_entries = roster_places(Lake(spark, root).read(MATCHES), "year")
    # Hash the team keys first because sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("team"), _THETA_LOG_SIZE)
    season_sketches = checkpoint(
        roster_entries.groupBy("year").agg(sketch.alias("sketch"))
    )

    # The remaining steps read only one row per season.
    later_years = F.filter(
        season_array(collect_seasons(season_sketches)),
        lambda year: year > F.col("year_a"),
    )
    pairs = season_sketches.toDF("year_a", "a").withColumn(
        "year_b", F.explode(later_years)
    )
    pairs = pairs.join(season_sketches.toDF("year_b", "b"), "year_b")
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "year_a",
        "year_b",
        F.least(intersection_size, union_size).alias("shared_teams"),
        union_size.alias("either_teams"),
    )


def approx_score_quantiles(
    spark: SparkSession,
    root: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate winning score percentiles per season and competition level, with at most 0.1% rank error."""
    played_matches = Lake(spark, root).read(MATCHES).filter(is_played())
    quantiles = F.percentile_approx(
        "score", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_matches(
            played_matches, "year", "comp_level", winning_score().alias("score")
        )
        .groupBy("year", "comp_level")
        .agg(F.count("*").alias("match_count"), quantiles.alias("scores"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("slot", "percent"))
        .selectExpr(
            "year", "comp_level", "percent", "match_count", "scores[slot] AS score"
        )
    )


def approx_busiest_teams(
    spark: SparkSession, root: str, *, share: float = 0.001
) -> DataFrame:
    """Find teams that account for at least ``share`` of all roster entries, using a frequent-items sketch.

    The count error is below ``share / 4`` of all entries. A threshold of ``0.75 * share`` therefore
    yields no false negatives and excludes every team whose true share is below ``share / 2``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    summary = roster_places(Lake(spark, root).read(MATCHES)).selectExpr(
        f"approx_top_k(team, {top_k}, {max_items_tracked}) AS busiest",
        "count(*) AS total_entries",
    )
    team_counts = summary.select(
        F.inline("busiest").alias("team", "appearances"), "total_entries"
    )
    return team_counts.filter(
        F.col("appearances") >= 0.75 * share * F.col("total_entries")
    )
