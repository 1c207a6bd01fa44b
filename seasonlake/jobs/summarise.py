"""Per-season sketches of distinct teams, so all-time counts do not need to rescan the matches table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.operators.alliances import roster_places
from seasonlake.schemas import TEAM_SKETCHES
from seasonlake.sources.lake import Lake

# 2^14 registers give a standard error of about 0.8% in 16 KB.
_HLL_LG_CONFIG_K = 14


def refresh_team_sketches(lake: Lake, matches_df: DataFrame) -> None:
    """Write a HyperLogLog sketch for each season in ``matches_df``, overwriting that season's existing sketch."""
    # HLL sketches ignore empty strings, so hash the team keys first.
    sketch = F.hll_sketch_agg(F.xxhash64("team"), _HLL_LG_CONFIG_K)
    teams_by_season = roster_places(matches_df, "year").groupBy("year")
    lake.overwrite_seasons(TEAM_SKETCHES, teams_by_season.agg(sketch.alias("sketch")))


def count_active_teams(lake: Lake) -> DataFrame:
    """Estimate distinct team counts per ``season`` and for ``all`` time, using only the stored sketches."""
    counts_df = (
        lake.read_or_empty(TEAM_SKETCHES)
        .rollup("year")
        .agg(
            F.expr("IF(grouping(year) = 0, 'season', 'all') AS scope"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("teams"),
        )
    )
    return counts_df.select("scope", "year", "teams")
