"""Each alliance's points per match phase, parsed from the score breakdown JSON."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import save_with_metrics, ensure_parallelism
from seasonlake.functions.matches import in_season
from seasonlake.operators import kept
from seasonlake.operators.documents import with_int_fields
from seasonlake.schemas import MATCHES, SCORE_BREAKDOWNS
from seasonlake.sources.lake import Lake

# Scoring phases in playing order, mapped to the hubScore fields that sum to an alliance's points for the phase.
PHASES = {
    "Auto": ("autoPoints",),
    "Transition": ("transitionPoints",),
    "1st Shift": ("shift1Points", "shift2Points"),
    "2nd Shift": ("shift3Points", "shift4Points"),
}
HUB_FIELDS = tuple(field for fields in PHASES.values() for field in fields)

# An alliance's final score, including points not scored at the hub.
TOTAL_POINTS_FIELD = "totalPoints"

_JSON_PATHS = {
    f"{colour}_{field}": (
        f"{colour}.{field}"
        if field == TOTAL_POINTS_FIELD
        else f"{colour}.hubScore.{field}"
    )
    for colour in ("red", "blue")
    for field in (*HUB_FIELDS, TOTAL_POINTS_FIELD)
}


def load_season_points(lake: Lake, season: int) -> DataFrame:
    """Return one row per match that has a breakdown in the season, with ``red_<field>`` and ``blue_<field>``.

    JSON parsing is the expensive step of every phase query, so the result is cached as ``phase_points_<season>``
    and invalidated by a write to either source table.
    """
    version = lake.version(MATCHES, SCORE_BREAKDOWNS)
    return kept.cache_if_absent(
        lake.spark,
        f"phase_points_{season}",
        lambda: _join_points(lake, season),
        version,
    )


def _join_points(lake: Lake, season: int) -> DataFrame:
    """Parse score breakdowns into integer columns and join them to the same season's matches.

    A match can be stored under a different year than its breakdown. Only unmatched keys are looked up in other
    seasons, with a key range filter that enables file skipping.
    """
    breakdowns_df = ensure_parallelism(
        lake.read(SCORE_BREAKDOWNS).filter(in_season(season))
    )
    points_df = (
        with_int_fields(breakdowns_df, _JSON_PATHS)
        .select("key", *_JSON_PATHS)
        .dropDuplicates(["key"])
    )
    matches_df = lake.read(MATCHES).drop("match_number", "time")
    is_unmatched = F.col("year").isNull()
    joined = save_with_metrics(
        points_df.join(
            matches_df.filter(in_season(season)).dropDuplicates(["key"]), "key", "left"
        ),
        first=F.min(F.when(is_unmatched, F.col("key"))),
        last=F.max(F.when(is_unmatched, F.col("key"))),
        stray_bytes=F.sum(
            F.when(is_unmatched, F.octet_length("key") + 8 * (len(_JSON_PATHS) + 2))
        ),
    )
    if joined.metrics["first"] is None:
        return joined.rows
    unmatched = replace(
        joined,
        rows=joined.rows.filter(is_unmatched),
        size_bytes=joined.metrics["stray_bytes"],
    )
    in_key_range = F.col("key").between(joined.metrics["first"], joined.metrics["last"])
    other_seasons_df = matches_df.filter(~in_season(season) & in_key_range)
    resolved_df = (
        unmatched.for_join()
        .select(points_df.columns)
        .join(other_seasons_df, "key")
        .dropDuplicates(["key"])
    )
    return joined.rows.filter(~is_unmatched).unionByName(resolved_df)


def sum_sql(fields: Sequence[str], colour: str = "{own}") -> str:
    """Build SQL that sums the given score fields for one alliance. The sum is null if any field is null."""
    return " + ".join(f"bigint({colour}_{field})" for field in fields)


def running_score_sql(colour: str) -> dict[str, str]:
    """Build SQL for an alliance's cumulative score after each phase. A phase with a null field counts as zero."""
    phase_scores = [f"nvl({sum_sql(fields, colour)}, 0)" for fields in PHASES.values()]
    return {
        phase: f"({' + '.join(phase_scores[:phase_num])})"
        for phase_num, phase in enumerate(PHASES, start=1)
    }


def compute_red_leads(points_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per match and phase, with ``stage_name`` and red's ``lead`` over blue after that phase."""
    red = running_score_sql("red")
    blue = running_score_sql("blue")
    leads = ", ".join(
        f"struct('{phase}' AS stage_name, {red[phase]} - {blue[phase]} AS lead)"
        for phase in PHASES
    )
    return points_df.selectExpr(*keep_cols, f"inline(array({leads}))")
