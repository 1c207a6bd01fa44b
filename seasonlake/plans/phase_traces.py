"""Score traces: each side's running score and lead after every phase of a match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.bins import bin_start
from seasonlake.functions.matches import both_alliances_scored, roster_entries
from seasonlake.functions.sampling import in_sample
from seasonlake.functions.selections import (
    all_of,
    roster_contains_team,
    contains_text,
    in_range,
)
from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators import phases
from seasonlake.operators.alliances import explode_sides
from seasonlake.operators.facets import histogram
from seasonlake.schemas import EVENTS
from seasonlake.sources.lake import Lake

# Trace stages, in order: the start, the end of each scoring phase, and the final result.
STAGES = ("Initial", *phases.PHASES, "Final")


def phase_score_traces(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return twelve rows per match: the score and lead of both sides at six stages.

    Matches need a known event, a breakdown row and two scores above 0. The ``Final`` stage uses the
    breakdown total and has a null ``stage_order``. The result is registered as ``phase_traces_<season>``,
    a temp view over the season's cached points, which have a twelfth as many rows and are shared with
    the other phase queries.
    """
    traces = _build_traces(_get_chart_points(Lake(spark, root), season))
    traces.createOrReplaceTempView(f"phase_traces_{season}")
    return traces


def phase_traces_filtered(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    team: str | None = " 7 ",
    text: str | None = "qm",
    total_range: Sequence[int] | None = (100, 300),
    fraction: float = 1.0,
) -> DataFrame:
    """Sample by match and return the traces of the sides that pass all specified filters.

    Args:
        team: a team key or number, as raw user input, that must be on the side's roster.
        text: a substring that must occur in the match key or the event key.
        total_range: inclusive bounds on the side's final score.
        fraction: the fraction of matches to sample.
    """
    match_filters = [
        roster_contains_team(roster_entries(), team),
        contains_text(["key", "event_key"], text),
    ]
    points = _get_chart_points(Lake(spark, root), season).filter(
        in_sample(F.col("key"), fraction) & all_of(match_filters)
    )
    return _build_traces(points).filter(
        all_of(
            [roster_contains_team("teams", team), in_range("total_score", total_range)]
        )
    )


def phase_score_histogram(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON, bin_width: int = 20
) -> DataFrame:
    """Count trace rows per final score bin. Each side is counted once per stage."""
    final_scores = _get_chart_points(Lake(spark, root), season).select(
        explode_sides(final=f"{{own}}_{phases.TOTAL_POINTS_FIELD}")
    )
    return histogram(final_scores, "final", bin_width, weight=len(STAGES))


def phase_comeback_rates(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON, bin_width: int = 10
) -> DataFrame:
    """Compute the win rate of the side trailing after each phase, grouped by deficit bin."""
    points = phases.load_season_points(Lake(spark, root), season).filter(
        both_alliances_scored()
    )
    is_comeback = F.expr("IF(lead < 0, red_score > blue_score, blue_score > red_score)")
    return (
        phases.compute_red_leads(points, "red_score", "blue_score")
        .filter("lead <> 0")
        .groupBy("stage_name", bin_start(F.abs("lead"), bin_width).alias("deficit_lo"))
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(is_comeback).alias("comebacks"),
        )
        .withColumn("comeback_rate", F.expr("comebacks / match_count"))
    )


def _get_chart_points(lake: Lake, season: int) -> DataFrame:
    known_events = lake.read(EVENTS).selectExpr("key AS event_key")
    return (
        phases.load_season_points(lake, season)
        .filter(both_alliances_scored())
        .join(known_events, "event_key", "left_semi")
    )


def _build_traces(points: DataFrame) -> DataFrame:
    """Explode each match into twelve trace rows. Running scores are summed row-wise first to avoid a window."""

    def stage_scores_sql(colour: str) -> str:
        return f"array(0L, {', '.join(phases.running_score_sql(colour).values())}, {colour}_{phases.TOTAL_POINTS_FIELD})"

    per_match = points.selectExpr(
        "*",
        f"{stage_scores_sql('red')} AS red_scores",
        f"{stage_scores_sql('blue')} AS blue_scores",
    )
    per_side = per_match.select(
        "key",
        "event_key",
        "comp_level",
        explode_sides(
            teams="{own}_teams",
            own="{own}_scores",
            other="{other}_scores",
            total=f"{{own}}_{phases.TOTAL_POINTS_FIELD}",
        ),
    )
    return per_side.select(
        "*", F.posexplode(F.lit(list(STAGES))).alias("stage", "stage_name")
    ).selectExpr(
        "comp_level",
        "teams",
        "key AS match",
        "event_key AS event",
        "stage_name",
        f"nullif(stage + 1, {len(STAGES)}) AS stage_order",
        "alliance",
        "concat(key, '_', alliance) AS match_key",
        "own[stage] AS score",
        "other[stage] AS other_score",
        "own[stage] - other[stage] AS delta",
        "total AS total_score",
    )
