"""Models built on per-phase scores: win probability, final score prediction and team clustering."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint
from seasonlake.functions.lookup import lookup
from seasonlake.functions.matches import is_played, is_qualification, roster_teams
from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators import phases
from seasonlake.operators.alliances import explode_sides
from seasonlake.operators.models import fit_kmeans, fit_linear_regression
from seasonlake.sources.lake import Lake

_FIRST_HALF_FIELDS = (
    *phases.PHASES["Auto"],
    *phases.PHASES["Transition"],
    *phases.PHASES["1st Shift"],
)

# Maps each phase's share column to the breakdown fields that it sums.
_SHARE_FIELDS = dict(
    zip(
        ("auto_share", "transition_share", "early_share", "late_share"),
        phases.PHASES.values(),
    )
)

_MAX_NEWTON_STEPS = 200


def phase_win_probability(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Fit the ``slope`` of the logistic win probability ``1 / (1 + exp(-slope * lead))`` for each phase.

    The slope maximises the log-likelihood under a standard normal prior, excluding ties and matches with
    incomplete phase data. The fit reads the matches once and then iterates on counts per lead.
    """
    hub_cols = [
        f"{colour}_{field}" for colour in ("red", "blue") for field in phases.HUB_FIELDS
    ]
    decided_matches = _points(spark, root, season).filter("red_score <> blue_score")
    lead_counts = checkpoint(
        phases.compute_red_leads(
            decided_matches.dropna(subset=hub_cols), "red_score", "blue_score"
        )
        .groupBy(
            "stage_name",
            F.expr("double(IF(red_score > blue_score, lead, -lead))").alias(
                "winner_lead"
            ),
        )
        .agg(F.count("*").alias("matches"))
    )
    log_odds = F.col("slope") * F.col("winner_lead")
    log_loss = F.greatest(-log_odds, F.lit(0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return (
        _with_slope(lead_counts, _fit_slopes(lead_counts))
        .groupBy("stage_name")
        .agg(
            F.sum("matches").alias("match_count"),
            F.max("slope").alias("slope"),
            (F.sum(F.col("matches") * log_loss) / F.sum("matches")).alias("log_loss"),
        )
    )


def predict_final_score(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict each playoff side's final score from first-half points, training on qualification matches."""
    fields = (*_FIRST_HALF_FIELDS, phases.TOTAL_POINTS_FIELD)
    sides = checkpoint(
        _get_sides_with_breakdowns(spark, root, season, fields).drop("teams")
    )
    prediction = fit_linear_regression(
        sides.filter(is_qualification()), _FIRST_HALF_FIELDS, phases.TOTAL_POINTS_FIELD
    )
    return sides.filter(~is_qualification()).select(
        "key",
        "alliance",
        F.col(phases.TOTAL_POINTS_FIELD).alias("total_points"),
        prediction.alias("predicted_points"),
    )


def cluster_team_styles(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON, styles: int = 4
) -> DataFrame:
    """Compute each phase's share of a team's alliance points and assign the team a k-means ``style`` cluster."""
    sides = _get_sides_with_breakdowns(spark, root, season, phases.HUB_FIELDS).filter(
        F.least(*phases.HUB_FIELDS) >= 0
    )
    team_points = (
        sides.withColumn("team", F.explode(roster_teams("teams")))
        .groupBy("team")
        .agg(
            *(
                sum(map(F.sum, fields)).alias(share_col)
                for share_col, fields in _SHARE_FIELDS.items()
            )
        )
        .withColumn("total", sum(map(F.col, _SHARE_FIELDS)))
        .filter("total > 0")
    )
    shares = checkpoint(
        team_points.selectExpr(
            "team", *(f"{name} / total AS {name}" for name in _SHARE_FIELDS)
        )
    )
    return shares.withColumn("style", fit_kmeans(shares, list(_SHARE_FIELDS), styles))


def _points(spark: SparkSession, root: str, season: int) -> DataFrame:
    return phases.load_season_points(Lake(spark, root), season).filter(is_played())


def _get_sides_with_breakdowns(
    spark: SparkSession, root: str, season: int, fields: Sequence[str]
) -> DataFrame:
    """Return one row per side with a column for each of ``fields``, dropping sides that are missing any."""
    per_side = explode_sides(
        teams="{own}_teams", **{field: f"{{own}}_{field}" for field in fields}
    )
    return (
        _points(spark, root, season)
        .select("key", "comp_level", per_side)
        .dropna(subset=fields)
    )


def _with_slope(lead_counts: DataFrame, slopes: dict[str, float]) -> DataFrame:
    return lead_counts.withColumn("slope", lookup(slopes, F.col("stage_name")))


def _fit_slopes(lead_counts: DataFrame) -> dict[str, float]:
    """Fit all phase slopes at once with Newton's method. Curvature peaks at 0, so starting there never overshoots."""
    slopes = dict.fromkeys(phases.PHASES, 0.0)
    gradient = "sum(matches * winner_lead * doubt) - max(slope)"
    curvature = "sum(matches * winner_lead * winner_lead * doubt * (1 - doubt)) + 1"
    for _ in range(_MAX_NEWTON_STEPS):
        residuals = _with_slope(lead_counts, slopes).withColumn(
            "doubt", F.expr("1 / (1 + exp(slope * winner_lead))")
        )
        steps = dict(
            residuals.groupBy("stage_name")
            .agg(F.expr(f"({gradient}) / ({curvature})"))
            .collect()
        )
        prev_slopes, slopes = slopes, {
            phase: slope + steps.get(phase, 0.0) for phase, slope in slopes.items()
        }
        if all(
            math.isclose(slopes[phase], prev_slopes[phase], rel_tol=1e-6, abs_tol=1e-14)
            for phase in slopes
        ):
            return slopes
    raise ArithmeticError("The win probability fit did not converge.")
