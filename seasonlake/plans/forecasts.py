"""Forecasts for one season, from models trained on earlier seasons.

To prevent target leakage, a team's history is aggregated over strictly earlier seasons for both
training and prediction examples.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonlake.cluster import materialize, save_with_metrics
from seasonlake.functions.matches import is_played, is_qualification
from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators.alliances import appearances, lineups, won
from seasonlake.operators.models import fit_logistic_regression
from seasonlake.schemas import AWARDS, MATCHES
from seasonlake.sources.lake import Lake

# Exponential decay factor applied to a season's weight for each additional year of age.
_YEARLY_DECAY = 0.6

# Smoothing priors: add this many average matches or events to a team's record to shrink small-sample estimates.
_PRIOR_MATCHES = 12
_PRIOR_EVENTS = 2


def predict_match_winner(
    spark: SparkSession, root: str, *, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Return the outcome and roster-based red win probability for the season's played matches, excluding ties.

    The features are the differences between the alliances in past margins, past wins, experience and roster size.
    """
    matches = (
        Lake(spark, root).read(MATCHES).filter(is_played() & (F.col("year") <= season))
    )
    # explode_outer keeps alliances with no teams, so their matches still get a prediction.
    roster_slots = lineups(matches, "year").withColumn("team", F.explode_outer("teams"))
    team_stats = roster_slots.groupBy("team", "year").agg(
        F.expr("count(*) AS played"),
        F.expr("sum((score - other_score) / (1D + score + other_score)) AS margin"),
        F.expr("sum(sign(score - other_score)) AS net_wins"),
    )
    features = {
        "margin_edge": f"past_margin / (past_played + {_PRIOR_MATCHES})",
        "win_edge": f"past_net_wins / (past_played + {_PRIOR_MATCHES})",
        "experience_edge": "log1p(past_played)",
        "roster_edge": "int(team IS NOT NULL)",
    }
    red_minus_blue = (
        F.expr(f"sum(IF(side = 0, 1, -1) * nvl({sql}, 0)) AS {name}")
        for name, sql in features.items()
    )
    examples = materialize(
        roster_slots.filter("score <> other_score")
        .join(
            save_with_metrics(_compute_decayed_history(team_stats)).for_join(),
            ["team", "year"],
            "left",
        )
        .groupBy(
            "key", "year", F.expr("(side = 0) = (score > other_score)").alias("red_won")
        )
        .agg(*red_minus_blue)
    )
    probability = fit_logistic_regression(
        examples.filter(F.col("year") < season), list(features), "red_won"
    )
    return examples.filter(F.col("year") == season).select(
        "key", "red_won", probability.alias("red_win_probability")
    )


def predict_award_winners(
    spark: SparkSession, root: str, *, season: int = 2025
) -> DataFrame:
    """Return the award outcome and probability for each team that played qualifications at an event with awards.

    The features are the team's qualification results at the event, the number of competing teams, and the
    team's results and awards in earlier seasons.
    """
    lake = Lake(spark, root)
    matches = lake.read(MATCHES).filter(
        is_played() & is_qualification() & (F.col("year") <= season)
    )
    grouped_awards = lake.read(AWARDS).groupBy(
        "event_key", F.col("team_key").alias("team")
    )
    recipients = materialize(grouped_awards.agg(F.min("year").alias("award_year")))
    events_with_awards = save_with_metrics(recipients.select("event_key").distinct())
    candidates = materialize(
        appearances(matches, "year", "event_key")
        .groupBy("event_key", "team", "year")
        .agg(F.avg(won().cast("int")).alias("win_rate"), F.avg("score").alias("score"))
        .join(events_with_awards.for_join(), "event_key", "left_semi")
        .join(recipients, ["event_key", "team"], "left")
        .withColumn(
            "won_earlier", F.coalesce(F.col("award_year") < season, F.lit(False))
        )
    )
    event_stats = save_with_metrics(
        candidates.groupBy("event_key", "year").agg(
            F.count("*").alias("field_size"),
            F.avg("score").alias("field_score"),
            F.std("score").alias("field_spread"),
        )
    )
    team_stats = candidates.groupBy("team", "year").agg(
        F.count("*").alias("events"),
        F.count_if("won_earlier").alias("awards"),
        F.expr("sum(win_rate - 0.5D) AS form"),
    )
    features = {
        "win_rate": F.col("win_rate"),
        "relative_score": F.expr(
            "nvl(try_divide(score - field_score, field_spread), 0)"
        ),
        "crowding": F.log("field_size"),
        "award_rate": F.expr(f"past_awards / (past_events + {_PRIOR_EVENTS})"),
        "reputation": F.expr(f"past_form / (past_events + {_PRIOR_EVENTS})"),
    }
    examples = candidates.join(event_stats.for_join(), ["event_key", "year"]).join(
        _compute_decayed_history(team_stats), ["team", "year"]
    )
    examples = examples.withColumns(features)
    probability = fit_logistic_regression(
        examples.filter(F.col("year") < season), list(features), "won_earlier"
    )
    return examples.filter(F.col("year") == season).select(
        "event_key",
        "team",
        F.col("award_year").isNotNull().alias("won_award"),
        probability.alias("award_probability"),
    )


def _compute_decayed_history(team_stats: DataFrame) -> DataFrame:
    """Compute ``past_<metric>`` per team and year: the exponentially decayed sum of each metric over earlier years.

    The window has one row per season, regardless of how many matches the team played.
    """
    metric_cols = [name for name in team_stats.columns if name not in ("team", "year")]
    history_window = (
        Window.partitionBy("team")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = f"pow({_YEARLY_DECAY}, year - earlier.year - 1)"
    decayed_sums = (
        f"reduce(history, 0D, (total, earlier) -> total + earlier.{name} * {weight}) AS past_{name}"
        for name in metric_cols
    )
    history = F.collect_list(F.struct("year", *metric_cols)).over(history_window)
    return team_stats.withColumn("history", history).selectExpr(
        "team", "year", *decayed_sums
    )
