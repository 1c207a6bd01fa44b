"""Qualification strength of schedule and playoff upset rates.

A team's strength at an event is its mean score margin in that event's qualification matches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import save_with_metrics
from seasonlake.functions.matches import is_played, is_qualification
from seasonlake.operators.alliances import appearances, explode_sides, is_tie, won
from seasonlake.schemas import MATCHES
from seasonlake.sources.lake import Lake

# Side strengths within this tolerance are treated as equal to allow for floating-point error.
_TIE_TOLERANCE = 1e-6


def schedule_strength(spark: SparkSession, root: str) -> DataFrame:
    """Compute the mean strength of each team's qualification partners and opponents per event.

    ``draw_luck`` is partner strength minus opponent strength, so a positive value means a favourable schedule.
    """
    qualifications = (
        Lake(spark, root).read(MATCHES).filter(is_played() & is_qualification())
    )
    # Each collected list holds only one side's roster for one match.
    rosters = (
        _get_rated_appearances(qualifications, qualifications)
        .groupBy("key", "event_key")
        .agg(
            F.expr(
                "collect_list(struct(team, strength)) FILTER (WHERE side = 0) AS red"
            ),
            F.expr(
                "collect_list(struct(team, strength)) FILTER (WHERE side = 1) AS blue"
            ),
        )
    )
    matchups = (
        rosters.select("event_key", explode_sides(roster="{own}", opponents="{other}"))
        .select("*", F.inline("roster"))
        .withColumn(
            "partners", F.expr("filter(roster, partner -> partner.team <> team)")
        )
    )

    def mean_strength_sql(teams_col: str) -> str:
        return f"try_divide(sum(reduce({teams_col}.strength, 0D, (a, b) -> a + b)), sum(size({teams_col})))"

    team_stats = matchups.groupBy("event_key", "team").agg(
        F.count("*").alias("played"),
        F.max("strength").alias("strength"),
        F.expr(mean_strength_sql("partners")).alias("partner_strength"),
        F.expr(mean_strength_sql("opponents")).alias("opponent_strength"),
    )
    return team_stats.withColumn(
        "draw_luck", F.expr("partner_strength - opponent_strength")
    )


def playoff_upset_rates(spark: SparkSession, root: str) -> DataFrame:
    """Compute the win rate of the side with the lower mean strength, per season and playoff level.

    Ties and matches with no favourite are excluded. Teams that missed the event's qualifications are ignored.
    """
    matches = Lake(spark, root).read(MATCHES).filter(is_played())
    playoffs = matches.filter(~is_qualification())
    qualifications = matches.filter(is_qualification())
    strength = F.col("strength")
    return (
        _get_rated_appearances(playoffs, qualifications, "year", "comp_level")
        .filter(~is_tie())
        .groupBy("key", "year", "comp_level")
        .agg(
            (F.avg(F.when(won(), strength)) - F.avg(F.when(~won(), strength))).alias(
                "winner_edge"
            )
        )
        .filter(F.abs("winner_edge") > _TIE_TOLERANCE)
        .groupBy("year", "comp_level")
        .agg(
            F.expr("count(*) AS match_count"),
            F.expr("count_if(winner_edge < 0) AS upsets"),
        )
        .withColumn("upset_rate", F.expr("upsets / match_count"))
    )


def _get_rated_appearances(
    matches: DataFrame, qualifications: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join the appearances in ``matches`` to each team's ``strength`` at the event, dropping unrated teams."""
    grouped_by_team = appearances(qualifications, "event_key").groupBy(
        "event_key", "team"
    )
    strengths = save_with_metrics(
        grouped_by_team.agg(F.expr("avg(score - other_score) AS strength"))
    )
    return appearances(matches, "event_key", *extra_cols).join(
        strengths.for_join(), ["event_key", "team"]
    )
