"""Individual team ratings estimated from alliance results using ridge regression, Elo and PageRank."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import SavedResult, persisted, save_with_metrics
from seasonlake.functions.matches import (
    in_season,
    is_played,
    is_qualification,
    roster_teams,
)
from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators.alliances import (
    explode_sides,
    lineups,
    meetings,
    roster_places,
)
from seasonlake.operators.graphs import pagerank
from seasonlake.operators.least_squares import solve_ridge
from seasonlake.schemas import MATCHES
from seasonlake.sources.lake import Lake, collect_seasons

# A lead of this many rating points makes a side ten times as likely to win as to lose.
_ELO_SCALE = 400


def team_score_contribution(
    spark: SparkSession, root: str, *, penalty: float = 0.1
) -> DataFrame:
    """Estimate the points that each team contributes to its side, fitted per event on qualification scores.

    The ridge ``penalty`` ensures a unique solution even where teams only ever played together.
    """
    matches = Lake(spark, root).read(MATCHES).filter(is_played() & is_qualification())
    equations = lineups(matches, "event_key").selectExpr(
        "event_key problem", "teams unknowns", "score target"
    )
    return solve_ridge(equations, penalty).toDF(
        "event_key", "team", "appearances", "contribution"
    )


def team_elo_ratings(
    spark: SparkSession, root: str, *, initial: float = 1500.0, gain: float = 400.0
) -> DataFrame:
    """Compute each team's Elo rating at the end of every season in which it played.

    All matches in a season use the start-of-season ratings, so matches are processed in parallel and only
    seasons are sequential. A rating changes by ``gain`` times the team's mean residual (actual minus expected).
    """
    played_matches = Lake(spark, root).read(MATCHES).filter(is_played())
    results = played_matches.select(
        "key",
        "year",
        roster_teams("red_teams").alias("red_teams"),
        roster_teams("blue_teams").alias("blue_teams"),
        F.expr("(sign(red_score - blue_score) + 1) / 2 AS red_result"),
    )
    empty_ratings = spark.range(0).selectExpr(
        "string(NULL) AS team", "0L AS appearances", "0D AS rating"
    )
    ratings = SavedResult(empty_ratings, count=0, size_bytes=0, metrics={})
    history = [empty_ratings.selectExpr("int(NULL) AS year", "*")]
    season_end_aggs = [
        F.count("surprise").alias("appearances"),
        (
            F.coalesce(F.max("rating"), F.lit(initial))
            + gain * F.zeroifnull(F.avg("surprise"))
        ).alias("rating"),
    ]
    # The cache is partitioned by key and sorted by year, so reads skip other seasons and regroup without a shuffle.
    with persisted(
        results.dropDuplicates(["key"]).sortWithinPartitions("year")
    ) as results:
        for season in collect_seasons(results):
            residuals = _compute_elo_residuals(
                results.filter(f"year = {season}"), ratings.for_join(), initial
            )
            grouped_by_team = residuals.unionByName(
                ratings.rows, allowMissingColumns=True
            ).groupBy("team")
            ratings = save_with_metrics(grouped_by_team.agg(*season_end_aggs))
            history.append(ratings.rows.selectExpr(f"{season} AS year", "*"))
    return reduce(DataFrame.union, history).filter("appearances > 0")


def team_win_graph_rank(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on a season's loser-to-winner graph, so wins against strong teams carry more weight."""
    matches = Lake(spark, root).read(MATCHES).filter(in_season(season) & is_played())
    defeats = meetings(matches.filter("red_score <> blue_score")).selectExpr(
        "IF(red_score < blue_score, red, blue) AS source",
        "IF(red_score < blue_score, blue, red) AS target",
    )
    edges = defeats.groupBy("source", "target").agg(F.count("*").alias("weight"))
    nodes = roster_places(matches).toDF("node")
    return pagerank(nodes, edges, iterations=iterations, damping=damping).toDF(
        "team", "strength"
    )


def _compute_elo_residuals(
    results: DataFrame, ratings: DataFrame, initial: float
) -> DataFrame:
    """Return one row per appearance with the ``team`` and its residual (actual minus expected) as ``surprise``.

    The residual is null if either side of the match has no teams.
    """
    red_rating, blue_rating = (
        f"avg(nvl(rating, {initial}D)) FILTER (WHERE side = {side})" for side in (0, 1)
    )
    red_residual = (
        f"red_result - 1 / (1 + pow(10, ({blue_rating} - {red_rating}) / {_ELO_SCALE}))"
    )
    return (
        results.select("*", explode_sides(teams="{own}_teams"))
        .selectExpr("*", "explode(teams) AS team")
        .join(ratings, "team", "left")
        .groupBy("key", "red_teams", "blue_teams", "red_result")
        .agg(
            F.expr(f"{red_residual} AS red_surprise"),
            F.expr(f"-({red_residual}) AS blue_surprise"),
        )
        .select(explode_sides(teams="{own}_teams", surprise="{own}_surprise"))
        .selectExpr("explode(teams) AS team", "surprise")
    )
