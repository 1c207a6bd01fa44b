"""Time-ordered team queries: match log, win streaks and recent form.

Matches can be heavily skewed towards one team, so these queries avoid a plain window partitioned by team.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.functions.matches import is_played, has_valid_time
from seasonlake.operators.alliances import PLAY_ORDER, appearances, with_play_order, won
from seasonlake.operators.ordered import OrderedGroups
from seasonlake.schemas import MATCHES
from seasonlake.sources.lake import Lake

_TIME_ORDER = ("time", "key", "side")


def team_match_log(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per team appearance, including unplayed matches, numbered from 1 per team and event."""
    matches = Lake(spark, root).read(MATCHES)
    team_appearances = with_play_order(
        appearances(matches, "year", "event_key", "time", "match_number")
    )
    by_team_event = OrderedGroups.of(
        team_appearances, ["team", "event_key"], PLAY_ORDER, sample_by="key"
    )
    numbered = by_team_event.with_sums(F.lit(1), before="earlier", total="appearances")
    return numbered.withColumn("seq", F.col("earlier") + 1).select(
        "key",
        "alliance",
        "team",
        "year",
        "event_key",
        "time",
        "score",
        "other_score",
        "seq",
        "appearances",
    )


def team_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Return each team's longest win streak across events and seasons, breaking ties by earliest start."""
    by_team = OrderedGroups.of(
        _read_timed_appearances(spark, root), ["team"], _TIME_ORDER, sample_by="key"
    )
    # Gaps and islands: wins in the same streak share a running count of preceding losses and ties.
    wins = by_team.with_sums((~won()).cast("int"), before="setbacks").filter(won())
    sort_key = F.struct(*_TIME_ORDER)
    streaks = wins.groupBy("team", "setbacks").agg(
        F.count("*").alias("wins"),
        F.min(sort_key)["key"].alias("first_match"),
        F.max(sort_key)["key"].alias("last_match"),
    )
    longest_streak = F.expr(
        "max_by(struct(wins, first_match, last_match), struct(wins, -setbacks)) AS longest"
    )
    return streaks.groupBy("team").agg(longest_streak).select("team", "longest.*")


def team_form_before_match(
    spark: SparkSession, root: str, *, depth: int = 5
) -> DataFrame:
    """Return each appearance's rest time and rolling average score over the team's previous ``depth`` matches.

    Only earlier matches in the same season count. Matches with the same timestamp are excluded, so the
    values can be used as forecast features without data leakage.
    """
    by_team_season = OrderedGroups.of(
        _read_timed_appearances(spark, root, "year"),
        ["team", "year"],
        _TIME_ORDER,
        sample_by="key",
    )
    rolling_stats = by_team_season.with_recent(
        depth, matches=F.count("*"), recent_score=F.avg("score"), latest=F.max("time")
    )
    return rolling_stats.selectExpr(
        "key",
        "alliance",
        "team",
        "int(matches) AS recent_matches",
        "recent_score",
        "time - latest AS rest_seconds",
    )


def _read_timed_appearances(
    spark: SparkSession, root: str, *extra_cols: str
) -> DataFrame:
    return appearances(
        Lake(spark, root).read(MATCHES).filter(is_played() & has_valid_time()),
        "time",
        *extra_cols
    )
