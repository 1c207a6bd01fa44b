"""Winning score queries and the facet counts for their dashboards."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.functions.bins import bin_start, nice_bin_width
from seasonlake.functions.matches import in_season, is_played, winning_score
from seasonlake.functions.selections import in_values, in_range
from seasonlake.league import DEFAULT_SEASON, EVENT_TYPE_LABELS
from seasonlake.operators import kept
from seasonlake.operators.events import get_standard_event_results
from seasonlake.operators.facets import crossfilter, facet_counts
from seasonlake.schemas import EVENTS, MATCHES
from seasonlake.sources.lake import Lake


def winning_scores(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    labels: Mapping[int, str] = EVENT_TYPE_LABELS,
) -> DataFrame:
    """Return each played match's winning score at a season's standard events, cached as ``winning_scores_<season>``."""
    scores = _read_season_results(Lake(spark, root), season, labels).select(
        "score", "comp_level", "event_name", "event_type_enum"
    )
    return kept.keep(scores, f"winning_scores_{season}")


def winning_scores_all_years(
    spark: SparkSession, root: str, *, labels: Mapping[int, str] = EVENT_TYPE_LABELS
) -> DataFrame:
    """Return each played match's winning score at all standard events, cached as ``winning_scores_all_years``."""
    results = _read_season_results(Lake(spark, root), labels=labels)
    scores = results.select(
        "score", "comp_level", "year", "event_name", "event_type_enum"
    )
    return kept.keep(scores, "winning_scores_all_years")


def winning_score_facets(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    score_range: Sequence[int] | None = (100, 200),
    levels: Sequence[str] | None = ("qm", "f"),
    event_types: Sequence[str] | None = ("Regional", "District"),
    bin_width: int = 20,
) -> DataFrame:
    """Count a season's winning scores by score bin, by competition level and by event type label.

    Each facet is filtered by the selections on the other two. A selection of None applies no filter.
    """
    facets = crossfilter(
        values={
            "score": bin_start(F.col("score"), bin_width),
            "comp_level": F.col("comp_level"),
            "event_type": F.col("event_type_enum"),
        },
        selections={
            "score": in_range("score", score_range),
            "comp_level": in_values("comp_level", levels),
            "event_type": in_values("event_type_enum", event_types),
        },
    )
    return facet_counts(_read_season_results(Lake(spark, root), season), facets)


def winning_score_explorer(
    spark: SparkSession,
    root: str,
    *,
    seasons: Sequence[int] | None = (DEFAULT_SEASON,),
    score_range: Sequence[int] | None = (100, 200),
    levels: Sequence[str] | None = None,
    event_types: Sequence[int] | None = None,
) -> DataFrame:
    """Count winning scores across all seasons in cross-filtered facets: season, bin, level and event type code.

    The bin width is derived from the unfiltered score range, so it stays constant when the selections change.
    """
    # A single scan of the matches yields both the score range and a small pre-aggregated cube for all facets.
    cube = save_with_metrics(
        _read_season_results(Lake(spark, root))
        .groupBy("year", "score", "comp_level", "event_type")
        .count(),
        low=F.min("score"),
        high=F.max("score"),
    )
    bin_width = nice_bin_width(cube.metrics["low"], cube.metrics["high"])
    facets = crossfilter(
        values={
            "year": F.col("year"),
            "score": bin_start(F.col("score"), bin_width),
            "comp_level": F.col("comp_level"),
            "event_type": F.col("event_type"),
        },
        selections={
            "year": in_values("year", seasons),
            "score": in_range("score", score_range),
            "comp_level": in_values("comp_level", levels),
            "event_type": in_values("event_type", event_types),
        },
    )
    counts = facet_counts(cube.rows, facets, weight=F.col("count"))
    return counts.withColumn("bin_width", F.when(F.col("facet") == "score", bin_width))


def cached_season_results(
    spark: SparkSession,
    root: str,
    *,
    name: str = "season_results",
    requests: Sequence[tuple[int, bool]] = ((2024, False), (2025, False), (2026, True)),
) -> DataFrame:
    """Summarize a named cache entry by competition level after each ``(season, replace)`` dashboard request.

    A request without ``replace`` reuses any existing entry. The entry is cleared before the first request.
    """
    matches = Lake(spark, root).read(MATCHES)

    def cache_and_summarize(step: int, season: int, replace: bool) -> DataFrame:
        scores = matches.filter(in_season(season) & is_played()).withColumn(
            "score", winning_score()
        )
        scores = scores.select("key", "event_key", "year", "comp_level", "score")
        cached_scores = (
            kept.keep(scores, name)
            if replace
            else kept.cache_if_absent(spark, name, lambda: scores)
        )
        by_level = cached_scores.groupBy(
            F.lit(step).alias("step"), "year", "comp_level"
        )
        # Materialize the summary now because the next request may uncache the scores.
        return checkpoint(
            by_level.agg(
                F.count("*").alias("match_rows"), F.max("score").alias("top_score")
            )
        )

    kept.uncache(spark, name)
    return reduce(
        DataFrame.union,
        [
            cache_and_summarize(step, *request)
            for step, request in enumerate(requests, 1)
        ],
    )


def _read_season_results(
    lake: Lake, season: int | None = None, labels: Mapping[int, str] = EVENT_TYPE_LABELS
) -> DataFrame:
    return get_standard_event_results(
        lake.read(MATCHES).filter(in_season(season)), lake.read(EVENTS), labels
    )
