"""Declarative dashboards over the library's built-in analyses. The default specs also serve as examples."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from seasonlake.league import DEFAULT_SEASON
from seasonlake.operators.dashboard import Dashboard
from seasonlake.plans import momentum, phase_traces, winning_scores


def _build_sorted_bar_plot(name: str, **channels: Any) -> dict:
    data = {"from": "winning_scores_all_years", "filterBy": "$season"}
    return {
        "name": name,
        "plot": [{"mark": "barY", "data": data, "sort": {"x": "-y"}, **channels}],
    }


WINNING_SCORE_BARS = {
    "vconcat": [
        {"input": "menu", "column": "year", "as": "$season", "value": DEFAULT_SEASON},
        _build_sorted_bar_plot("levels", x="comp_level", y={"count": None}),
        _build_sorted_bar_plot(
            "types", x="event_type_enum", y={"count": None}, fill="comp_level"
        ),
        _build_sorted_bar_plot("events", x="event_name", y={"avg": "score"}),
    ]
}

_LEAD_LINE_CHANNELS = {
    "x": "delta",
    "y": "stage_name",
    "z": "match_key",
    "stroke": "alliance",
    "sort": "stage_order",
}
_MOMENTUM_ARROW_CHANNELS = {
    "x1": "avg_start_percentile",
    "x2": "avg_end_percentile",
    "y1": "team_count",
    "y2": "team_count",
    "z": "event_name",
    "stroke": "avg_momentum",
}
TRACES_AND_MOMENTUM = {
    "params": {"sides": {"include": ["$final_score", "$team"]}},
    "vconcat": [
        {
            "input": "slider",
            "column": "total_score",
            "as": "$final_score",
            "value": [150, 250],
        },
        {"input": "menu", "column": "teams", "as": "$team"},
        {"input": "search", "column": "event_name", "as": "$events"},
        {
            "plot": [
                {
                    "mark": "line",
                    "data": {"from": "phase_traces", "filterBy": "$sides"},
                    **_LEAD_LINE_CHANNELS,
                }
            ]
        },
        {
            "plot": [
                {
                    "mark": "arrow",
                    "data": {"from": "event_momentum", "filterBy": "$events"},
                    **_MOMENTUM_ARROW_CHANNELS,
                }
            ]
        },
    ],
}


def chart_ordered_bars(
    spark: SparkSession,
    root: str,
    *,
    description: Mapping = WINNING_SCORE_BARS,
    choices: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return plain, stacked or averaged bar chart data over ``winning_scores_all_years``, ranked by bar height."""
    winning_scores.winning_scores_all_years(spark, root)
    dashboard = Dashboard(spark, description, choices)
    if dashboard.points:
        raise ValueError(
            f"Chart {dashboard.points[0].chart} is no bar chart; chart_spec_queries serves all kinds."
        )
    return dashboard.data().selectExpr(
        "nvl(name, string(chart)) AS chart",
        "value AS bar",
        "stack",
        "measure AS value",
        "height",
        "position",
    )


def chart_lines_and_arrows(
    spark: SparkSession,
    root: str,
    *,
    season: int = DEFAULT_SEASON,
    description: Mapping = TRACES_AND_MOMENTUM,
    choices: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the data points for line and arrow charts over a season's ``phase_traces`` and ``event_momentum``."""
    phase_traces.phase_score_traces(spark, root, season=season).createOrReplaceTempView(
        "phase_traces"
    )
    momentum.event_momentum(spark, root, season=season).createOrReplaceTempView(
        "event_momentum"
    )
    dashboard = Dashboard(spark, description, choices)
    if dashboard.bars:
        raise ValueError(
            f"Chart {dashboard.bars[0].chart} aggregates; chart_spec_queries serves all kinds."
        )
    return dashboard.data().select(
        "mark",
        "series",
        "point",
        "x1",
        "x2",
        "y1",
        "y2",
        "y_label",
        "stroke_label",
        "stroke_value",
    )
