"""Check that every query expressible in SQL matches its reference SQL on typical, edge-case and empty lakes."""

import importlib

import pytest

from seasonlake.plans import (
    adhoc,
    adhoc_sql,
    loads,
    momentum,
    quality,
    seasons,
    team_records,
    team_timelines,
)
from seasonlake.registry import discover_queries
from seasonlake.streaming import match_jobs
from tests.compare import assert_matches_sql

_EXAMPLES = {
    adhoc.sql_parameterized: adhoc_sql.AWARD_BY_COUNTRY,
    adhoc.sql_script: adhoc_sql.SCORES_BY_LABEL,
    adhoc.chart_spec_queries: adhoc_sql.MATCH_MARGINS_DASHBOARD,
}


def sql_of(query) -> str | None:
    """Return the query's reference SQL from ``_EXAMPLES`` or its sibling ``_sql`` module, if any."""
    sql_module_name = f"{query.__module__}_sql"
    if query in _EXAMPLES or not importlib.util.find_spec(sql_module_name):
        return _EXAMPLES.get(query)
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )


def by_name(query) -> str:
    return query.__name__


@pytest.mark.parametrize(
    "query", list(filter(sql_of, discover_queries().values())), ids=by_name
)
def test_query_matches_reference_sql(spark, query, any_root):
    result_df = query(spark, any_root)
    has_reserialised_json = (
        "score_breakdown" in result_df.columns and query is not loads.migrate_breakdowns
    )
    assert_matches_sql(
        result_df,
        sql_of(query),
        any_root,
        "score_breakdown" if has_reserialised_json else None,
    )


@pytest.mark.parametrize(
    "query",
    [
        momentum.match_percentiles,
        momentum.momentum_rollup,
        quality.lake_integrity_audit,
        seasons.district_season_summary,
        team_records.event_qualification_standings,
        team_timelines.team_match_log,
        team_timelines.team_win_streaks,
        team_timelines.team_form_before_match,
        match_jobs.stream_winning_score_counts,
    ],
    ids=by_name,
)
def test_large_data_code_path_matches_reference_sql(
    spark, query, awkward_root, as_if_huge
):
    assert_matches_sql(query(spark, awkward_root), sql_of(query), awkward_root)


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    assert {
        name for name, query in discover_queries().items() if not sql_of(query)
    } == {
        "approx_active_teams",
        "approx_busiest_teams",
        "approx_score_quantiles",
        "approx_season_overlap",
        "cluster_team_styles",
        "partner_distance",
        "phase_win_probability",
        "predict_award_winners",
        "predict_final_score",
        "predict_match_winner",
        "publish_catalog",
        "qualification_odds",
        "season_team_circuits",
        "team_elo_ratings",
        "team_score_contribution",
        "team_win_graph_rank",
    }
