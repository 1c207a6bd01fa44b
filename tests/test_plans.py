"""Test physical plan properties that matter at scale but are not visible in the results for small inputs."""

import re

import pytest

from seasonlake import Lake
from seasonlake.plans import (
    incoming,
    lookups,
    momentum,
    phase_traces,
    quality,
    seasons,
    sketches,
    team_records,
    team_timelines,
    winning_scores,
)
from seasonlake.schemas import EVENTS, MATCHES, SCORE_BREAKDOWNS
from tests.builders import breakdown, event, match
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def partitioned_root(spark, awkward_root) -> str:
    return (
        Lake(spark, awkward_root).working_copy(MATCHES, SCORE_BREAKDOWNS, EVENTS).root
    )


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, root: str) -> str:
        spark.catalog.clearCache()
        query(spark, root).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark):
    """Return a function that runs a query and captures the physical plans of all its jobs, including intermediate ones."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_executions(count: int) -> list:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList().takeRight(count)
        return [executions.apply(index) for index in range(executions.size())]

    def capture_plans(query, root: str) -> str:
        spark.catalog.clearCache()
        baseline_id = max(
            (e.executionId() for e in get_latest_executions(1)), default=-1
        )
        query(spark, root).collect()
        return "\n\n".join(
            e.physicalPlanDescription()
            for e in get_latest_executions(20)
            if e.executionId() > baseline_id
        )

    return capture_plans


def find_large_table_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*lake_(matches|breakdowns)", node)
    ]


@pytest.mark.parametrize(
    "query",
    [
        lookups.avg_auto_points,
        lookups.team_events_in_year,
        momentum.team_momentum,
        winning_scores.winning_score_facets,
    ],
)
def test_single_season_query_prunes_partitions(plan_of, partitioned_root, query):
    scans = find_large_table_scans(plan_of(query, partitioned_root))
    assert scans and all(
        re.search(r"PartitionFilters: .*(?<!NOT )\(year#\d+ = 202\d\)", scan)
        for scan in scans
    )


@pytest.mark.parametrize(
    "query",
    [
        phase_traces.phase_score_traces,
        phase_traces.phase_score_histogram,
        lookups.match_auto_points,
    ],
)
def test_cross_season_scans_push_down_key_filters(
    plans_run_by, partitioned_root, query
):
    scans = find_large_table_scans(plans_run_by(query, partitioned_root))
    pruning_pattern = r"PartitionFilters: .*(?<!NOT )\(year#\d+ = 202\d\)|PushedFilters: .*(LessThanOrEqual|In|EqualTo)\(key"
    assert len(scans) > 1 and all(re.search(pruning_pattern, scan) for scan in scans)


def test_match_and_breakdown_in_different_year_partitions_are_joined(spark, export):
    matches = [
        match("2026a_qm1"),
        match("2026a_qm2", year=2019),
        *(match(f"2024a_qm{n}") for n in range(10, 30)),
    ]
    breakdowns = [
        breakdown(row["key"], "{}") for row in matches if row["key"] != "2024a_qm11"
    ]
    breakdowns.append(breakdown("2024a_qm11", {"red": {"autoPoints": 4}}, year=2019))
    root = export(
        matches=matches, score_breakdowns=breakdowns, events=[event("2026a")]
    ).root
    assert phase_traces.phase_score_traces(spark, root).count() == 24
    expected = [(f"2024a_qm{n}", 4 if n == 11 else None) for n in range(10, 20)]
    assert_rows_equal(lookups.match_auto_points(spark, root), expected)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, partitioned_root):
    plan = plan_of(winning_scores.winning_score_facets, partitioned_root)
    assert "GreaterThanOrEqual(red_score,0)" in plan
    assert (
        "ReadSchema: struct<event_key:string,comp_level:string,red_score:int,blue_score:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        incoming.ingest_awards,
        phase_traces.phase_traces_filtered,
        quality.breakdown_score_mismatches,
    ],
)
def test_json_is_parsed_in_jvm_and_not_reparsed_in_filters(
    plans_run_by, awkward_root, query
):
    plan = plans_run_by(query, awkward_root)
    assert "from_json" in plan
    assert not re.search(r"Python|InArrow|Condition : .*from_json", plan)


@pytest.mark.parametrize(
    "query",
    [
        seasons.rookie_cohort_retention,
        sketches.approx_busiest_teams,
        sketches.approx_season_overlap,
        team_records.head_to_head_records,
        winning_scores.winning_score_explorer,
    ],
)
def test_pairs_and_totals_avoid_cross_joins(plan_of, awkward_root, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query, awkward_root)
    )


def test_top_partners_limit_is_applied_before_shuffle(plan_of, awkward_root):
    assert "row_number(), 3, Partial" in plan_of(
        team_records.top_alliance_partners, awkward_root
    )


def test_large_rank_table_is_not_broadcast(plan_of, awkward_root, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in plan_of(momentum.match_percentiles, awkward_root)
    monkeypatch.setattr("seasonlake.cluster.BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in plan_of(momentum.match_percentiles, awkward_root)


def test_skewed_team_window_is_partitioned_by_slice(plan_of, awkward_root, as_if_huge):
    assert re.search(
        r"hashpartitioning\(team#\d+, _slice",
        plan_of(team_timelines.team_win_streaks, awkward_root),
    )
