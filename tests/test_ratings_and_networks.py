import pytest

from seasonlake.operators import graphs
from seasonlake.plans import networks, ratings
from tests import brute_force
from tests.builders import match
from tests.compare import assert_rows_equal

EXACT_MATCH_CASES = [
    (ratings.team_elo_ratings, brute_force.elo_ratings),
    (ratings.team_win_graph_rank, brute_force.win_graph_ranks),
    (networks.season_team_circuits, brute_force.circuits),
    (networks.partner_distance, brute_force.partner_distances),
]


@pytest.mark.parametrize(("query", "answer"), EXACT_MATCH_CASES)
def test_query_matches_brute_force(spark, any_root, query, answer):
    assert_rows_equal(query(spark, any_root), answer(any_root))


@pytest.mark.parametrize(("query", "answer"), EXACT_MATCH_CASES)
def test_large_input_code_path_matches_brute_force(
    spark, awkward_root, as_if_huge, query, answer
):
    assert_rows_equal(query(spark, awkward_root), answer(awkward_root))


def test_contributions_match_direct_solver(spark, any_root):
    assert_rows_equal(
        ratings.team_score_contribution(spark, any_root),
        brute_force.compute_score_contributions(any_root),
        1e-4,
    )


def test_event_can_span_multiple_arrow_batches(spark, awkward_root, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    contributions_df = ratings.team_score_contribution(spark, awkward_root)
    assert_rows_equal(
        contributions_df, brute_force.compute_score_contributions(awkward_root), 1e-4
    )


def test_contributions_match_direct_solver_when_events_exceed_task_limit(
    spark, export, monkeypatch
):
    monkeypatch.setattr("seasonlake.operators.least_squares.MAX_TERMS_PER_TASK", 10)
    large_event_matches = [
        match(f"2026a_qm{n}", (n % 23, n % 13, 7), (n % 19, None), n * n % 97, 2 * n)
        for n in range(40)
    ]
    collinear_matches = [
        match(f"2026b_qm{n}", (1, 2), (3, 4), 40, 20) for n in range(3)
    ]
    scoreless_matches = [match(f"2026c_qm{n}", (1, n), (8, 9), 0, 0) for n in range(4)]
    root = export(
        matches=[
            *large_event_matches,
            *collinear_matches,
            *scoreless_matches,
            match("2026small_qm1"),
        ]
    ).root
    assert_rows_equal(
        ratings.team_score_contribution(spark, root),
        brute_force.compute_score_contributions(root),
        1e-4,
    )


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(300_000)
        .filter("id <> 1000")
        .selectExpr("string(id) AS a", "string(id + 1) AS b")
    )
    assert_rows_equal(
        graphs.connected_components(edges_df)
        .groupBy("component")
        .count()
        .select("count"),
        [(1001,), (299_000,)],
    )


def test_partner_distance_has_no_depth_limit(spark, export):
    chained_matches = [match(f"2026a_qm{n}", (n, n + 1), (999,)) for n in range(7, 47)]
    expected = [(f"team{n}", n - 7) for n in range(7, 48)] + [("team999", None)]
    assert_rows_equal(
        networks.partner_distance(spark, export(matches=chained_matches).root), expected
    )


def test_partner_distance_is_null_when_source_team_has_no_matches(spark, export):
    distances_df = networks.partner_distance(
        spark, export(matches=[match("2026a_qm1")]).root
    )
    assert_rows_equal(distances_df, [("team1", None), ("team2", None)])
