"""Test that team record queries scale their partition count with input size without changing results."""

import pytest
from pyspark.sql import functions as F

from seasonlake.operators import alliances
from seasonlake.plans import team_records, team_records_sql
from seasonlake.schemas import MATCHES
from tests.builders import match
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of


@pytest.fixture
def split_plan(spark, export, monkeypatch, capsys):
    """Provide a helper that asserts results are unchanged at two matches per task and returns that plan and partition count."""
    num_partitions = spark.sparkContext.defaultParallelism + 7
    matches = [
        match(f"2026{'abc'[n % 3]}_qm{n}", (n % 4, 9, 9), (n % 5, 3, None), n % 3, 1)
        for n in range(num_partitions)
    ]
    root = export(matches=matches * 2).root

    def explain(query) -> tuple[str, int]:
        expected = rows_of(query(spark, root))
        monkeypatch.setattr("seasonlake.operators.alliances.MATCHES_PER_TASK", 2)
        repartitioned_df = query(spark, root)
        repartitioned_df.explain("formatted")
        assert_rows_equal(repartitioned_df, expected)
        return capsys.readouterr().out, num_partitions

    return explain


def test_partner_pairing_and_counting_use_bounded_partition_sizes(split_plan):
    plan, num_partitions = split_plan(team_records.top_alliance_partners)
    assert plan.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2


def test_season_record_aggregation_uses_bounded_partition_sizes(split_plan):
    plan, num_partitions = split_plan(team_records.team_season_records)
    assert plan.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2


def test_opponent_pairing_and_counting_use_bounded_partition_sizes(split_plan):
    plan, num_partitions = split_plan(team_records.head_to_head_records)
    assert plan.count(f", {num_partitions}), REPARTITION_BY_NUM") == 2


def test_season_records_do_not_use_default_shuffle_partitions(split_plan):
    plan, _ = split_plan(team_records.team_season_records)
    assert "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize("name", ["team_season_records", "team_career_summary"])
def test_event_split_across_partitions_is_counted_once(
    spark, awkward_root, as_if_huge, monkeypatch, name
):
    monkeypatch.setattr(alliances, "MATCHES_PER_TASK", 40)
    records_df = getattr(team_records, name)(spark, awkward_root)
    assert_matches_sql(
        records_df, getattr(team_records_sql, name.upper()), awkward_root
    )


@pytest.mark.parametrize("large_event", ["2026a", None])
def test_only_large_events_are_split_into_partial_aggregates(
    export, monkeypatch, large_event
):
    monkeypatch.setattr(alliances, "MATCHES_PER_TASK", 200)
    large_event_matches = [
        match(f"2026a_qm{n}", event_key=large_event) for n in range(200)
    ]
    small_event_matches = [match(f"2025b_qm{n}") for n in range(5)]
    matches_df = export(matches=(large_event_matches + small_event_matches) * 2).read(
        MATCHES
    )
    aggregates = (
        alliances.aggregate_by_event(matches_df, F.count("*").alias("played"))
        .filter("team = 'team1'")
        .collect()
    )
    partial_counts = [row.played for row in aggregates if row.event_key == large_event]
    assert sum(partial_counts) == 200 and max(partial_counts) <= 20
    assert [row.played for row in aggregates if row.event_key == "2025b"] == [5]


@pytest.mark.parametrize(("count", "tasks"), [(150, 150), (500, 200), (2000, 2000)])
def test_shuffle_partition_count_is_capped_unless_partitions_grow_too_large(
    export, monkeypatch, capsys, count, tasks
):
    monkeypatch.setattr(alliances, "MATCHES_PER_TASK", 1)
    matches_df = export(matches=[match(f"2026a_qm{n}") for n in range(count)]).read(
        MATCHES
    )
    alliances.appearances(matches_df).explain("formatted")
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
