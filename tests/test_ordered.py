"""Compare sliced windows with standard Spark windows on skewed data where one key holds half the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seasonlake.operators.ordered import OrderedGroups
from seasonlake.operators.ranks import build_rank_table
from tests.compare import assert_rows_equal, rows_of

NUM_ROWS = 3000


@pytest.fixture(
    params=[1, 3, 40, 100_000], ids=lambda cardinality: f"{cardinality} moments"
)
def rows(request, spark, as_if_huge):
    """Build skewed rows. When `moment` has low cardinality, slice boundaries fall inside long runs of ties."""
    return spark.range(NUM_ROWS).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 61) END AS team",
        f"pmod(hash(id), {request.param}) AS moment",
        "id",
        "nullif(id % 11, 3) AS score",
    )


def test_skewed_group_is_split_into_slices(rows):
    slice_counts_df = (
        OrderedGroups.of(rows, ["team"], ["moment", "id"])
        .rows.groupBy("team", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 6


def test_uniform_groups_are_not_sliced(spark):
    uniform_df = spark.range(200_000).selectExpr("id % 1000 AS team", "id")
    assert not OrderedGroups.of(uniform_df, ["team"], ["id"]).sliced


def test_sums_match_standard_window(rows):
    team_window = Window.partitionBy("team")
    preceding_window = team_window.orderBy("moment", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        *(
            F.zeroifnull(F.sum("score").over(window))
            for window in (preceding_window, team_window)
        ),
    )
    groups = OrderedGroups.of(rows, ["team"], ["moment", "id"])
    assert_rows_equal(
        groups.with_sums(F.col("score"), before="before", total="total"),
        rows_of(expected_df),
    )


def test_with_recent_includes_only_strictly_earlier_rows(rows):
    sorted_rows = sorted(rows_of(rows.select("moment", "id", "team")))
    expected = [
        (
            row_id,
            [
                other_id
                for other_ts, other_id, other_team in sorted_rows
                if other_team == team and other_ts < ts
            ][-3:],
        )
        for ts, row_id, team in sorted_rows
    ]
    recent_df = OrderedGroups.of(rows, ["team"], ["moment", "id"]).with_recent(
        3, ids=F.collect_list("id")
    )
    assert_rows_equal(recent_df.select("id", "ids"), expected)


def test_ranks_match_standard_window(rows):
    window = Window.partitionBy("team").orderBy("moment")
    expected_df = rows.select(
        "team", "moment", F.rank().over(window), 100 * F.percent_rank().over(window)
    )
    assert_rows_equal(
        build_rank_table(rows, ["team"], ["moment"]), rows_of(expected_df.distinct())
    )
