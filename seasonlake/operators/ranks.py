"""Exact ranks and percentiles without sorting the input rows.

Rows with equal values share a rank, so ranks can be computed from a running sum of the counts per distinct value.
The input rows only need to be joined to the resulting lookup table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import save_with_metrics
from seasonlake.operators.ordered import OrderedGroups


def build_rank_table(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Build a rank lookup table with one row per distinct join key (``group_cols`` plus ``order_cols``).

    ``rank`` is 1 plus the number of the group's rows that sort strictly before the value, and
    ``percentile`` is SQL's ``percent_rank`` scaled to 0-100. The table is broadcast if its measured size allows.
    """
    frequencies = save_with_metrics(df.groupBy(*group_cols, *order_cols).count())
    ordered_counts = OrderedGroups.of(
        frequencies.rows, group_cols, order_cols, row_count=frequencies.count
    )
    ranks_df = ordered_counts.with_sums(
        F.col("count"), before="below", total="size"
    ).selectExpr(
        *group_cols,
        *order_cols,
        "below + 1 AS rank",
        "100D * below / greatest(size - 1, 1) AS percentile"
    )
    return F.broadcast(ranks_df) if frequencies.fits_broadcast else ranks_df
