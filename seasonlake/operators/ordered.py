"""Skew-aware window calculations over groups that may be too large for one task.

A plain window sends a whole group to one task. This module samples the rows to detect skewed groups and
range-partitions each into consecutive slices by sort key. The window then runs per slice, using a small
amount of state carried over from earlier slices. Sampling affects only load balancing, never the result.
If no group needs splitting, the plan is a plain window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seasonlake.cluster import SavedResult, save_with_metrics, get_shuffle_partitions

# Groups below roughly this row count are never split.
MIN_SLICE_ROWS = 16_000

_SAMPLES_PER_SLICE = 8
_SLICES_PER_PARTITION = 2


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted by ``order`` (ascending, nulls first). The sort key must be unique within a group."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        *,
        sample_by: str | None = None,
        row_count: int | None = None,
    ) -> "OrderedGroups":
        """Sample the rows and split large groups into slices.

        Args:
            sample_by: a nearly unique column of the source table. Sampling on it lets Spark push the
                filter down to the scan, below any shuffle in the plan of ``df``.
            row_count: the number of rows, if known; sampling is skipped when it is small.
        """
        is_small = row_count is not None and row_count <= MIN_SLICE_ROWS
        sample_hash = (
            F.xxhash64(sample_by) if sample_by else F.xxhash64(*group_cols, *order_cols)
        )
        boundaries = (
            None
            if is_small
            else _find_slice_boundaries(df, group_cols, order_cols, sample_hash)
        )
        if boundaries is None or boundaries.count == 0:
            return cls(df, group_cols, order_cols, sliced=False)
        return cls(
            _with_slice_id(df, group_cols, order_cols, boundaries),
            group_cols,
            order_cols,
            sliced=True,
        )

    def with_sums(
        self, value: Column, *, before: str, total: str | None = None
    ) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows as ``before``, and optionally its ``total``."""
        if self.sliced:
            df = self.rows.join(
                F.broadcast(self._other_slices(value)), [*self.group, "_slice"], "left"
            )
        else:
            df = self.rows.withColumns({"_earlier": F.lit(0), "_elsewhere": F.lit(0)})

        def sum_with_offset(frame_end: int, offset_col: str) -> Column:
            slice_sum = F.sum(value).over(
                self._window().rowsBetween(Window.unboundedPreceding, frame_end)
            )
            return F.zeroifnull(slice_sum) + F.zeroifnull(offset_col)

        sums = {before: sum_with_offset(-1, "_earlier")}
        if total:
            sums[total] = sum_with_offset(Window.unboundedFollowing, "_elsewhere")
        return df.withColumns(sums).drop(
            "_slice", "_slice_end", "_last_slice", "_earlier", "_elsewhere"
        )

    def with_recent(self, lookback: int, **aggregates: Column) -> DataFrame:
        """Add rolling aggregates over the last ``lookback`` rows with a strictly earlier time.

        The time is the first ``order`` column and must not be null. Rows with the same time are excluded
        from each other's aggregates, so they all get the values of the first such row.
        """
        df = self.rows.withColumn("_lent", F.lit(False))
        if self.sliced:
            df = df.unionByName(
                self._slice_tails(lookback).withColumn("_lent", F.lit(True))
            )
        window, time_col = self._window(), self.order[0]
        rolling_aggs = (
            agg.over(window.rowsBetween(-lookback, -1)).alias(name)
            for name, agg in aggregates.items()
        )
        is_new_time = ~F.lag(time_col).over(window).eqNullSafe(F.col(time_col))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            df.withColumn("_recent", F.when(is_new_time, F.struct(*rolling_aggs)))
            .withColumn(
                "_recent", F.last("_recent", ignorenulls=True).over(running_window)
            )
            .filter("NOT _lent")
            .select("*", "_recent.*")
            .drop("_slice", "_slice_end", "_last_slice", "_lent", "_recent")
        )

    def _window(self) -> WindowSpec:
        partition_cols = [*self.group, "_slice"] if self.sliced else self.group
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _other_slices(self, value: Column) -> DataFrame:
        """Sum ``value`` over each slice's preceding slices and all its other slices. At most one row per slice."""
        sums_df = (
            self.rows.filter("_last_slice > 0")
            .groupBy(*self.group, "_slice")
            .agg(F.sum(value).alias("_own"))
        )
        group_window = Window.partitionBy(*self.group)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return sums_df.select(
            *self.group,
            "_slice",
            F.sum("_own").over(preceding_window).alias("_earlier"),
            (F.sum("_own").over(group_window) - F.zeroifnull("_own")).alias(
                "_elsewhere"
            ),
        )

    def _slice_tails(self, lookback: int) -> DataFrame:
        """Replicate each slice's trailing rows into the later slices, whose windows may need them.

        A boundary can split rows with the same time, so include the last rows both at and before that time.
        """
        at_boundary = F.col(self.order[0]) == F.col("_slice_end")
        latest_first = Window.partitionBy(*self.group, "_slice", at_boundary).orderBy(
            *map(F.desc, self.order)
        )
        later_slices = F.expr(
            "CASE WHEN _slice < _last_slice THEN sequence(_slice + 1, _last_slice) END"
        )
        return (
            self.rows.filter("_last_slice > 0")
            .withColumn("_from_end", F.row_number().over(latest_first))
            .filter(F.col("_from_end") <= lookback)
            .withColumn("_slice", F.explode(later_slices))
            .drop("_from_end")
        )


def _find_slice_boundaries(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sample_hash: Column,
) -> SavedResult | None:
    """Return ``_cuts`` for each large group: the ascending sort keys at which a new slice begins."""
    sort_keys_df = df.select(
        *group_cols, F.struct(*order_cols).alias("place"), sample_hash.alias("draw")
    )
    sample_modulus = max(1, MIN_SLICE_ROWS // _SAMPLES_PER_SLICE)
    sample = save_with_metrics(sort_keys_df.filter(F.col("draw") % sample_modulus == 0))
    if sample.count < _SAMPLES_PER_SLICE:
        return None
    target_sample_size = (
        _SAMPLES_PER_SLICE
        * _SLICES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    downsample_modulus = sample_modulus * math.ceil(sample.count / target_sample_size)
    # Downsampling only controls the expected size; the limit caps the sample, and so the broadcast boundaries.
    downsampled_df = sample.rows.filter(F.col("draw") % downsample_modulus == 0).limit(
        2 * target_sample_size
    )
    boundaries_sql = f"filter(sort_array(collect_list(place)), (_, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0)"
    boundaries_df = (
        downsampled_df.groupBy(*group_cols)
        .agg(F.expr(boundaries_sql).alias("_cuts"))
        .filter("size(_cuts) > 0")
    )
    return save_with_metrics(boundaries_df, most=F.max(F.size("_cuts")))


def _with_slice_id(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    boundaries: SavedResult,
) -> DataFrame:
    """Assign slice IDs by binary search over each group's boundaries, unrolled to stay in whole-stage codegen."""
    sort_key = F.struct(*order_cols)
    slice_id = F.col("_slice")
    df = df.join(F.broadcast(boundaries.rows), list(group_cols), "left").withColumn(
        "_slice", F.lit(0)
    )
    for bit in reversed(range(boundaries.metrics["most"].bit_length())):
        candidate_id = slice_id + (1 << bit)
        reaches_boundary = F.try_element_at("_cuts", candidate_id) <= sort_key
        df = df.withColumn(
            "_slice", F.when(reaches_boundary, candidate_id).otherwise(slice_id)
        )
    slice_metadata = {
        "_slice_end": F.get("_cuts", slice_id)[order_cols[0]],
        "_last_slice": F.array_size("_cuts"),
    }
    return df.withColumns(slice_metadata).drop("_cuts")
