"""Compute the data for individual charts: aggregated bar charts and row-level point charts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from seasonlake.cluster import save_with_metrics
from seasonlake.functions.bins import bin_start, nice_bin_width
from seasonlake.functions.selections import any_of
from seasonlake.operators.ordered import OrderedGroups

AGGREGATES = ("count", "sum", "avg", "min", "max")


@dataclass(frozen=True)
class BarChart:
    """Bar chart spec: ``aggregate`` of ``measured``, grouped by ``field`` (or its bins) and optionally by ``stack``.

    ``order`` is 1 to rank bars by ascending height, -1 by descending height, or None to skip ranking.
    """

    chart: int
    name: str | None
    condition: Column
    field: str
    aggregate: str = "count"
    measured: str | None = None
    stack: str | None = None
    binned: bool = False
    step: float | None = None
    order: int | None = None


@dataclass(frozen=True)
class Points:
    """Spec for a chart with one point per row. ``channels`` maps any of x1, x2, y1, y2 and stroke to column names."""

    chart: int
    name: str | None
    condition: Column
    mark: str
    channels: Mapping[str, str]
    series: str | None
    sort: str | None
    tips: Mapping[str, str]


def compute_bar_data(df: DataFrame, charts: Sequence[BarChart]) -> DataFrame:
    """Compute the row count ``n``, ``measure``, bar ``height`` and rank per chart, bar ``value`` and ``stack``.

    All charts share one scan and one shuffle of the input, plus an extra scan if bin widths must be inferred.
    The rank is returned as ``position``; bars of equal height get the same rank.
    """
    widths = _bin_widths(df, charts)

    def build_segment(chart: BarChart) -> Column:
        width = widths.get(chart.chart)
        columns = {
            "chart": F.lit(chart.chart),
            "value": (
                bin_start(df[chart.field], width) if width else df[chart.field]
            ).cast("string"),
            "stack": _column_or_null(df, chart.stack).cast("string"),
            "amount": _column_or_null(df, chart.measured).cast("double"),
        }
        return F.when(chart.condition, _named_struct(columns))

    def select_by_chart(value_fn) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("chart") == chart.chart, value_fn(chart))
                for chart in charts
            )
        )

    measure = select_by_chart(
        lambda chart: F.expr(
            f"{chart.aggregate}({'amount' if chart.measured else '*'})"
        )
    )
    segments = save_with_metrics(
        df.filter(any_of(chart.condition for chart in charts))
        .select(F.inline(F.array(*map(build_segment, charts))))
        .filter("chart IS NOT NULL")
        .groupBy("chart", "value", "stack")
        .agg(F.count("*").alias("n"), measure.cast("double").alias("measure"))
        .withColumn("bar", F.struct("chart", "value"))
    )
    heights_df = segments.rows.groupBy("chart", "bar").agg(
        F.sum("measure").alias("height")
    )
    direction = select_by_chart(lambda chart: F.lit(chart.order).cast("int"))
    bars_df = heights_df.withColumn(
        "level", F.coalesce(direction * F.col("height"), F.lit(float("inf")))
    )
    level_counts_df = (
        bars_df.filter(direction.isNotNull()).groupBy("chart", "level").count()
    )
    ordered_groups = OrderedGroups.of(
        level_counts_df, ["chart"], ["level"], row_count=segments.count
    )
    ranked_df = ordered_groups.with_sums(F.col("count"), before="ahead")
    return segments.rows.join(
        bars_df.join(ranked_df, ["chart", "level"], "left"), ["chart", "bar"]
    ).select(
        "chart",
        select_by_chart(lambda chart: F.lit(chart.name).cast("string")).alias("name"),
        select_by_chart(lambda chart: F.lit(chart.field)).alias("field"),
        "value",
        select_by_chart(
            lambda chart: F.lit(widths.get(chart.chart)).cast("double")
        ).alias("bin_width"),
        "stack",
        "n",
        "measure",
        "height",
        (F.col("ahead") + 1).alias("position"),
    )


def compute_point_data(df: DataFrame, chart: Points) -> DataFrame:
    """Return each plotted row's ``series``, 1-based ``point`` index in that series, channels and tooltips (``tips``).

    Numeric channels are returned as doubles and all others as string labels. Points are ordered by the ``sort``
    column (nulls last), then by the channels.
    """

    def cast_channel(name: str, data_type: str) -> Column:
        column = chart.channels.get(name)
        is_numeric = column is not None and isinstance(
            df.schema[column].dataType, NumericType
        )
        return _column_or_null(
            df, column if is_numeric == (data_type == "double") else None
        ).cast(data_type)

    channel_columns = {
        name: cast_channel(name, "double") for name in ("x1", "x2", "y1", "y2")
    } | {
        "x_label": cast_channel("x1", "string"),
        "y_label": cast_channel("y1", "string"),
        "stroke_label": cast_channel("stroke", "string"),
        "stroke_value": cast_channel("stroke", "double"),
        "tips": F.to_json(
            _named_struct({label: df[column] for label, column in chart.tips.items()})
        ),
    }
    series = _column_or_null(df, chart.series).cast("string")
    sort_key = df[chart.sort] if chart.sort else F.lit(0)
    points = save_with_metrics(
        df.filter(chart.condition).select(
            _named_struct({"name": series}).alias("series"),
            _named_struct(
                {"is_last": sort_key.isNull(), "sort": sort_key, **channel_columns}
            ).alias("place"),
            F.monotonically_increasing_id().alias("tie"),
        )
    )
    ordered_groups = OrderedGroups.of(
        points.rows, ["series"], ["place", "tie"], row_count=points.count
    )
    return ordered_groups.with_sums(F.lit(1), before="earlier").select(
        F.lit(chart.chart).alias("chart"),
        F.lit(chart.name).cast("string").alias("name"),
        F.lit(chart.mark).alias("mark"),
        F.col("series.name").alias("series"),
        F.expr("int(earlier + 1) AS point"),
        *(f"place.{name}" for name in channel_columns),
    )


def _column_or_null(df: DataFrame, name: str | None) -> Column:
    return F.lit(None) if name is None else df[name]


def _named_struct(columns: Mapping[str, Column]) -> Column:
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def _bin_widths(df: DataFrame, charts: Sequence[BarChart]) -> dict[int, float]:
    """Return each binned chart's bin width: its ``step``, or one inferred from the column's unfiltered range."""
    auto_fields = sorted(
        {chart.field for chart in charts if chart.binned and not chart.step}
    )
    ranges = (
        df.select(*(F.array(F.min(name), F.max(name)) for name in auto_fields)).first()
        if auto_fields
        else ()
    )
    auto_widths = {
        name: nice_bin_width(
            low, high, whole=isinstance(df.schema[name].dataType, IntegralType)
        )
        for name, (low, high) in zip(auto_fields, ranges)
    }
    return {
        chart.chart: chart.step or auto_widths[chart.field]
        for chart in charts
        if chart.binned
    }
