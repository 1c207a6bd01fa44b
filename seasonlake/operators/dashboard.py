"""Compute the data for a declarative dashboard spec. Rendering is left to the caller.

A spec uses the data-related subset of the vgplot JSON format:

- ``params`` declares selections: ``{"select": "crossfilter" | "intersect" | "union", "include": [...]}``;
- ``vconcat`` and ``hconcat`` nest panels;
- a ``plot`` panel lists marks, each with ``data: {from, filterBy}`` and channels, and controls such as
  ``{select: intervalX, as: $brush}`` or ``toggleX``;
- a mark is aggregated if one axis is, as in ``y: {count: null}`` or ``y: {avg: score}``. Its other axis names a column
  or a ``{bin: score}``, a colour may name a column to stack by, and ``sort: {x: -y}`` sorts by descending height;
- any other mark plots individual rows. ``z`` names the series column, and ``sort`` the sort column within a series;
- an ``input`` panel (a ``menu``, ``slider`` or ``search`` box) sets a selection on its ``column``. A menu with a
  ``from`` table also produces a chart with the row count of each option.

Styling keys are ignored. A mark or channel that requires any other data raises an error.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from seasonlake.functions.selections import (
    Selection,
    all_of,
    any_of,
    contains_text,
    in_values,
    in_range,
)
from seasonlake.operators.charts import (
    AGGREGATES,
    BarChart,
    Points,
    compute_bar_data,
    compute_point_data,
)

_MARKS = (
    "barX",
    "barY",
    "rectX",
    "rectY",
    "line",
    "lineX",
    "lineY",
    "dot",
    "link",
    "arrow",
)
_PLOT_CONTROLS = ("intervalX", "intervalY", "toggleX", "toggleY")
_INPUT_CONTROLS = ("menu", "slider", "search")


@dataclass(frozen=True)
class Chart:
    """A single mark, or the options of a menu. Charts are numbered from 1 in spec order."""

    number: int
    name: str | None
    panel: int
    mark: str
    source: str
    table: DataFrame
    filter_by: str | None
    channels: Mapping[str, Any]

    def options(self, channel: str) -> Mapping[str, Any]:
        value = self.channels.get(channel)
        return value if isinstance(value, Mapping) else {}

    def column(self, channel: str) -> str:
        return self._checked(
            channel, self.options(channel).get("bin", self.channels.get(channel))
        )

    def request(self, condition: Column) -> BarChart | Points:
        """Build a ``BarChart`` spec if either axis is aggregated, otherwise a ``Points`` spec."""
        for group_axis, measure_axis in (("x", "y"), ("y", "x")):
            if self.options(measure_axis).keys() & AGGREGATES:
                return self._bars(condition, group_axis, measure_axis)
        return self._points(condition)

    def _bars(self, condition: Column, group_axis: str, measure_axis: str) -> BarChart:
        stack_columns = self._columns_of("z", "fill", "stroke")
        sort = self.channels.get("sort")
        order = {measure_axis: 1, f"-{measure_axis}": -1}.get(
            str(self.options("sort").get(group_axis))
        )
        self._refuse(
            "sort", unless=sort is None or (order is not None and len(sort) == 1)
        )
        self._refuse(
            group_axis, unless=self.options(group_axis).keys() <= {"bin", "step"}
        )
        self._refuse(measure_axis, unless=len(self.options(measure_axis)) == 1)
        self._refuse("fill", unless=len(set(stack_columns)) <= 1)
        self._refuse_others("x", "y", "z", "fill", "stroke", "sort")
        ((aggregate, measure_column),) = self.options(measure_axis).items()
        return BarChart(
            self.number,
            self.name,
            condition,
            field=self.column(group_axis),
            aggregate=aggregate,
            measured=(
                None
                if aggregate == "count"
                else self._checked(measure_axis, measure_column)
            ),
            stack=next(iter(stack_columns), None),
            binned="bin" in self.options(group_axis),
            step=self.options(group_axis).get("step"),
            order=order,
        )

    def _points(self, condition: Column) -> Points:
        aliases = {"x": "x1", "y": "y1", "x1": "x1", "y1": "y1", "x2": "x2", "y2": "y2"}
        coords = {
            aliases[name]: self._checked(name, value)
            for name, value in self.channels.items()
            if name in aliases
        }
        for endpoint in coords.keys() & {"x2", "y2"}:
            self._refuse(
                endpoint,
                unless=isinstance(
                    self.table.schema[coords[endpoint]].dataType, NumericType
                ),
            )
        colours = self._columns_of("stroke", "fill")
        self._refuse("fill", unless=len(set(colours)) <= 1)
        self._refuse_others(
            *aliases, "z", "stroke", "fill", "sort", "title", "channels"
        )
        tooltips = {
            label: self._checked(label, column)
            for label, column in self.options("channels").items()
        }
        return Points(
            self.number,
            self.name,
            condition,
            self.mark,
            channels=coords | {"stroke": column for column in colours},
            series=(
                self._checked("z", self.channels["z"])
                if "z" in self.channels
                else self._implied_series(colours)
            ),
            sort=(
                self._checked("sort", self.channels["sort"])
                if "sort" in self.channels
                else None
            ),
            tips=tooltips | {"title": column for column in self._columns_of("title")},
        )

    def _implied_series(self, colours: list[str]) -> str | None:
        """Return the default series column: the colour column for lines, or the title column for other marks."""
        return next(
            iter(
                colours if self.mark.startswith("line") else self._columns_of("title")
            ),
            None,
        )

    def _columns_of(self, *channels: str) -> list[str]:
        """Return the columns referenced by the given channels. Other strings are constants, such as a colour."""
        return [
            self.channels[channel]
            for channel in channels
            if self.channels.get(channel) in self.table.columns
        ]

    def _checked(self, channel: str, column: Any) -> str:
        if column not in self.table.columns:
            raise ValueError(
                f"The {channel} channel of chart {self.number} names no column of {self.source}: {column}"
            )
        return column

    def _refuse(self, channel: str, *, unless: bool) -> None:
        if not unless:
            value = self.channels.get(channel)
            raise ValueError(
                f"The {channel} channel of chart {self.number} is not supported: {value}"
            )

    def _refuse_others(self, *supported_channels: str) -> None:
        for channel in self.channels.keys() - {*supported_channels}:
            self._refuse(
                channel,
                unless=not self._columns_of(channel) and not self.options(channel),
            )
        for channel in ("z", "fill", "stroke", "title"):
            self._refuse(channel, unless=not self.options(channel))


@dataclass(frozen=True)
class Control:
    """An interactive control that contributes a filter predicate to a named selection."""

    panel: int
    kind: str
    column: str
    selection: str
    initial: Any

    def predicate(self, choices: Mapping[str, Any], df: DataFrame) -> Selection:
        choice = choices.get(self.column, self.initial)
        if choice is None:
            return None
        if self.kind == "search":
            return contains_text([self.column], choice)
        values = list(choice) if isinstance(choice, list | tuple) else [choice]
        if self.kind in ("intervalX", "intervalY", "slider"):
            return in_range(self.column, values[:1] + values[-1:])
        if isinstance(df.schema[self.column].dataType, ArrayType) and values:
            return F.arrays_overlap(self.column, F.lit(values))
        return in_values(self.column, values)


class Dashboard:
    """A dashboard built from a spec over the session's tables. ``choices`` maps column names to control values."""

    def __init__(
        self,
        spark: SparkSession,
        description: Mapping,
        choices: Mapping[str, Any] | None = None,
    ):
        self._spark = spark
        self._selections = {
            f"${name}": rule for name, rule in description.get("params", {}).items()
        }
        self._choices = choices or {}
        self.charts: list[Chart] = []
        self.controls: list[Control] = []
        for panel_index, panel in enumerate(_iter_panels(description)):
            (self._add_plot if "plot" in panel else self._add_input)(panel_index, panel)
        unknown_columns = set(self._choices) - {
            control.column for control in self.controls
        }
        if unknown_columns:
            raise ValueError(
                f"No control selects on {', '.join(sorted(unknown_columns))}."
            )
        if not self.charts:
            raise ValueError("The description has no chart.")
        requests = [chart.request(self._condition(chart)) for chart in self.charts]
        self.bars = [request for request in requests if isinstance(request, BarChart)]
        self.points = [request for request in requests if isinstance(request, Points)]

    def data(self) -> DataFrame:
        """Return the data for all charts, with the columns of ``compute_bar_data``, ``compute_point_data`` or both."""
        by_source: dict[str, list[BarChart]] = {}
        for bar_chart in self.bars:
            by_source.setdefault(self.charts[bar_chart.chart - 1].source, []).append(
                bar_chart
            )
        chart_dfs = [
            compute_bar_data(self._spark.table(source), charts)
            for source, charts in by_source.items()
        ]
        chart_dfs += [
            compute_point_data(self.charts[points.chart - 1].table, points)
            for points in self.points
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), chart_dfs
        )

    def _add_plot(self, panel_index: int, plot: Mapping) -> None:
        chart = None
        for item in plot["plot"]:
            if isinstance(item.get("data"), Mapping):
                chart = self._add_chart(plot.get("name"), panel_index, item)
            elif "as" in item:
                kind = item.get("select")
                if kind not in _PLOT_CONTROLS or chart is None:
                    raise ValueError(
                        f"A plot's control must be one of {_PLOT_CONTROLS} and follow a mark: {item}"
                    )
                column = chart.column(kind[-1].lower())
                self.controls.append(
                    Control(panel_index, kind, column, item["as"], item.get("value"))
                )
            elif "mark" in item:
                raise ValueError(f"A mark must name the table that it draws: {item}")

    def _add_input(self, panel_index: int, spec: Mapping) -> None:
        if spec["input"] not in _INPUT_CONTROLS:
            raise ValueError(f"An input must be one of {_INPUT_CONTROLS}: {spec}")
        if spec["input"] == "menu" and "from" in spec:
            self._add_chart(
                spec.get("name"),
                panel_index,
                {"data": spec, "x": spec["column"], "y": {"count": None}},
            )
        self.controls.append(
            Control(
                panel_index,
                spec["input"],
                spec["column"],
                spec["as"],
                spec.get("value"),
            )
        )

    def _add_chart(self, name: str | None, panel_index: int, spec: Mapping) -> Chart:
        number = len(self.charts) + 1
        channels = dict(spec)
        mark = channels.pop("mark", "barY")
        data = channels.pop("data")
        if mark not in _MARKS:
            raise ValueError(
                f"The mark of chart {number} is not supported: {mark}. Use one of {_MARKS}."
            )
        df = self._spark.table(data["from"])
        self.charts.append(
            Chart(
                number,
                name,
                panel_index,
                mark,
                data["from"],
                df,
                data.get("filterBy"),
                channels,
            )
        )
        return self.charts[-1]

    def _condition(self, chart: Chart) -> Column:
        selection_names = set()
        pending = [chart.filter_by]
        while pending:
            selection_names.add(selection := pending.pop())
            included = self._selections.get(selection, {}).get("include", [])
            pending += {
                *([included] if isinstance(included, str) else included)
            } - selection_names
        selection_type = self._selections.get(chart.filter_by, {}).get("select")
        excluded_panel = chart.panel if selection_type == "crossfilter" else None
        return (any_of if selection_type == "union" else all_of)(
            control.predicate(self._choices, chart.table)
            for control in self.controls
            if control.selection in selection_names and control.panel != excluded_panel
        )


def parse_dashboard_spec(
    text: str, variables: Mapping[str, Any] | None = None
) -> Mapping:
    """Substitute ``{{name}}`` placeholders, then parse the spec as JSON or YAML (which requires PyYAML)."""
    for name, value in (variables or {}).items():
        text = text.replace(f"{{{{{name}}}}}", str(value))
    if text.lstrip().startswith("{"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "The description is not JSON, and reading YAML needs the PyYAML package."
        ) from error
    return yaml.safe_load(text)


def _iter_panels(node: Mapping) -> Iterator[Mapping]:
    if "plot" in node or "input" in node:
        yield node
    for child in (*node.get("vconcat", ()), *node.get("hconcat", ())):
        yield from _iter_panels(child)
