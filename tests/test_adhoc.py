"""Tests for the catalog, user-supplied SQL and dashboard specs."""

import pytest
from pyspark.sql import functions as F

from seasonlake.operators.dashboard import Dashboard, parse_dashboard_spec
from seasonlake.plans import adhoc
from seasonlake.schemas import MATCHES, STORED_TABLES
from seasonlake.sources import catalog, scripts
from tests.builders import event, match, read_export, team
from tests.compare import assert_rows_equal


def test_catalog_lists_all_columns_of_published_views(spark, awkward_root):
    spark.range(3).createOrReplaceTempView("events")
    expected = [
        ("event_types", "event_type", 1, "int", 8),
        ("event_types", "label", 2, "string", 8),
    ] + [
        (
            table.name,
            field.name,
            position,
            field.dataType.simpleString(),
            len(read_export(awkward_root, table.name)),
        )
        for table in STORED_TABLES
        for position, field in enumerate(table.schema, start=1)
    ]
    for _ in range(2):
        catalog_df = adhoc.publish_catalog(spark, awkward_root)
        assert_rows_equal(
            catalog_df.filter("length(description) > 0").drop("description"), expected
        )
    assert spark.table("events").count() == 3


def test_only_optional_tables_may_be_missing(export):
    views = catalog.publish_views(export(matches=[], events=[], teams=[]))
    assert set(views) == {"matches", "events", "teams", "event_types"}
    with pytest.raises(FileNotFoundError, match="teams"):
        catalog.publish_views(export(matches=[], events=[]))


def test_published_views_reflect_later_loads_in_other_sessions(spark, lake, export):
    lake.import_from(
        export(matches=[match("2024a_qm1")], events=[event("2024a")], teams=[team(1)]),
        STORED_TABLES,
    )
    catalog.publish_views(lake, "league")
    batch_df = (
        export(matches=[match("2025a_qm1")])
        .read(MATCHES)
        .withColumn("origin", F.lit("reload"))
    )
    lake.replace_seasons(MATCHES, batch_df)
    result_df = spark.newSession().sql("SELECT year, origin FROM league.matches")
    assert_rows_equal(result_df, [(2024, None), (2025, "reload")])


def test_parameter_binding_prevents_sql_injection(spark, export):
    # The SQL injection payloads are synthetic test data.
    nickname = "x' OR '1' = '1' -- \\ ${user.name} :other"
    root = export(teams=[team(1, nickname=nickname), team(2, nickname="x")]).root

    def run_query(**parameters):
        statement = "SELECT key FROM IDENTIFIER(:source) WHERE nickname = :nickname"
        return adhoc.sql_parameterized(
            spark, root, statement=statement, parameters=parameters
        )

    assert_rows_equal(run_query(source="lake_teams", nickname=nickname), [("team1",)])
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        run_query(source="lake_teams UNION SELECT 1", nickname="x")
    for incomplete_parameters in ({"source": "lake_teams"}, {"nickname": "x"}, {}):
        with pytest.raises(catalog.MissingParameterError):
            run_query(**incomplete_parameters)


def make_count_plot(x, control: str, filter_by="$all", target_selection="$all") -> dict:
    mark = {
        "mark": "barY",
        "data": {"from": "games", "filterBy": filter_by},
        "x": x,
        "y": {"count": None},
    }
    return {"plot": [mark, {"select": control, "as": target_selection}], "width": 300}


@pytest.fixture
def dashboard(spark):
    """Return a factory that builds a dashboard over four games with the given selection rule."""
    games = [
        (2025, "qm", 5, 0.0),
        (2026, "qm", 15, 0.26),
        (2026, "f", 25, 0.5),
        (2026, None, 26, 1.0),
    ]
    spark.createDataFrame(
        games, "year int, level string, score int, share double"
    ).createOrReplaceTempView("games")
    panels = [
        {
            "input": "menu",
            "from": "games",
            "column": "year",
            "as": "$all",
            "value": 2026,
        },
        {
            "hconcat": [
                make_count_plot({"bin": "score", "step": 10}, "intervalX"),
                make_count_plot("level", "toggleX"),
            ]
        },
    ]

    def make_dashboard(rule: dict, *extra_panels: dict, **selected_values) -> Dashboard:
        return Dashboard(
            spark,
            {"params": {"all": rule}, "vconcat": [*panels, *extra_panels]},
            selected_values,
        )

    return make_dashboard


@pytest.mark.parametrize(
    ("rule", "scores", "levels"),
    [
        ("crossfilter", {"10": 1}, {"f": 1, None: 1}),
        ("intersect", {}, {}),
        ("union", {"0": 1, "10": 1, "20": 2}, {"qm": 2, "f": 1, None: 1}),
    ],
)
def test_selections_combine_using_configured_rule(dashboard, rule, scores, levels):
    counts_df = dashboard({"select": rule}, score=(20, 30), level="qm").data()
    counts_by_chart = enumerate([{"2025": 1, "2026": 3}, scores, levels], start=1)
    expected = [
        (chart, value, n)
        for chart, value_counts in counts_by_chart
        for value, n in value_counts.items()
    ]
    assert_rows_equal(counts_df.select("chart", "value", "n"), expected)


def test_bin_width_is_derived_from_unfiltered_column(dashboard):
    counts_df = dashboard(
        {"select": "crossfilter"}, make_count_plot({"bin": "share"}, "intervalX")
    ).data()
    share_bins_df = counts_df.filter("field = 'share'").select("value", "bin_width")
    assert_rows_equal(share_bins_df, [("0.25", 0.05), ("0.5", 0.05), ("1.0", 0.05)])


def test_line_chart_is_filtered_by_included_selections(dashboard):
    line = {
        "mark": "line",
        "data": {"from": "games", "filterBy": "$all"},
        "x": "score",
        "y": "year",
        "stroke": "red",
    }
    search = {"input": "search", "column": "level", "as": "$typed"}
    charts = dashboard(
        {"include": ["$typed"]}, {"plot": [line]}, search, year=None, level="q"
    )
    assert_rows_equal(charts.data().filter("chart = 4"), [])
    charts = dashboard(
        {"include": ["$typed"]}, {"plot": [line]}, search, year=None, level="qm"
    )
    assert_rows_equal(
        charts.data().filter("chart = 4").select("point", "y1", "x1"),
        [(1, 2025.0, 5.0), (2, 2026.0, 15.0)],
    )


@pytest.mark.parametrize(
    "text",
    ['{"from": "{{view}}", "value": {{year}}}', "from: '{{view}}'\nvalue: {{year}}"],
)
def test_parses_json_and_yaml_specs_with_placeholders(text):
    assert parse_dashboard_spec(text, {"view": "games", "year": 2026}) == {
        "from": "games",
        "value": 2026,
    }


def test_invalid_dashboard_config_raises(dashboard):
    with pytest.raises(ValueError, match="No control selects on share"):
        dashboard({}, share=(0, 1))
    with pytest.raises(ValueError, match="lasso"):
        dashboard({}, make_count_plot("level", "lasso"))


def make_dashboard_spec(*marks: dict) -> dict:
    return {
        "vconcat": [{"plot": [{"data": {"from": "few"}, **mark}]} for mark in marks]
    }


@pytest.fixture
def charts_of(spark, export):
    """Return a function that queries chart data from a three-match view created by a two-statement script."""
    root = export(
        matches=[
            match("2026a_qm1"),
            match("2025a_qm2", red_score=20),
            match("2026a_f1", red_score=40),
        ]
    ).root
    script = "DROP VIEW IF EXISTS few; CREATE TEMPORARY VIEW few AS SELECT * FROM lake_matches"
    return lambda *marks: adhoc.chart_spec_queries(
        spark, root, statement=script, description=make_dashboard_spec(*marks)
    )


def test_returns_data_for_every_chart_in_spec(charts_of):
    charts_df = charts_of(
        {
            "mark": "barY",
            "x": "comp_level",
            "y": {"count": None},
            "fill": "year",
            "sort": {"x": "-y"},
        },
        {
            "mark": "line",
            "x": "red_score",
            "y": "comp_level",
            "stroke": "year",
            "title": "key",
        },
        {
            "mark": "barX",
            "y": "comp_level",
            "x": {"avg": "red_score"},
            "fill": "teal",
            "sort": {"y": "x"},
        },
    )
    expected_bars = [
        (1, "qm", "2025", 1.0, 2.0, 1),
        (1, "qm", "2026", 1.0, 2.0, 1),
        (1, "f", "2026", 1.0, 1.0, 2),
        (3, "qm", None, 15.0, 15.0, 1),
        (3, "f", None, 40.0, 40.0, 2),
    ]
    assert_rows_equal(
        charts_df.filter("chart <> 2").select(
            "chart", "value", "stack", "measure", "height", "position"
        ),
        expected_bars,
    )
    expected_points = [
        ("2025", 1, 20.0, "qm", "2025a_qm2"),
        ("2026", 1, 10.0, "qm", "2026a_qm1"),
        ("2026", 2, 40.0, "f", "2026a_f1"),
    ]
    title = F.get_json_object("tips", "$.title")
    assert_rows_equal(
        charts_df.filter("chart = 2").select("series", "point", "x1", "y_label", title),
        expected_points,
    )


@pytest.mark.parametrize(
    "change",
    [
        {"mark": "hexbin"},
        {"y": {"median": "red_score"}},
        {"fx": "year"},
        {"x": "nowhere"},
        {"sort": {"x": "-fill"}},
    ],
    ids=str,
)
def test_unsupported_mark_or_channel_raises(charts_of, change):
    with pytest.raises(
        ValueError, match=f"The {next(iter(change))} (channel )?of chart 1"
    ):
        charts_of({"mark": "barY", "x": "comp_level", "y": {"count": None}} | change)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;\\';', \"b;\" AS `c;`, r'\\' -- d;\n, 1",
        "/* e; /* f; */ g; */ SELECT 2",
    ]
    assert (
        list(scripts.split_statements(";\n".join(statements) + ";; -- the end;"))
        == statements
    )


def test_script_is_idempotent_and_results_remain_queryable(spark, export):
    root = export(
        matches=[match("2026a_qm1")], events=[event("2026a", event_type=4)]
    ).root
    for _ in range(2):
        assert_rows_equal(
            adhoc.sql_script(spark, root, parameters={"result": "mine"}),
            [(2026, "CMP Finals", 1, 10.0)],
        )
    assert (
        spark.table("mine").count(),
        spark.table("scratch.type_labels").count(),
    ) == (1, 6)


def test_script_stops_at_first_failed_statement(spark):
    script = "SELECT 1; SELECT raise_error('no luck'); CREATE TEMPORARY VIEW unreached AS SELECT 1"
    with pytest.raises(scripts.ScriptError, match="Statement 2 of 3 failed.*no luck"):
        scripts.run_script(spark, script)
    assert not spark.catalog.tableExists("unreached")
