"""Tests for score breakdown JSON traversal and lake exports. All documents, including malformed ones, are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seasonlake.operators.json_tree import (
    NestingDepthError,
    collect_leaves,
    explode_top_level_members,
)
from seasonlake.plans import exports, quality
from seasonlake.schemas import MATCHES
from tests.builders import breakdown, match
from tests.compare import assert_rows_equal, list_data_files, rows_of


def make_nested_json(depth):
    return '{"a":' * depth + "1" + "}" * depth


def test_field_profile_counts_leaves_by_type_at_any_depth(spark, export):
    mixed_types_json = '{"l": [[1, 3], [], ["2"]], "o": {}, "s": "{\\"x\\": 1}", "d": true, "d": null, "t": "true"}'
    json_strings = [
        mixed_types_json,
        '{"l": [[8]]}',
        make_nested_json(20),
        "[1]",
        '{"l": 1} 2',
        '{"l":' * 2000,
    ]
    breakdowns = [
        breakdown(f"2026a_qm{number}", text) for number, text in enumerate(json_strings)
    ]
    profile_df = quality.breakdown_field_profile(
        spark, export(score_breakdowns=breakdowns * 2).root
    )
    non_numeric_stats = (1, 1, None, None, None)
    expected = [
        ("l[][]", "number", 3, 2, 1.0, 8.0, 4.0),
        ("l[][]", "string", *non_numeric_stats),
        ("s", "string", *non_numeric_stats),
        ("d", "null", *non_numeric_stats),
        ("t", "string", *non_numeric_stats),
        (".".join("a" * 20), "number", 1, 1, 1.0, 1.0, 1.0),
    ]
    assert_rows_equal(profile_df.drop("year"), expected)
    assert not re.search(
        "Python|Arrow", profile_df._jdf.queryExecution().executedPlan().toString()
    )


def test_excessive_nesting_depth_raises(spark, export):
    with pytest.raises(NestingDepthError, match="20000 levels"):
        quality.breakdown_field_profile(
            spark,
            export(
                score_breakdowns=[breakdown("2026a_qm1", make_nested_json(20_000))]
            ).root,
        )


def test_fields_are_flattened_to_columns_of_most_frequent_type(spark, export, tmp_path):
    breakdowns = [
        breakdown(
            "2026a_qm1",
            '{"red": {"n": "-7", "key": "k", "N": true, "a.b": 1, "a": {"b": 2}}, "blue": {}}',
        ),
        breakdown(
            "2026a_qm2",
            '{"red": {"n": "n/a", "l": [5, "x"], "a": {"b": 3}, "a.b": null}, "blue": 4}',
        ),
        breakdown("2025a_qm1", '{"blue": {"n": "text"}, "green": {"n": 1}}'),
    ]
    root = export(score_breakdowns=breakdowns * 2).root
    target = str(tmp_path / "sides")
    expected = [
        ("2026a_qm1", "Red", "n", -7.0, None, None),
        ("2026a_qm1", "Red", "key", None, None, "k"),
        ("2026a_qm1", "Red", "N", None, True, None),
        ("2026a_qm1", "Red", "a.b", 2.0, None, None),
        ("2026a_qm2", "Red", "l[0]", 5.0, None, None),
        ("2026a_qm2", "Red", "l[1]", None, None, "x"),
        ("2025a_qm1", "Blue", "n", None, None, "text"),
    ]
    for _ in range(2):
        assert_rows_equal(
            exports.flatten_breakdowns(spark, root, target=target).drop("year"),
            expected,
        )
    table = pq.read_table(f"{target}/breakdown_sides_2026.parquet")
    assert (table.num_rows, table.column_names[2:]) == (
        3,
        ["N", "a.b", "key_2", "l[0]", "l[1]", "n_2"],
    )


def test_collect_leaves_returns_one_row_per_side_with_last_value_per_path(spark):
    red_json = '{"o": {"x": 1}, "l[0]": 7, "l": [2, [], [null]], "e": {}, "o": {"y": 3}, "l[2][0]": 4}'
    json_strings = [
        f'{{"red": {red_json}, "blue": {make_nested_json(10)}}}',
        '{"red": {"a": 1}} 2',
        "{'red': {'a': 1}}",
    ]
    json_df = spark.createDataFrame(
        [*enumerate(json_strings)] * 2, "key int, text string"
    )
    rows = collect_leaves(*explode_top_level_members(json_df, "key", "text")).collect()
    expected = [[(".a" * 10, "1")], [(".l[0]", "2"), (".o.y", "3"), (".l[2][0]", "4")]]
    assert sorted([tuple(leaf) for leaf in row.leaves] for row in rows) == expected


def test_export_is_globally_sorted_with_bounded_rows_per_file(
    spark, awkward_root, tmp_path
):
    options = {
        "sort_by": {"matches": ["match_number", "key"]},
        "row_group_rows": {"matches": 50},
    }
    exports.export_sorted_lake(spark, awkward_root, target=str(tmp_path))
    report_df = exports.export_sorted_lake(
        spark, awkward_root, target=str(tmp_path), **options
    )
    parts = [
        pq.read_table(path)
        for path in sorted(list_data_files(tmp_path / "lake_matches.parquet"))
    ]
    keys = [
        key for part in parts for key in rows_of(part.select(["match_number", "key"]))
    ]
    assert keys == sorted(keys) and max(map(len, parts)) == 50
    assert (
        len(keys)
        == pq.read_metadata(Path(awkward_root, "lake_matches.parquet")).num_rows
    )
    assert_rows_equal(
        report_df.filter("table_name = 'matches'").select("position", "key"),
        enumerate((k for _, k in keys), 1),
    )


def test_export_to_source_path_is_rejected(spark, awkward_root):
    with pytest.raises(ValueError, match="onto itself"):
        exports.export_sorted_lake(spark, awkward_root, target=f"file:{awkward_root}/")


def test_lake_data_files_are_sorted_by_key(lake, export):
    unsorted_matches = [match(f"202{n % 2}a_qm{n * 7 % 90}") for n in range(90)]
    lake.replace_seasons(MATCHES, export(matches=unsorted_matches).read(MATCHES))
    for path in list_data_files(lake.path(MATCHES)):
        keys = pq.read_table(path)["key"].to_pylist()
        assert len(keys) > 1 and keys == sorted(keys)
