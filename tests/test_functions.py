import datetime
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seasonlake.functions import json_text, selections, text
from seasonlake.functions.bins import bin_start, nice_bin_width
from seasonlake.functions.sampling import in_sample
from seasonlake.operators.cleaning import repair_text
from seasonlake.operators.documents import with_int_fields
from tests.compare import assert_rows_equal


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on column ``x`` for each input value."""

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_array_length_is_null_unless_valid_json_array(evaluate):
    # The malformed payloads are synthetic.
    lengths = {
        " [ ]\n": 0,
        "[1, null, {}]": 3,
        "[1": None,
        "[1] 2": None,
        "['a']": None,
        "{}": None,
        None: None,
    }
    assert evaluate(json_text.array_length(F.col("x")), lengths) == list(
        lengths.values()
    )


def test_with_int_fields_extracts_only_int32_values_from_valid_json(spark):
    # The malformed documents are synthetic.
    expected = [
        ('{"red": {"n": 7}, "blue": {"n": "-8"}}', 7, -8),
        ('{"red": {"n": 7.5}, "blue": {"n": 2147483648}}', None, None),
        ('{"red": {"N": 7}, "blue": {"n": "n/a"}}', None, None),
        ('{"red": [1], "blue": {"n": 8}}', None, 8),
        ('{"red": {"n": 7}, "blue": {"n": 8}', None, None),
        ('{"red": {"n": 7}} trailing', None, None),
        ('{"red": {"n": tru}, "blue": {"n": 8}}', None, None),
        (None, None, None),
    ]
    breakdowns_df = spark.createDataFrame(
        [row[:1] for row in expected], "score_breakdown string"
    )
    assert_rows_equal(
        with_int_fields(breakdowns_df, {"red": "red.n", "blue": "blue.n"}), expected
    )


def test_team_key_trims_and_prefixes_idempotently(evaluate):
    keys = {
        " 12 ": "team12",
        "\ufeffteam12\u2003\n": "team12",
        "TEAM12": "teamTEAM12",
        "\t": None,
        None: None,
    }
    normalized_key = text.team_key(F.col("x"))
    assert (
        evaluate(normalized_key, keys)
        == evaluate(text.team_key(normalized_key), keys)
        == list(keys.values())
    )


def test_repair_text_flags_only_modified_rows(spark):
    # The invalid UTF-8 sequences are synthetic.
    raw_df = spark.createDataFrame(
        [(b"a\xffb",), (b"\xf0\x9f\xa4",), (" \ufffd ".encode(),), (None,)],
        "name binary",
    )
    repaired_df = repair_text(raw_df, "name")
    assert_rows_equal(
        repaired_df,
        [("a\ufffdb", True), ("\ufffd", True), (" \ufffd ", False), (None, False)],
    )
    assert repair_text(repaired_df, "name").filter("repaired").isEmpty()


def test_iso_date_parses_only_valid_yyyy_mm_dd(evaluate):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 10:00",
        "2024-02-09\n",
        None,
    ]
    assert evaluate(text.iso_date(F.col("x")), dates) == [
        datetime.date(2024, 2, 29),
        *[None] * 5,
    ]


def test_bin_start_rounds_down(evaluate):
    assert evaluate(bin_start(F.col("x"), 20), [-(2**31), -1, 0, 19, 20], "int") == [
        -2147483660,
        -20,
        0,
        0,
        20,
    ]
    assert evaluate(bin_start(F.col("x"), 0.1), [0.3, 0.39, -0.05], "double") == [
        0.3,
        0.3,
        -0.1,
    ]


@given(low=st.integers(0, 1000), span=st.integers(0, 2**31))
def test_nice_bin_width_is_smallest_that_covers_range(low, span):
    widths = (factor * 10**power for power in range(10) for factor in (1, 2, 5))
    assert nice_bin_width(low, low + span) == next(
        width for width in widths if 25 * width >= span
    )


def test_nice_bin_width_is_below_one_only_for_fractional_data():
    assert nice_bin_width(0, 1, whole=False) == pytest.approx(0.05)
    assert nice_bin_width(0, 1) == nice_bin_width(None, None) == 1


@pytest.mark.parametrize("fraction", [0, 0.3, 1])
def test_sample_is_reproducible_outside_spark(evaluate, fraction):
    keys = [f"key{number}\u00e9" for number in range(100)]
    hashes = [int(hashlib.md5(f"5:{key}".encode()).hexdigest()[:8], 16) for key in keys]
    assert evaluate(in_sample(F.col("x"), fraction, seed=5), keys) == [
        value < fraction * 2**32 for value in hashes
    ]


@pytest.mark.parametrize(
    ("typed", "hits"),
    [
        ("b_d", [1, 1, 0]),
        ("a%d", [1, 1, 0]),
        ("B", [0, 0, 1]),
        ("b\\", [0, 1, 0]),
        (" ", [1, 1, 1]),
    ],
)
def test_text_search_supports_wildcards_but_not_escapes(evaluate, typed, hits):
    assert (
        evaluate(
            selections.all_of([selections.contains_text(["x"], typed)]),
            ["abcd", "ab\\d", "ABCD"],
        )
        == hits
    )


def test_in_values_can_match_null(evaluate):
    assert evaluate(selections.in_values("x", [None, "a"]), ["a", "b", None]) == [
        True,
        False,
        True,
    ]
