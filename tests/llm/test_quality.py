import random
import re
from collections import Counter

import numpy as np
import pytest

from seasonlake.llm import quality, quantile_sketch, queries
from seasonlake.llm.inputs import read_table
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def generate_symbol_text(seed):
    return " ".join(
        word + "#" * (i % 2)
        for i, word in enumerate(generate_text(seed, 120).split(" "))
    )


def test_edge_case_metrics_match_reference(spark):
    half_repeated = " ".join(["a"] * 25 + [f"w{i}" for i in range(25)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z\nx y z\nx y z \n \n \n<&>",
        half_repeated,
        generate_text(1, 100_000),
    ]
    rows = [
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (None, "a " + half_repeated),
    ]
    assert_rows_equal(
        quality.assess_quality(with_conflicting_columns(documents(spark, rows))).select(
            BASE_COLUMNS
        ),
        [reference_metrics(*r) for r in rows],
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, as_if_huge
):
    clean_rows = [(seed, generate_text(seed, 120), "en", "news") for seed in range(40)]
    clean_rows += [
        (seed, generate_symbol_text(seed), None, None) for seed in range(100, 135)
    ]
    clean_rows += [
        (200, generate_symbol_text(200), None, "rare"),
        (201, generate_text(201, 120), "en", "rare"),
    ]
    clean_rows += [(None, *clean_rows[0][1:]), clean_rows[1]]
    low_quality_rows = [(300, generate_symbol_text(300), "en", "news")] * 20
    low_quality_rows += [
        (301, generate_symbol_text(301), "en", "rare"),
        (0, None, "en", "news"),
        (None, "short", "xx", None),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + low_quality_rows))
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"), clean_rows
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = [0.0] * 300 + [
        random.Random(seed).lognormvariate(0, 3) for seed in range(700)
    ]
    values_df = spark.createDataFrame(
        [("k", i % 7, value) for i, value in enumerate(values)], ["k", "part", "v"]
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(values_df, ["k", "part"], "v"), ["k"]
    )
    actual = quantile_sketch.quantiles(
        merged_df, ["k"], low=0.1, middle=0.5, high=0.99
    ).first()
    expected = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert actual["count"] == 1000 and actual[2:] == pytest.approx(
        expected, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(documents(spark, [])).isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle_and_sorts_once(spark, sample_root):
    plan = (
        quality.measure(read_table(spark, sample_root, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array") == 1
    )


def test_sample_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, sample_root
):
    verdicts_df = queries.quality_verdicts(spark, sample_root)
    assert_rows_equal(
        verdicts_df.select(BASE_COLUMNS),
        [reference_metrics(*row) for row in read_sample_texts(sample_root)],
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, sample_root, "labels"), "doc_id"
    )
    pass_rate_by_label = dict(
        rows_of(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05
