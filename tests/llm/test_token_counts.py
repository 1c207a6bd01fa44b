import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonlake.llm import queries, token_counts
from seasonlake.llm.inputs import get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)

# Each rule returns the fraction of a token attributed to a section, given their character offsets (section: set, token: range).
REFERENCE_RULES = {
    "first": lambda section, token: token[0] in section,
    "last": lambda section, token: token[-1] in section,
    "middle": lambda section, token: token[(len(token) - 1) // 2] in section,
    "proportional": lambda section, token: len(section & set(token)) / len(token),
}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("rule", REFERENCE_RULES)
def test_overlapping_section_counts_match_reference_tokenizer_offsets(
    spark, tokenizer, rule
):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS[1:], generate_text(1, 200)]):
        tokens = [
            range(*span) for span in tokenizer.encode(text.replace("<|", "<!")).offsets
        ]
        sections = [
            ("part", *sorted(rng.choices(range(len(text) + 1), k=2))) for _ in range(20)
        ]
        rows.append((doc_id, text.replace("<|", "<!"), sections))
        for section_index, (name, start, end) in enumerate(sections):
            section = set(range(start, end))
            n_tokens = float(
                sum(REFERENCE_RULES[rule](section, token) for token in tokens)
            )
            n_crossing = sum(
                0 < len(section & set(token)) < len(token) for token in tokens
            )
            expected.append(
                (
                    doc_id,
                    section_index,
                    name,
                    start,
                    end,
                    n_tokens,
                    n_crossing,
                    len(tokens),
                )
            )
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    assert_rows_equal(
        token_counts.count_by_section(docs_df, F.col("parts"), rule=rule), expected
    )


def test_invalid_section_bounds_are_clamped_and_all_rows_are_counted(spark):
    sections = [("wide", -3, 99), ("reversed", 5, 2), (None, None, 3), None]
    rows = [
        (1, "one two", sections),
        (None, None, None),
        (2, "one", []),
        (2, "one", []),
        (3, " " * 1_100_000, None),
    ]
    counts_df = token_counts.count_by_section(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), F.col("parts")
    )
    expected = [
        (1, 0, 7, 2),
        (1, 5, 5, 0),
        (1, 0, 3, 1),
        (1, 0, 7, 2),
        (None, 0, 0, 0),
        (2, 0, 3, 1),
        (2, 0, 3, 1),
    ]
    assert_rows_equal(
        counts_df.selectExpr("doc_id", "start", "end", "int(n_tokens)"),
        [*expected, (3, 0, 1_100_000, 1_100_000)],
    )


def test_token_spanning_two_fields_is_counted_once(spark):
    docs_df = spark.createDataFrame(
        [(1, "Hel", None, "lo world")],
        "doc_id long, title string, note string, text string",
    )
    counts_df = token_counts.count_by_field(
        docs_df, ["title", "note", "text"], separator="", rule="proportional"
    )
    expected = [("title", 0.6, 1), ("note", 0.0, 0), ("text", 1.4, 1)]
    assert_rows_equal(counts_df.select("name", "n_tokens", "n_crossing"), expected)


def test_prose_splits_into_first_sentence_body_and_last_line(spark):
    docs_df = documents(spark, enumerate(["Hi. More\nBye", "no end", None]))
    assert_rows_equal(
        docs_df.select(token_counts.split_prose_sections()["end"]),
        [([4, 9, 12],), ([6, 6, 6],), ([0, 0, 0],)],
    )


def test_empty_input_returns_no_rows(spark):
    assert token_counts.count_by_section(
        documents(spark, []), token_counts.split_prose_sections()
    ).isEmpty()


def test_sample_section_counts_sum_to_document_totals(spark, sample_root, tokenizer):
    totals_df = (
        queries.section_token_counts(spark, sample_root)
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert_rows_equal(
        totals_df,
        [
            (doc_id, float(len(tokenizer.encode(text))))
            for doc_id, text in read_sample_texts(sample_root)
        ],
    )
