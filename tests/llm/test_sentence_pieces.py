import random

import pytest
from sentencepiece import SentencePieceProcessor

from seasonlake.llm import queries, sentence_pieces
from seasonlake.llm.inputs import get_tokenizer_path
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

LONG_WORDS = [
    "a" * 3001,
    " " * 200 + "x",
    "".join(random.Random(0).choices("etaoin", k=4000)),
]
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *LONG_WORDS, generate_text(1, 100_000)]),
    (20, "twice"),
    (20, "twice"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def encode_token_ids(spark, rows, **options):
    return rows_of(
        sentence_pieces.encode(documents(spark, rows), **options).select(
            "doc_id", "ids"
        )
    )


def test_token_ids_match_sentencepiece_without_dropout(spark, sample_root, model):
    rows = [
        row
        for row in ROWS + read_sample_texts(sample_root)[:200]
        if "▁" not in (row[1] or "")
    ]
    expected = [
        (doc_id, None if text is None else model.encode(text)) for doc_id, text in rows
    ]
    assert_rows_equal(encode_token_ids(spark, rows, dropout=0), expected)


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_round_trip_with_dropout_is_lossless(spark, model, dropout):
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(
            with_conflicting_columns(documents(spark, ROWS)), dropout=dropout
        )
    )
    actual = rows_of(decoded_df.select("text", "ids", "decoded", "kept"))
    assert len(actual) == len(ROWS)
    for text, ids, decoded, extra in actual:
        assert (decoded, extra) == (text, "extra")
        assert not text or model.decode(ids) == text


def test_segmentation_is_deterministic_per_seed_and_doc_id(spark):
    rows = [
        (1, generate_text(2, 300)),
        (1, generate_text(2, 300)),
        (2, generate_text(2, 300)),
    ]
    (_, tokens), (_, duplicate_tokens), (_, other_doc_tokens) = encode_token_ids(
        spark, rows, seed=5
    )
    assert tokens == duplicate_tokens == encode_token_ids(spark, rows[:1], seed=5)[0][1]
    assert (
        tokens != other_doc_tokens
        and tokens != encode_token_ids(spark, rows[:1], seed=6)[0][1]
    )


def test_token_count_with_dropout_is_close_to_sentencepiece(spark, model):
    text = generate_text(3, 20_000)
    expected_count = len(model.encode(text, enable_sampling=True, alpha=0.3))
    assert len(
        encode_token_ids(spark, [(1, text)], dropout=0.3)[0][1]
    ) == pytest.approx(expected_count, rel=0.02)


def test_heap_and_vectorized_encoders_drop_same_merges(spark, monkeypatch):
    rows = [(1, generate_text(4, 2000) + " " * 37)]
    vectorized_result = encode_token_ids(spark, rows, dropout=0.3)
    monkeypatch.setattr(sentence_pieces, "_WIDTHS", (1,))
    assert encode_token_ids(spark, rows, dropout=0.3) == vectorized_result


def test_invalid_token_ids_decode_to_replacement_characters(spark, model):
    sequences = [[1, model["▁a"], 2], [None, -5, 10**6], [model["<0xE2>"]], []]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame([(ids,) for ids in sequences], "ids array<int>")
    )
    assert_rows_equal(decoded_df.select("decoded"), [("a",), ("�" * 3,), ("�",), ("",)])


def test_empty_input_returns_no_rows(spark):
    assert sentence_pieces.decode(
        sentence_pieces.encode(documents(spark, []))
    ).isEmpty()


def test_sample_round_trip_is_lossless(spark, sample_root):
    counts_df = (
        queries.sampled_segmentations(spark, sample_root).groupBy("lossless").count()
    )
    assert_rows_equal(counts_df, [(True, len(read_sample_texts(sample_root)))])


def test_round_trip_encodes_only_once(spark, sample_root):
    plan = (
        queries.sampled_segmentations(spark, sample_root)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("xxhash64") == 1
