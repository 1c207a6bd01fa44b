"""Tests for the corpus pipeline. All documents are synthetic, as is the credential in one of them."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from seasonlake.cluster import materialize
from seasonlake.llm.inputs import get_tokenizer_path
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    write,
)


def test_each_stage_changes_only_targeted_rows_and_preserves_schema(spark):
    passage = generate_text(100, 60)
    original = generate_text(101, 400)
    unique_text = generate_text(102, 200)
    clean_rows = [(seed, generate_text(seed, 150)) for seed in range(5)]
    clean_rows += [
        (10, original),
        (11, generate_text(103, 200) + passage),
        (12, generate_text(104, 30_000)),
    ]
    clean_rows += [(None, generate_text(105, 90)), clean_rows[0]]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS, 50),
        (60, "buy now " * 100),
        (61, generate_text(106, 100).replace(" ", " $$ ")),
    ]
    duplicate_rows = [(20, original), (21, original + " and more")]
    repeated_passage_row = (30, f"{unique_text}!{passage}")
    secret_row = (31, f"{generate_text(107, 100)} token = 'Zk29fj3LqP0x'")
    redacted_row = (31, secret_row[1].replace("Zk29fj3LqP0x", "[SECRET]"))
    expected_by_stage = [
        [*clean_rows, *duplicate_rows, repeated_passage_row, secret_row],
        [*clean_rows, repeated_passage_row, secret_row],
        [*clean_rows, (30, f"{unique_text}!"), secret_row],
        [*clean_rows, (30, f"{unique_text}!"), redacted_row],
    ]

    docs_df = with_conflicting_columns(
        documents(spark, low_quality_rows + expected_by_stage[0]).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(
            docs_df.select("doc_id", "text", "n_chars"),
            [(*row, len(row[1])) for row in expected],
        )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    pieces_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, "")
        .filter("doc_id = 12")
        .orderBy("piece")
        .select("ids")
    )
    ids = np.frombuffer(b"".join(piece for (piece,) in rows_of(pieces_df)), "<u4")
    assert ids.tolist() == [*tokenizer.encode(dict(clean_rows)[12]).ids, 1]


def test_empty_corpus_returns_no_rows_and_preserves_input_file(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write(tmp_path, documents=table([])))
    assert (
        packed_df.isEmpty()
        and "sequence_id" in packed_df.columns
        and (tmp_path / "documents.parquet").exists()
    )
