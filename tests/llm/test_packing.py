import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seasonlake.llm import packing, queries
from seasonlake.llm.inputs import get_tokenizer_path
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

ROWS = [*enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000), "z" * 5000, "a ~ b~"])]
ROWS += [(9, "twice"), (9, "twice"), (None, "no id")]


def reference_pieces(rows, capacity, vocabulary="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in lengths:
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def check_contiguous_fills(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows_of(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@given(
    st.integers(1, 70).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    capacity, lengths = case
    bins = packing.OpenBins(capacity)
    bin_loads = Counter()
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert sorted(bin_loads.values()) == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(length):
    with pytest.raises(ValueError, match="does not fit"):
        packing.OpenBins(8).place(length)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, vocabulary):
    pieces_df = packing.tokenize_pieces(
        with_conflicting_columns(documents(spark, ROWS)), get_tokenizer_path(vocabulary)
    )
    assert_rows_equal(pieces_df, reference_pieces(ROWS, 4096, vocabulary))


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = packing.tokenize_pieces(
        documents(spark, [(1, "a " * 7), (2, "a " * 8)]), capacity=8
    )
    assert_rows_equal(pieces_df.drop("ids"), [(1, 0, 0, 8), (2, 0, 0, 8), (2, 1, 8, 1)])


def test_sharded_packing_is_near_optimal_and_assembles_into_sequences(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 7 % 40)) for doc_id in range(400)
    ] + ROWS[-3:]
    pieces_df = with_conflicting_columns(
        packing.tokenize_pieces(documents(spark, rows), capacity=128).selectExpr(
            "struct(*) AS p"
        )
    )
    pieces_df = pieces_df.drop("piece", "start", "length", "ids").select("p.*", "*")
    packed_df = packing.pack_pieces(pieces_df, capacity=128, shard_pieces=150)
    expected = list(reference_pieces(rows, 128))
    sequence_lengths = check_contiguous_fills(packed_df)
    assert (
        max(sequence_lengths) <= 128
        and len(sequence_lengths) <= 1.1 * sum(sequence_lengths) / 128
    )

    unpacked = [
        (doc_id, ids[4 * start : 4 * end])
        for _, length, ids, doc_ids, offsets in rows_of(
            packing.assemble_sequences(packed_df)
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
    ]
    assert_rows_equal(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_empty_input_returns_no_sequences(spark):
    assert packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_pieces(documents(spark, [])))
    ).isEmpty()


def test_sample_packing_matches_reference_best_fit_decreasing(spark, sample_root):
    packed_df = queries.packed_pieces(spark, sample_root)
    expected = list(reference_pieces(read_sample_texts(sample_root), 4096))
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert check_contiguous_fills(packed_df) == reference_best_fit(
        sorted((piece[3] for piece in expected), reverse=True), 4096
    )
