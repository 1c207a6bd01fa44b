import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonlake.llm import queries, repeats
from seasonlake.llm.arrays import get_binary_buffers
from seasonlake.llm.phrases import split_phrases
from seasonlake.llm.run_length_index import RunLengthIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)
CORPORA = st.lists(
    st.tuples(st.integers(0, 2), BYTE_STRINGS), min_size=1, max_size=6
).map(sorted)


def reference_repeats(rows, width):
    """Yield each row's ID, byte size, duplicate spans and retained bytes by indexing every sliding window."""
    texts = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, doc_id, text in sorted(texts, key=lambda entry: entry[0]):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window.setdefault(text[start : start + width], rank) < rank:
                duplicate_mask[start : start + width] = b"\x01" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\x00+", duplicate_mask)
        )


def edge_case_corpus():
    base = generate_text(1, 300)
    passage = generate_text(2, 20)
    left, right = "0123456789" * 3, "abcdefghij" * 3
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(perturb_text(base, seed, 0.05) for seed in range(12)),
    ]
    texts += [
        generate_text(seed, 9) + passage + generate_text(-seed, 9)
        for seed in range(10, 50)
    ]
    texts += [left, right, left + right, "q" * 49, "q" * 50, "q" * 51, "q" * 3000]
    texts += ["ab" * 900, "ba" * 40, generate_text(3, 30) * 2]
    long_text = generate_text(4, 15_000)
    rows = [
        (i - 5, text)
        for i, text in enumerate(
            [*texts, long_text, long_text[40_000:] + long_text[:777]]
        )
    ]
    rows += [
        (200, generate_text(5, 40)),
        (200, generate_text(5, 40)),
        (None, base),
        (None, generate_text(6, 40)),
        (None, generate_text(6, 40)),
    ]
    random.Random(0).shuffle(rows)
    return rows


@given(CORPORA, CORPORA)
@settings(deadline=None)
def test_matching_statistics_return_longest_match_within_same_collection(
    corpus, patterns
):
    def to_arrays(entries):
        return pa.array([text for _, text in entries], pa.binary()), np.array(
            [collection_id for collection_id, _ in entries]
        )

    def get_longest_match_length(target_collection_id, suffix):
        texts = [
            text
            for collection_id, text in corpus
            if collection_id == target_collection_id
        ]
        return max(
            size
            for size in range(len(suffix) + 1)
            if not size or any(suffix[:size] in text for text in texts)
        )

    expected = [
        get_longest_match_length(collection_id, text[start:])
        for collection_id, text in patterns
        for start in range(len(text))
    ]
    assert (
        RunLengthIndex(*to_arrays(corpus))
        .matching_statistics(*to_arrays(patterns))
        .tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_runs():
    def count_runs(n_copies):
        return RunLengthIndex(
            pa.array([generate_text(1, 200)] * n_copies), np.zeros(n_copies, int)
        ).runs

    assert count_runs(100) <= count_runs(1) + 2


@given(st.lists(BYTE_STRINGS, min_size=1, max_size=5), st.integers(1, 35))
@settings(deadline=None)
def test_phrases_cover_each_window_once_and_identical_windows_share_anchor(
    texts, width
):
    offsets, data = get_binary_buffers(pa.array(texts * 2, pa.binary()))
    phrases = split_phrases(offsets, data, width)
    anchors = {}
    starts = []
    for phrase_start, n_windows, anchor in zip(
        phrases.start, phrases.windows, phrases.anchor
    ):
        for start in range(phrase_start, phrase_start + n_windows):
            starts.append(start)
            assert (
                anchors.setdefault(data[start : start + width].tobytes(), anchor)
                == anchor
            )
    assert starts == [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - width + 1)
    ]


@pytest.mark.parametrize(
    ("width", "layout"),
    [(50, {}), (50, {"block_bytes": 15_000, "hot_count": 3}), (7, {"hot_count": 20})],
)
def test_edge_case_repeats_match_reference(spark, width, layout):
    result_df = repeats.find_repeats(
        with_conflicting_columns(documents(spark, edge_case_corpus())), width, **layout
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "spans", "kept"),
        reference_repeats(edge_case_corpus(), width),
    )


def test_remove_repeats_respects_character_boundaries_and_preserves_other_columns(
    spark,
):
    shared = "0123456789" * 5
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, f"é{shared}é"), (2, f"<ɩ{shared}è>"), (3, None), (4, shared)]
        )
    )
    cleaned_df = repeats.remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, f"é{shared}é"), (2, "<>"), (3, None), (4, "")]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).isEmpty()


def test_sample_repeats_match_reference(spark, sample_root):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeats(
            read_sample_texts(sample_root), 50
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_root), expected)
