import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seasonlake.llm import near_duplicates, queries
from seasonlake.llm.minhash import MinHash
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_groups(rows, shingle_size, threshold_pct):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and 100 * len(left) >= threshold_pct * len(right)
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def number_range_text(start, end):
    return " ".join(map(str, range(start, end)))


def edge_case_corpus():
    """Build a corpus of deduplication edge cases.

    Includes exact duplicates, a loose cluster of near-duplicates, a long transitive chain, and pairs at and
    just below the similarity threshold.
    """
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "one two",
        "ONE\ttwo",
        "two one",
        "É",
        "é",
        base_text.upper(),
        *[base_text] * 30,
    ]
    texts += [perturb_text(base_text, seed, 0.005 * (seed % 12)) for seed in range(150)]
    texts += [number_range_text(start, start + 100) for start in range(1000, 1300, 6)]
    texts += [
        number_range_text(0, 22),
        number_range_text(0, 19),
        number_range_text(100, 122),
        number_range_text(100, 118),
        long_text,
        perturb_text(long_text, 0, 0.01),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts, -20), (500, "twice"), (500, "twice")]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased(spark, bits):
    minhash = MinHash(words=1, bits=bits)
    texts = [
        number_range_text(1000 * pair + offset, 1000 * pair + offset + 300)
        for pair in range(60)
        for offset in (0, 100)
    ]
    signatures = minhash.sketches(pa.array(texts)).field("signature")
    pairs = spark.createDataFrame(
        pa.table({"a": signatures[::2], "b": signatures[1::2]})
    )
    assert len(signatures[0]) * 64 == 256 * bits
    assert pairs.agg(F.avg(minhash.estimate(F.col("a"), F.col("b")))).first()[
        0
    ] == pytest.approx(0.5, abs=0.02)
    assert not minhash.plausible(np.array(signatures[::2].to_pylist()))[0, 1:].any()


def test_edge_case_groups_match_brute_force(spark):
    groups = near_duplicates.group_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_corpus())), MinHash(3, 0.85)
    )
    assert_rows_equal(groups, reference_groups(edge_case_corpus(), 3, 85))


def test_finds_pairs_missed_by_pivots_with_small_tiles(spark, monkeypatch, as_if_huge):
    """The first documents are too long to match any other, but share LSH buckets with the rest via a common prefix."""
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 16)
    prefix = number_range_text(0, 100)
    rows = [
        (i, f"{prefix} {number_range_text(1000 * i, 1000 * i + 30)}")
        for i in range(1, 60)
    ]
    rows += [(100 + i, f"{prefix} {number_range_text(100, 100 + i)}") for i in range(6)]
    groups = near_duplicates.group_near_duplicates(documents(spark, rows))
    assert_rows_equal(groups, reference_groups(rows, 5, 80))


def test_group_id_assignment_uses_skew_join_for_dominant_group(
    spark, as_if_huge, setting
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 6000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(IF(id < 5990, 0, id)) AS text"
    )
    groups = near_duplicates.group_near_duplicates(docs)
    expected = [
        (doc_id, 1, doc_id * (doc_id >= 5990), doc_id == 0 or doc_id >= 5990)
        for doc_id in range(6000)
    ]
    assert_rows_equal(groups.collect(), expected)
    assert (
        "SortMergeJoin(skew=true) [component"
        in groups._jdf.queryExecution().executedPlan().toString()
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text(1, 300)
    rows = [
        (3, base_text),
        (2, base_text + " more"),
        (4, None),
        (5, None),
        (None, base_text),
        (6, generate_text(2, 300)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id", "text"), rows[1:])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_data_groups_match_brute_force(spark, sample_root):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_root),
        reference_groups(read_sample_texts(sample_root), 3, 85),
    )
