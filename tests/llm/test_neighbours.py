import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seasonlake.cluster import save_with_metrics
from seasonlake.llm import neighbours, queries
from seasonlake.llm.kmeans_tree import KMeansTree
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with an exactly matching score."""
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    assert len(actual) == len(expected)
    return len(
        expected & {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    ) / len(expected)


def test_kmeans_tree_assigns_all_vectors_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 8))
    tree = KMeansTree.fit(
        np.vstack([points, np.ones((200, 8))]), leaf_size=10, branching=4, seed=0
    )
    assert tree.children[0].children and sorted(tree.best_first(points[0])) == list(
        tree.leaves
    )
    assert np.bincount(tree.assign(points)).max() <= 10


def test_unnormalized_clustered_vectors_reach_target_recall_with_few_leaf_visits(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 150)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 4000)] + rng.normal(
        0, 0.3, (4000, 16)
    )
    vectors *= rng.uniform(0.5, 2, (4000, 1))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = neighbours.build_index(embeddings_df, sample_rows=2000)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    calibration = neighbours.calibrate(index, queries_df, 10, sample_queries=100)
    assert (
        index.leaf_sizes.sum() == 4000
        and calibration.visits < len(index.leaf_sizes) / 4
    )
    actual = rows_of(neighbours.search(index, queries_df, 10, calibration.visits))
    assert recall(actual, brute_force_knn(vectors, range(0, 4000, 10), 10)) >= 0.93


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 40)
    vectors = np.random.default_rng(2).normal(size=(600, 5))
    vectors[::3] = 3 * vectors[1]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = neighbours.nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id < 30"), 7, recall=1
    )
    assert_rows_equal(result_df, brute_force_knn(vectors, range(30), 7), tolerance=0)


def test_search_prunes_excess_duplicates_and_unvisited_shards(
    spark, monkeypatch, as_if_huge
):
    """Use three clusters: exact duplicates, near-duplicates, and one that no query visits."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    vectors = np.repeat(np.eye(3), 200, axis=0)
    vectors[200:] += np.random.default_rng(3).normal(0, 1e-3, (400, 3))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    full_index = neighbours.build_index(embeddings_df, leaf_rows=200)
    index = full_index.for_nearest(3)
    assert sorted(full_index.leaf_sizes) == [200, 200, 200] and sorted(
        index.leaf_sizes
    ) == [4, 200, 200]

    _, candidates_df = neighbours._assign_search_partitions(
        index, save_with_metrics(embeddings_df.filter("vec_id < 200")), 3, 1
    )
    assert candidates_df.count() <= 4 * 20
    result_df = neighbours.search(index, embeddings_df.filter("vec_id < 400"), 3, 1)
    assert_rows_equal(result_df, brute_force_knn(vectors, range(400), 3), tolerance=0)
    with pytest.raises(ValueError, match="narrowed"):
        neighbours.search(index, embeddings_df, 4, 1)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [*enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    rows += [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [-3.0]), (3, [0.0, 1.0])]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(
        neighbours.nearest_neighbours(embeddings_df, embeddings_df, 20), expected
    )


def test_empty_vectors_or_queries_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert neighbours.nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
    assert neighbours.nearest_neighbours(single_row_df, empty_df, 3).isEmpty()


def test_sample_search_meets_target_recall(spark, sample_root):
    embeddings = pq.read_table(f"{sample_root}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = rows_of(queries.embedding_neighbours(spark, sample_root))
    assert (
        recall(actual, brute_force_knn(vectors, range(0, len(vectors), 20), 20)) >= 0.95
    )
