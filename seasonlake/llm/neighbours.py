"""Approximate nearest neighbour search by inner product, using a k-means tree with calibrated recall.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Adjacent leaves are grouped into shards
of bounded size, and an oversized leaf is split across several. Each query traverses the tree, is routed once to each
shard containing leaves it must probe, and is scored against only those leaves. A shard is replicated once per block
of queries routed to it, so shuffle volume scales with the probes and a hot shard is spread across many tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from seasonlake.cluster import (
    SavedResult,
    materialize,
    delete_materialized,
    save_with_metrics,
)
from seasonlake.llm.arrays import (
    changes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    sliced_udf,
    struct_array,
)
from seasonlake.llm.inputs import bounded_sample
from seasonlake.llm.kmeans_tree import KMeansTree
from seasonlake.session import enable_skew_join_optimization

# A task scores one block of queries against one shard of rows.
SHARD_ROWS = 4096
BLOCK_QUERIES = 2048

_LEAST_SAMPLE_PER_LEAF = 8
_WIDENING = 1.1
_ROUTES = "array<struct<shard: long, leaves: array<int>>>"
_FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index with at most one leaf per sampled row. ``rows`` has ``vec_id``, ``embedding`` and ``leaf``."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int
    max_k: int | None = None

    def for_nearest(self, k: int) -> "VectorIndex":
        """Return the index pruned to rows that can appear in a query's top ``k``. Search results are unchanged.

        Ties are broken by smaller id, so only the first ``k`` copies of a vector can be returned, not counting the
        query's own row. Without pruning, every copy in a large group would be scored against all the others. Spark
        applies rank limits of up to 1,000 within each task before the shuffle, so no task collects the whole group.
        """
        if k < 1 or (self.max_k is not None and k > self.max_k):
            raise ValueError(
                "k must be positive, and no more than the index was narrowed to."
            )
        if self.max_k is not None:
            return self
        duplicate_rank = F.row_number().over(
            Window.partitionBy("leaf", "embedding").orderBy("vec_id")
        )
        rows = materialize(
            self.rows.withColumn("copy", duplicate_rank)
            .where(F.col("copy") <= k + 1)
            .drop("copy")
        )
        return replace(
            self, rows=rows, leaf_sizes=_count_leaf_rows(self.tree, rows), max_k=k
        )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against brute-force search."""

    visits: int
    recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    **tree_options: int,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The score is the inner product
    in double precision, with ties broken by smaller id. If there are at most ``k`` candidates, all are returned.

    A row is dropped if its id is null or its vector is null, empty or zero, or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Other
    columns are ignored, and empty input returns no rows. See ``build_index`` for the ``tree_options``.
    """
    full_index = build_index(vectors, **tree_options)
    index = full_index.for_nearest(k)
    delete_materialized(full_index.rows)
    return search(index, queries, k, calibrate(index, queries, k, recall=recall).visits)


def build_index(
    vectors: DataFrame,
    *,
    sample_rows: int = 32_768,
    leaf_rows: int = 64,
    branching: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Fit a tree on at most ``sample_rows`` rows and assign every row to a leaf.

    The target leaf size is ``leaf_rows``, provided the sample is large enough.
    """
    valid_vectors = save_with_metrics(
        _clean_vectors(vectors), dimensions=F.expr("nvl(max(size(embedding)), 1)")
    )
    dimensions = valid_vectors.metrics["dimensions"]
    sample = _to_matrix(
        _sample_vectors(valid_vectors, sample_rows, seed)
        .toArrow()["embedding"]
        .combine_chunks(),
        dimensions,
    )
    leaf_size = max(
        _LEAST_SAMPLE_PER_LEAF, leaf_rows * len(sample) // max(valid_vectors.count, 1)
    )
    tree = KMeansTree.fit(sample, leaf_size=leaf_size, branching=branching, seed=seed)

    assign_leaf = sliced_udf(
        vectors.sparkSession,
        lambda batch: pa.array(tree.assign(_to_matrix(batch, dimensions))),
        "int",
    )
    rows = materialize(valid_vectors.rows.withColumn("leaf", assign_leaf("embedding")))
    return VectorIndex(tree, rows, _count_leaf_rows(tree, rows), dimensions)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    sample_queries: int = 256,
    seed: int = 1,
) -> Calibration:
    """Increase the probe count until a query sample reaches ``recall`` with a margin of two standard errors.

    The sample has at most ``sample_queries`` queries. Ground truth comes from scoring them against all rows.
    """
    index = index.for_nearest(k)
    sample = save_with_metrics(
        _sample_vectors(
            save_with_metrics(_clean_vectors(queries)), sample_queries, seed
        )
    )
    ground_truth = (
        _search(index, sample, k, len(index.leaf_sizes))
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
    )
    true_leaves = dict(ground_truth.collect())
    sample_table = sample.rows.toArrow()
    vectors = _to_matrix(sample_table["embedding"].combine_chunks(), index.dimensions)
    true_leaf_ranks = []
    for query_id, vector in zip(sample_table["vec_id"].to_pylist(), vectors):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    _non_empty_leaves(index.tree, index.leaf_sizes, vector)
                )
            }
            true_leaf_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    visits = 1
    while True:
        recalls = np.array(
            [np.mean(ranks < visits) for ranks in true_leaf_ranks] or [1.0]
        )
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            return Calibration(visits, float(recalls.mean()))
        visits = math.ceil(visits * _WIDENING)


def search(index: VectorIndex, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Search an existing index, with the same output as ``nearest_neighbours``.

    Each query probes ``visits`` leaves, and more if needed to cover ``k`` rows other than its own.
    """
    return _search(
        index.for_nearest(k), save_with_metrics(_clean_vectors(queries)), k, visits
    ).drop("leaf")


def _count_leaf_rows(tree: KMeansTree, rows: DataFrame) -> np.ndarray:
    sizes = np.zeros(len(tree.leaves), np.int64)
    for leaf, count in rows.groupBy("leaf").count().collect():
        sizes[leaf] = count
    return sizes


def _search(index: VectorIndex, queries: SavedResult, k: int, visits: int) -> DataFrame:
    query_rows, index_rows = _assign_search_partitions(index, queries, k, visits)
    search_shard = partial(_search_shard, k, index.dimensions)
    candidates = (
        query_rows.groupBy("shard", "block")
        .cogroup(index_rows.groupBy("shard", "block"))
        .applyInArrow(
            lambda left, right: search_shard(left, right), from_arrow_schema(_FOUND)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).where(F.col("rank") <= k)


def _assign_search_partitions(
    index: VectorIndex, queries: SavedResult, k: int, visits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the index rows, each replicated to every ``shard`` and ``block`` that needs it."""
    spark = index.rows.sparkSession
    enable_skew_join_optimization(spark)
    layout = _ShardLayout(index.tree, index.leaf_sizes, index.dimensions, SHARD_ROWS)
    route = sliced_udf(spark, partial(layout.routes, visits, k + 1), _ROUTES)(
        "embedding"
    )
    # Tree traversal is expensive relative to a query's size in bytes, so Spark would create too few partitions.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(queries.count / BLOCK_QUERIES)
    )
    routed = materialize(
        queries.rows.repartition(num_partitions).withColumn("route", route)
    )
    query_shards = routed.select("vec_id", "embedding", F.inline("route"))
    block_counts = save_with_metrics(
        query_shards.groupBy("shard").agg(
            F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
        )
    )
    query_rows = query_shards.join(block_counts.for_join(), "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    index_rows = (
        index.rows.withColumn("draw", F.xxhash64("vec_id"))
        .mapInArrow(layout.with_shard, index.rows.selectExpr("*", "0L AS shard").schema)
        .join(block_counts.for_join(), "shard")
        .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    )
    return query_rows.drop("blocks"), index_rows.drop("blocks")


@dataclass(frozen=True)
class _ShardLayout:
    """Maps rows to shards. Leaves occupy consecutive ranges of row positions, which are split into fixed-size shards."""

    tree: KMeansTree
    leaf_sizes: np.ndarray
    dimensions: int
    shard_rows: int

    def with_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = sizes_to_offsets(self.leaf_sizes)
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            positions = (
                offsets[leaves] + batch["draw"].to_numpy() % self.leaf_sizes[leaves]
            )
            yield batch.drop_columns("draw").append_column(
                "shard", pa.array(positions // self.shard_rows)
            )

    def routes(self, visits: int, least_rows: int, queries: pa.Array) -> pa.Array:
        """Return each query's target shards and the leaves to probe in each."""
        select_leaves = partial(
            _leaves_to_probe, self.tree, self.leaf_sizes.tolist(), visits, least_rows
        )
        leaves_by_query = [
            np.sort(np.fromiter(select_leaves(query), np.int32))
            for query in _to_matrix(queries, self.dimensions)
        ]
        leaves = np.concatenate(leaves_by_query)
        offsets = sizes_to_offsets(self.leaf_sizes)
        first_shards = offsets[leaves] // self.shard_rows
        shard_counts = (offsets[leaves + 1] - 1) // self.shard_rows - first_shards + 1
        query_idx = np.repeat(
            np.repeat(np.arange(len(leaves_by_query)), list(map(len, leaves_by_query))),
            shard_counts,
        )
        shards = concat_ranges(first_shards, shard_counts)
        route_starts = np.flatnonzero(changes(query_idx, shards))
        leaves_by_route = list_array(
            np.append(route_starts, len(shards)), np.repeat(leaves, shard_counts)
        )
        query_offsets = np.searchsorted(
            query_idx[route_starts], np.arange(len(leaves_by_query) + 1)
        )
        return list_array(
            query_offsets,
            struct_array(shard=shards[route_starts], leaves=leaves_by_route),
        )


def _leaves_to_probe(
    tree: KMeansTree,
    sizes: Sequence[int],
    visits: int,
    least_rows: int,
    query: np.ndarray,
) -> Iterator[int]:
    for leaf in _non_empty_leaves(tree, sizes, query):
        yield leaf
        visits = visits - 1
        least_rows = least_rows - sizes[leaf]
        if visits <= 0 and least_rows <= 0:
            return


def _non_empty_leaves(
    tree: KMeansTree, leaf_sizes: Sequence[int], query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_first(query) if leaf_sizes[leaf])


def _search_shard(
    k: int, dimensions: int, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """For each query in ``visitors``, return the top ``k`` shard rows (``residents``) from the leaves it probes."""
    if not visitors.num_rows or not residents.num_rows:
        return _FOUND.empty_table()
    residents = residents.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
    vectors = _to_matrix(residents["embedding"].combine_chunks(), dimensions)
    ids = residents["vec_id"].to_numpy()
    leaves = residents["leaf"].to_numpy()
    queries = _to_matrix(visitors["embedding"].combine_chunks(), dimensions)
    query_ids = visitors["vec_id"].to_numpy()
    leaves_by_query = visitors["leaves"].combine_chunks()
    probe_leaves = leaves_by_query.flatten().to_numpy()
    leaf_order = np.argsort(probe_leaves, kind="stable")
    probe_leaves = probe_leaves[leaf_order]
    probe_queries = leaves_by_query.value_parent_indices().to_numpy()[leaf_order]

    # Rounding in a matrix product varies by row, so use it only to shortlist candidates within this tolerance.
    tolerance = 1e-15 * dimensions * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    top_scores = np.full((len(queries), k), np.finfo(float).min)
    candidates = []
    leaf_offsets = np.append(np.flatnonzero(changes(leaves)), len(leaves))
    for start, end in zip(leaf_offsets, leaf_offsets[1:]):
        leaf_queries = probe_queries[
            slice(*np.searchsorted(probe_leaves, [leaves[start], leaves[start] + 1]))
        ]
        scores = queries[leaf_queries] @ vectors[start:end].T
        scores[query_ids[leaf_queries, None] == ids[start:end]] = -np.inf
        top_scores[leaf_queries] = np.partition(
            np.hstack([top_scores[leaf_queries], scores]), -k, axis=1
        )[:, -k:]
        query_idx, row_idx = np.nonzero(
            scores + tolerance[leaf_queries, None] >= top_scores[leaf_queries, :1]
        )
        candidates.append(
            (leaf_queries[query_idx], start + row_idx, scores[query_idx, row_idx])
        )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*candidates))
    is_candidate = approx_scores + tolerance[query_idx] >= top_scores[query_idx, 0]
    query_idx = query_idx[is_candidate]
    row_idx = row_idx[is_candidate]

    scores = np.zeros(len(query_idx))
    for dimension in range(dimensions):
        scores += queries[query_idx, dimension] * vectors[row_idx, dimension]
    top_idx = _top_n_per_group(
        query_idx, np.lexsort((ids[row_idx], -scores, query_idx)), k
    )
    return pa.table(
        [
            query_ids[query_idx[top_idx]],
            ids[row_idx[top_idx]],
            scores[top_idx],
            leaves[row_idx[top_idx]],
        ],
        schema=_FOUND,
    )


def _top_n_per_group(groups: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the first ``count`` rows of each group. ``order`` must sort the rows by group."""
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < count
    ]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: SavedResult, size: int, seed: int) -> DataFrame:
    return bounded_sample(
        vectors.rows, F.xxhash64(F.lit(seed), "vec_id"), size, vectors.count
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
