"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014), for inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10
_MAX_DEPTH = 32


@dataclass(frozen=True)
class KMeansTree:
    """A tree node. Leaves have no children and are numbered left to right, so each node covers a range of leaf IDs.

    For each child, ``centres`` holds its centroid and ``promise`` the expected score gain of its best leaf over that
    centroid for a unit-norm query. This makes nodes at different depths comparable.
    """

    leaves: range
    children: tuple["KMeansTree", ...] = ()
    centres: np.ndarray | None = None
    promise: np.ndarray | None = None

    @classmethod
    def fit(
        cls, sample: np.ndarray, *, leaf_size: int, branching: int, seed: int
    ) -> "KMeansTree":
        rng = np.random.default_rng(seed)

        def build_subtree(
            points: np.ndarray, first_leaf_id: int, depth: int
        ) -> tuple[KMeansTree, np.ndarray]:
            """Recursively build a subtree and return it with its leaf centroids."""
            cluster_count = (
                min(branching, math.ceil(len(points) / leaf_size))
                if depth < _MAX_DEPTH
                else 1
            )
            centroids = _k_means(points, cluster_count, rng)
            if len(centroids) == 1:
                return cls(range(first_leaf_id, first_leaf_id + 1)), centroids
            labels = _nearest_centroids(points, centroids)
            children = []
            leaf_centroids_by_child = []
            next_leaf_id = first_leaf_id
            for cluster_id in range(len(centroids)):
                child, leaf_centroids = build_subtree(
                    points[labels == cluster_id], next_leaf_id, depth + 1
                )
                children.append(child)
                leaf_centroids_by_child.append(leaf_centroids)
                next_leaf_id = child.leaves.stop
            # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above their mean.
            expected_gain = np.array(
                [
                    math.sqrt(2 * math.log(len(group)) * group.var(axis=0).mean())
                    for group in leaf_centroids_by_child
                ]
            )
            return cls(
                range(first_leaf_id, next_leaf_id),
                tuple(children),
                centroids,
                expected_gain,
            ), np.vstack(leaf_centroids_by_child)

        return build_subtree(sample, 0, 0)[0] if len(sample) else cls(range(1))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, found by following the nearest centroid at every level."""
        leaf_ids = np.full(len(vectors), self.leaves.start, np.int32)
        if self.children and len(vectors):
            labels = _nearest_centroids(vectors, self.centres)
            for cluster_id, child in enumerate(self.children):
                leaf_ids[labels == cluster_id] = child.assign(
                    vectors[labels == cluster_id]
                )
        return leaf_ids

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0, self)]
        while queue:
            _, leaf_id, node = heapq.heappop(queue)
            if not node.children:
                yield leaf_id
                continue
            for score, child in zip(
                (node.centres @ query + query_norm * node.promise).tolist(),
                node.children,
            ):
                heapq.heappush(queue, (-score, child.leaves.start, child))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - 0.5 * np.vecdot(centroids, centroids)).argmax(axis=1)


def _k_means(
    points: np.ndarray, cluster_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``cluster_count`` centroids using k-means++ initialisation, dropping empty clusters."""
    initial_centroids = [points[rng.integers(len(points))]]
    squared_distances = np.inf
    while len(initial_centroids) < cluster_count:
        squared_distances = np.minimum(
            squared_distances, np.square(points - initial_centroids[-1]).sum(axis=1)
        )
        if not 0 < squared_distances.sum() < np.inf:
            break
        initial_centroids.append(
            points[
                rng.choice(len(points), p=squared_distances / squared_distances.sum())
            ]
        )
    centroids = np.array(initial_centroids)
    for _ in range(_LLOYD_STEPS if len(initial_centroids) > 1 else 1):
        labels = _nearest_centroids(points, centroids)
        centroids = np.array(
            [
                points[labels == cluster_id].mean(axis=0)
                for cluster_id in np.unique(labels)
            ]
        )
    return centroids[np.unique(_nearest_centroids(points, centroids))]
