"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is saved to shared storage, which truncates lineage and limits the cost of a lost executor to one
iteration. Results are measured on write: small ones are broadcast when joined to the edges, and large ones use
a shuffle join, where adaptive query execution splits the skewed partitions of high-degree nodes.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import (
    SavedResult,
    checkpoint,
    materialize,
    persisted,
    delete_materialized,
    save_with_metrics,
)

_MAX_UNION_INPUTS = 32
_ORDERED_PASSES = 3


def pagerank(
    nodes_df: DataFrame, edges_df: DataFrame, *, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank for a fixed number of iterations and return ``node`` and ``rank``. The ranks sum to 1.

    ``nodes_df`` lists each ``node`` at least once, and ``edges_df`` has ``source``, ``target`` and ``weight``. The
    rank of a sink (a node with no outgoing edges) is redistributed evenly across all nodes.
    """
    with persisted(edges_df):
        weights_df = nodes_df.selectExpr("node", "0L AS weight").union(
            edges_df.select("source", "weight")
        )
        outflows_df = weights_df.groupBy("node").agg(F.sum("weight").alias("outflow"))
        # Iterate on numeric IDs instead of names. The generated IDs must be saved to stay stable.
        indexed = save_with_metrics(
            outflows_df.withColumn("id", F.monotonically_increasing_id()),
            sinks=F.expr("count_if(outflow = 0)"),
        )
        transitions_df = materialize(
            edges_df.join(
                indexed.for_join().selectExpr("node AS source", "id", "outflow"),
                "source",
            )
            .join(
                indexed.for_join().selectExpr("node AS target", "id AS target_id"),
                "target",
            )
            .selectExpr("id", "target_id", "weight / outflow AS share")
        )
    zero_inflow_df = indexed.rows.selectExpr(
        "id", "outflow = 0 AS is_sink", "0D AS inflow"
    )
    n_nodes = max(indexed.count, 1)
    ranks_df = indexed.for_join().withColumn("rank", F.lit(1 / n_nodes))
    sink_mass = indexed.metrics["sinks"] / n_nodes
    for _ in range(iterations):
        base_rank = (1 - damping + damping * sink_mass) / n_nodes
        result = save_with_metrics(
            transitions_df.join(ranks_df, "id")
            .selectExpr("target_id AS id", "false AS is_sink", "rank * share AS inflow")
            .union(zero_inflow_df)
            .groupBy("id")
            .agg(
                F.max("is_sink").alias("is_sink"),
                (base_rank + damping * F.sum("inflow")).alias("rank"),
            ),
            stranded=F.expr("nvl(sum(IF(is_sink, rank, 0)), 0)"),
        )
        ranks_df = result.for_join()
        sink_mass = result.metrics["stranded"]
    delete_materialized(transitions_df)
    return indexed.rows.join(ranks_df.select("id", "rank"), "id").select("node", "rank")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an undirected edge ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the smallest hash, which shrinks even a long chain by a constant factor per pass. The first passes use the
    smallest neighbour instead, which collapses a star centred on its smallest node in one pass. Each component
    is labelled with an arbitrary one of its nodes.
    """
    mappings: list[SavedResult] = []
    remaining_edges = _distinct_edges(edges_df)
    while remaining_edges.count:
        neighbours_df = remaining_edges.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        min_by_hash = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(len(mappings)))
        )
        representative = (
            F.min("neighbour") if len(mappings) < _ORDERED_PASSES else min_by_hash
        )
        mapping = save_with_metrics(
            neighbours_df.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        previous_edges_df = remaining_edges.rows
        remaining_edges = _distinct_edges(
            previous_edges_df.join(mapping.for_join().toDF("a", "merged_a"), "a")
            .join(mapping.for_join().toDF("b", "merged_b"), "b")
            .selectExpr("merged_a AS a", "merged_b AS b")
        )
        delete_materialized(previous_edges_df)
    if not mappings:
        return remaining_edges.rows.toDF("node", "component")
    delete_materialized(remaining_edges.rows)
    # Compose the mappings in reverse order (smallest first), so the largest is joined only once.
    labels_df = mappings.pop().rows
    for mapping in reversed(mappings):
        relabelled_df = mapping.rows.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = relabelled_df.selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return labels_df


def _distinct_edges(edges_df: DataFrame) -> SavedResult:
    undirected_df = edges_df.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return save_with_metrics(undirected_df.distinct(), materialize)


def hop_distances(groups_df: DataFrame, start_node: str) -> DataFrame:
    """Return each ``node`` and its ``distance`` from ``start_node`` (null if unreachable) using breadth-first search.

    Each row of ``groups_df`` has an array of ``members`` that are all one hop apart. Groups are kept as arrays and
    never expanded into pairwise edges.
    """
    memberships_df = materialize(groups_df).select(
        "members", F.explode("members").alias("node")
    )
    nodes_df = memberships_df.select("node")
    previous_frontier = frontier = save_with_metrics(
        nodes_df.filter(F.col("node") == start_node).distinct()
    )
    level_dfs = []
    for distance in itertools.count():
        if not frontier.count:
            break
        level_dfs.append(frontier.rows.withColumn("distance", F.lit(distance)))
        if len(level_dfs) > _MAX_UNION_INPUTS:
            level_dfs = [
                checkpoint(reduce(DataFrame.union, level_dfs).hint("rebalance"))
            ]
        frontier_groups_df = memberships_df.join(
            frontier.for_join(), "node", "left_semi"
        )
        # An already visited neighbour can only be in the current or the previous frontier.
        unvisited_df = (
            frontier_groups_df.select(F.explode("members").alias("node"))
            .distinct()
            .join(frontier.for_join(), "node", "left_anti")
            .join(previous_frontier.for_join(), "node", "left_anti")
        )
        previous_frontier = frontier
        frontier = save_with_metrics(unvisited_df)
    all_nodes_df = nodes_df.withColumn("distance", F.lit(None).cast("int"))
    return (
        reduce(DataFrame.union, level_dfs, all_nodes_df)
        .groupBy("node")
        .agg(F.min("distance").alias("distance"))
    )
