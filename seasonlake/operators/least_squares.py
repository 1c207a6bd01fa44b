"""Solve many independent ridge regressions in which each equation models a target as a sum of unknowns.

Every problem is solved by conjugate gradients with a diagonal preconditioner, to the same tolerance. Problem size
only determines the execution strategy: small problems run in a single task, and large ones are distributed.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import (
    SavedResult,
    checkpoint,
    materialize,
    persisted,
    delete_materialized,
    save_with_metrics,
    get_shuffle_partitions,
)

# Maximum number of terms (equations times their unknowns) solved in one task: about 15 MB of working memory.
MAX_TERMS_PER_TASK = 300_000

# Maximum distance between a computed solution and the exact one.
TOLERANCE = 1e-5

_MAX_ITERATIONS = 10_000
_STEPS_PER_CHECKPOINT = 3

# Pickle this module by value so that executors can run the solver without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(equations_df: DataFrame, penalty: float) -> DataFrame:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared unknowns for each problem.

    ``equations_df`` has ``problem``, an array of distinct ``unknowns`` and a ``target``. The result has one row
    per ``problem`` and ``unknown``, with the number of ``equations`` it appears in and its fitted ``value``.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive for the solution to be unique.")
    equations_df = equations_df.filter("size(unknowns) > 0").selectExpr(
        "problem", "unknowns", "double(target) target"
    )
    equations_df = checkpoint(equations_df)
    sizes_df = equations_df.groupBy("problem").agg(
        F.sum(F.size("unknowns")).alias("terms")
    )
    large = save_with_metrics(
        sizes_df.filter(F.col("terms") > MAX_TERMS_PER_TASK).select("problem")
    )
    if not large.count:
        return _solve_per_partition(equations_df, penalty)
    small_df = _solve_per_partition(
        equations_df.join(large.for_join(), "problem", "left_anti"), penalty
    )
    return small_df.union(
        _solve_distributed(
            equations_df.join(large.for_join(), "problem", "left_semi"), penalty
        )
    )


def _convergence_threshold(penalty: float) -> float:
    """Return the squared residual norm at which to stop. The error is bounded by the residual norm / penalty."""
    return (TOLERANCE * penalty) ** 2


def _solve_per_partition(equations_df: DataFrame, penalty: float) -> DataFrame:
    """Solve problems from sorted Arrow batches, because a grouped map's per-group overhead exceeds the solve time."""
    # The rows are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
    partitioned_df = equations_df.repartition(
        get_shuffle_partitions(equations_df.sparkSession), "problem"
    )
    return partitioned_df.sortWithinPartitions("problem").mapInArrow(
        lambda batches: (
            _solve_problem(table, penalty)
            for table in _group_batches_by_problem(batches)
        ),
        "problem string, unknown string, equations bigint, value double",
    )


def _group_batches_by_problem(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in itertools.pairwise(
            [0, *pc.run_end_encode(batch["problem"]).run_ends.to_pylist()]
        )
    )
    for _, problem_batches in itertools.groupby(
        runs, key=lambda run: run["problem"][0].as_py()
    ):
        yield pa.Table.from_batches(list(problem_batches))


def _solve_problem(table: pa.Table, penalty: float) -> pa.RecordBatch:
    unknowns = table["unknowns"].combine_chunks()
    terms = unknowns.flatten().dictionary_encode()
    equation_idx = np.repeat(np.arange(len(unknowns)), unknowns.value_lengths())
    unknown_idx = terms.indices.to_numpy()
    solution = _conjugate_gradients(
        equation_idx, unknown_idx, table["target"].to_numpy(), penalty
    )
    return pa.record_batch(
        {
            "problem": pa.repeat(table["problem"][0], len(solution)),
            "unknown": terms.dictionary,
            "equations": np.bincount(unknown_idx),
            "value": solution,
        }
    )


def _conjugate_gradients(
    equation_idx: np.ndarray,
    unknown_idx: np.ndarray,
    targets: np.ndarray,
    penalty: float,
):
    diagonal = np.bincount(unknown_idx) + penalty
    solution = np.zeros(len(diagonal))
    residual = np.bincount(unknown_idx, targets[equation_idx])
    direction = residual / diagonal
    rho = residual @ direction
    for _ in range(_MAX_ITERATIONS):
        if residual @ residual <= _convergence_threshold(penalty):
            return solution
        equation_sums = np.bincount(equation_idx, direction[unknown_idx])
        product = (
            np.bincount(unknown_idx, equation_sums[equation_idx]) + penalty * direction
        )
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    raise ArithmeticError("A regression did not converge.")


def _solve_distributed(equations_df: DataFrame, penalty: float) -> DataFrame:
    # Aggregate equations with the same unknowns into a single equation weighted by their count.
    weighted_df = (
        equations_df.withColumn("unknowns", F.sort_array("unknowns"))
        .groupBy("problem", "unknowns")
        .agg(F.count("*").alias("copies"), F.sum("target").alias("target"))
    )
    # Caching preserves the partitioning, which saves a shuffle per iteration when the unknowns can be broadcast.
    with persisted(weighted_df):
        return _iterate_until_converged(
            weighted_df.withColumn("unknown", F.explode("unknowns")), penalty
        )


def _iterate_until_converged(terms_df: DataFrame, penalty: float) -> DataFrame:
    """Run distributed conjugate gradients on all problems at once. Only a few sums per problem go to a single task."""
    initial_state = save_with_metrics(
        terms_df.groupBy("problem", "unknown")
        .agg(F.sum("copies").alias("equations"), F.sum("target").alias("residual"))
        .withColumn("diagonal", F.col("equations") + penalty)
        .withColumns({"value": F.lit(0.0), "direction": F.expr("residual / diagonal")})
    )
    state_df = checkpoint_df = cached_df = initial_state.rows
    for iteration in range(1, _MAX_ITERATIONS + 1):
        directions_df = state_df.select("problem", "unknown", "direction")
        products_df = _multiply_normal_matrix(
            terms_df,
            (
                F.broadcast(directions_df)
                if initial_state.fits_broadcast
                else directions_df
            ),
        )
        penalised_product = F.col("product") + penalty * F.col("direction")
        state_df = state_df.join(products_df, ["problem", "unknown"]).withColumn(
            "product", penalised_product
        )
        # Cache the state, and replace the checkpoint table every few iterations to truncate the lineage.
        if iteration % _STEPS_PER_CHECKPOINT:
            state_df.persist()
        else:
            state_df = materialize(state_df)
            delete_materialized(checkpoint_df)
            checkpoint_df = state_df
        step_sizes = _compute_step_sizes(state_df, penalty)
        cached_df.unpersist()
        cached_df = state_df
        if not step_sizes.metrics["unsolved"]:
            solution_df = checkpoint(
                state_df.select("problem", "unknown", "equations", "value")
            )
            cached_df.unpersist()
            delete_materialized(checkpoint_df)
            return solution_df
        updates = {
            "value": F.expr("value + step * direction"),
            "residual": F.expr("residual - step * product"),
        }
        state_df = (
            state_df.join(step_sizes.for_join(), "problem")
            .withColumns(updates)
            .withColumn(
                "direction", F.expr("residual / diagonal + momentum * direction")
            )
            .select(initial_state.rows.columns)
        )
    raise ArithmeticError("The regression of a large problem did not converge.")


def _multiply_normal_matrix(terms_df: DataFrame, directions_df: DataFrame) -> DataFrame:
    """Multiply the search direction by A^T A: sum it per equation, then sum those totals per unknown."""
    equation_sums_df = (
        terms_df.join(directions_df, ["problem", "unknown"])
        .groupBy("problem", "unknowns")
        .agg(F.expr("sum(copies * direction)").alias("total"))
    )
    exploded_df = equation_sums_df.select(
        "problem", F.explode("unknowns").alias("unknown"), "total"
    )
    return exploded_df.groupBy("problem", "unknown").agg(
        F.sum("total").alias("product")
    )


def _compute_step_sizes(state_df: DataFrame, penalty: float) -> SavedResult:
    """Compute each problem's ``step`` and ``momentum`` in one aggregation. Both are zero once it has converged."""
    sums_df = state_df.groupBy("problem").agg(
        (F.expr("sum(residual * residual)") > _convergence_threshold(penalty)).alias(
            "unsolved"
        ),
        F.expr("sum(residual * residual / diagonal) AS energy"),
        F.expr("sum(direction * product) AS curvature"),
        F.expr("sum(residual * product / diagonal) AS mixed"),
        F.expr("sum(product * product / diagonal) AS squared"),
    )
    step_sizes_df = sums_df.withColumn(
        "step", F.expr("IF(unsolved, energy / curvature, 0)")
    ).selectExpr(
        "problem",
        "unsolved",
        "step",
        "IF(unsolved, (energy - 2 * step * mixed + step * step * squared) / energy, 0) AS momentum",
    )
    return save_with_metrics(step_sizes_df, unsolved=F.count_if("unsolved"))
