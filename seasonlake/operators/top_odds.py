"""Estimate the probability of a top-k finish within a group by vectorised Monte Carlo simulation.

Each match's outcomes are seeded by its key, so they are identical for all participants, across tasks and retries.
A member's trials are therefore generated on demand and never shuffled or persisted.

A group's members are hash-partitioned into shards of bounded size. Most groups have one shard and need a single pass.
For a large group, each shard first computes its top-k win counts per trial, which are merged to find the top-k cutoff.
"""

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seasonlake.cluster import estimate_num_partitions, save_with_metrics

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A term is one input row: a member's current win count, or its participation in one unplayed match.
TERMS_PER_SHARD = 2048
_TERMS_PER_TASK = 200_000
_ROWS_PER_BATCH = 256


def top_odds(
    standings_df: DataFrame,
    schedule_df: DataFrame,
    group_col: str,
    member_col: str,
    *,
    places: int,
    trials: int,
) -> DataFrame:
    """Estimate each member's probability (``odds``) that fewer than ``places`` others in its group end with more wins.

    ``standings_df`` has each member's current ``wins``. ``schedule_df`` has one row per member and unplayed match: the
    match ``key``, the success probability of its Bernoulli trial (``chance``), and whether the member wins on success
    or on failure (``wins_on_hit``). Both inputs are read three times.
    """

    def compute_shard_top_k(shard: pa.Table) -> pa.Table:
        packed = _top_k_wins(
            _compute_final_wins(shard, member_col, trials)[1], places
        ).tobytes()
        return shard.select([group_col, "shards"])[:1].append_column(
            "packed", pa.array([packed])
        )

    def merge_top_k(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _top_k_wins(
            np.hstack(
                np.broadcast_arrays(left.reshape(-1, places), right.reshape(-1, places))
            ),
            places,
        )

    def extract_cutoffs(packed: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.frombuffer(buf, np.int32)[::places].tobytes()
                for buf in packed.to_pylist()
            ],
            pa.binary(),
        )

    def compute_shard_odds(shard: pa.Table) -> pa.Table:
        members, wins = _compute_final_wins(
            shard.filter(shard["cut"].is_null()), member_col, trials
        )
        packed_cutoffs = shard["cut"].drop_null().to_pylist()
        cutoffs = (
            np.frombuffer(packed_cutoffs[0], np.int32)
            if packed_cutoffs
            else _top_k_wins(wins, places)[:, 0]
        )
        odds = np.mean(wins >= cutoffs[:, None], axis=0)
        return pa.table(
            {
                group_col: shard[group_col][: len(members)],
                member_col: members,
                "odds": odds,
            }
        )

    terms_df = (
        schedule_df.withColumn("seed", F.xxhash64("key"))
        .drop("key")
        .unionByName(standings_df, allowMissingColumns=True)
    )
    group_sizes = save_with_metrics(
        terms_df.groupBy(group_col).count(), terms=F.zeroifnull(F.sum("count"))
    )
    num_partitions = estimate_num_partitions(
        terms_df.sparkSession, group_sizes.metrics["terms"], _TERMS_PER_TASK
    )
    sharded_df = (
        terms_df.join(group_sizes.for_join(), group_col)
        .withColumn("shards", F.ceil(F.col("count") / TERMS_PER_SHARD))
        .withColumn("shard", F.pmod(F.xxhash64(member_col), F.col("shards")))
        .drop("count")
    )

    def apply_per_shard(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], *schema_exprs: str
    ) -> DataFrame:
        shards = df.repartition(num_partitions, group_col, "shard").groupBy(
            group_col, "shard"
        )
        return shards.applyInArrow(func, df.selectExpr(*schema_exprs).schema)

    top_k_df = apply_per_shard(
        sharded_df.where("shards > 1"),
        compute_shard_top_k,
        group_col,
        "shards",
        "X'' AS packed",
    )
    cutoffs_df = (
        _reduce_packed_arrays(top_k_df, [group_col, "shards"], merge_top_k)
        .withColumn("cut", F.arrow_udf(extract_cutoffs, "binary")("packed"))
        .selectExpr(group_col, "explode(sequence(0, shards - 1)) AS shard", "cut")
    )
    return apply_per_shard(
        sharded_df.unionByName(cutoffs_df, allowMissingColumns=True),
        compute_shard_odds,
        group_col,
        member_col,
        "0D AS odds",
    )


def _compute_final_wins(
    terms: pa.Table, member_col: str, trials: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the members and their simulated win totals: one row per trial, or a single row if no matches remain."""
    members = terms[member_col].unique()
    terms = terms.append_column("number", pc.index_in(terms[member_col], members))
    standings = terms.filter(terms["chance"].is_null())
    schedule = terms.filter(terms["chance"].is_valid())
    wins = np.zeros((len(members), trials if len(schedule) else 1), np.int32)
    wins[standings["number"].to_numpy()] = standings["wins"].to_numpy()[:, None]
    schedule_rows = sorted(
        zip(
            *(
                schedule[name].to_pylist()
                for name in ("seed", "chance", "number", "wins_on_hit")
            )
        )
    )
    for (seed, probability), participants in itertools.groupby(
        schedule_rows, lambda row: row[:2]
    ):
        successes = np.random.default_rng(seed % 2**64).random(trials) < probability
        for _, _, member_idx, wins_on_success in participants:
            wins[member_idx] += successes if wins_on_success else ~successes
    return members, wins.T


def _top_k_wins(wins: np.ndarray, places: int) -> np.ndarray:
    """Return each trial's top ``places`` win counts in ascending order, padded with -1 if there are too few members."""
    padded = np.full((len(wins), max(wins.shape[1], places)), -1, np.int32)
    padded[:, : wins.shape[1]] = wins
    padded.sort()
    return padded[:, -places:]


def _reduce_packed_arrays(
    df: DataFrame, key_cols: Sequence[str], combine: Callable
) -> DataFrame:
    """Reduce the ``packed`` arrays by key, first within each partition and then across partitions."""
    schema = df.schema

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reduced_rows = (
            key
            | {
                "packed": reduce(
                    combine, (np.frombuffer(row["packed"], np.int32) for row in group)
                ).tobytes()
            }
            for key, group in itertools.groupby(
                rows, lambda row: {name: row[name] for name in key_cols}
            )
        )
        while batch_rows := list(itertools.islice(reduced_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    def reduce_within_partitions(input_df: DataFrame) -> DataFrame:
        return input_df.sortWithinPartitions(*key_cols).mapInArrow(
            reduce_batches, schema
        )

    return reduce_within_partitions(reduce_within_partitions(df).repartition(*key_cols))
