"""Near-duplicate detection with MinHash LSH, b-bit similarity estimates and exact verification on shingle sets.

An LSH bucket (the documents that share a band) is never exploded into all of its pairs:

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each representative is compared with the pivot (smallest id) of each of its buckets. This connects a highly
   similar cluster of any size.
3. Only a bucket that still spans several components can contain a missing edge. Members outside its largest component
   are compared with the other members in bounded-size tiles, using signatures only.
4. Candidate pairs are verified on their shingle sets in bounded-size cells, and only edges that merge components are
   emitted.

Step 3 is quadratic in the number of members outside a bucket's largest component, which is the cost of not missing
any edge. The work is distributed across tasks.

Per-group aggregates are materialized before being joined back to the members. Spark can split a skewed key only when
both sides of the join come directly from a shuffle, and not when the join follows an aggregate on the same key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.cluster import checkpoint, save_with_metrics
from seasonlake.llm.arrays import changes, list_array, sizes_to_offsets, sliced_udf
from seasonlake.llm.inputs import text_or_empty
from seasonlake.llm.minhash import SKETCH_SCHEMA, MinHash
from seasonlake.operators.graphs import connected_components
from seasonlake.session import enable_skew_join_optimization

# A task compares two tiles of signatures or two cells of shingle sets. TILE_DOCS also limits the documents per cell.
TILE_DOCS = 512
CELL_SHINGLES = 1 << 19


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    A text with fewer words than the shingle size forms a single shingle. Null texts and texts without words never
    match. Rows with a null id never match either, and are kept. Rows that share an id are treated as one document,
    which can match through any of its texts. The similarity threshold is inclusive. Other columns are ignored, and
    empty input returns no rows.
    """
    spark = docs.sparkSession
    enable_skew_join_optimization(spark)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketch = sliced_udf(spark, minhash.sketches, SKETCH_SCHEMA)("text")
    sketches = checkpoint(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    )
    unique_docs = checkpoint(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    duplicate_edges = valid_sketches.join(
        unique_docs.selectExpr("digest", "doc_id AS a"), "digest"
    ).selectExpr("a", "doc_id AS b")

    members = checkpoint(_bucket_members(unique_docs))
    candidate_ids = save_with_metrics(members.select("doc_id").distinct())
    shingles = sliced_udf(spark, minhash.shingle_sets, "array<long>")("text")
    shingle_sets = checkpoint(
        texts.join(candidate_ids.for_join(), "doc_id", "left_semi").select(
            "doc_id", shingles.alias("shingles")
        )
    )

    labels = _label_components(
        duplicate_edges.union(
            _find_pivot_edges(members, unique_docs, shingle_sets, minhash)
        )
    )
    unresolved = save_with_metrics(_unresolved_members(members, labels))
    if unresolved.count:
        merged = _label_components(
            _find_remaining_edges(unresolved.rows, unique_docs, shingle_sets, minhash)
        ).toDF("component", "merged")
        # A document with no edges so far is a singleton component, labelled with its own id.
        new_labels = merged.selectExpr("component AS doc_id", "merged").join(
            labels, "doc_id", "left_anti"
        )
        labels = labels.join(merged, "component", "left").selectExpr(
            "doc_id", "nvl(merged, component) AS component"
        )
        labels = labels.union(new_labels)
    component_ids = save_with_metrics(
        labels.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )
    return (
        sketches.join(
            labels.join(component_ids.for_join(), "component"), "doc_id", "left"
        )
        .selectExpr("doc_id", "n_shingles", "nvl(smallest, doc_id) AS component_id")
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = save_with_metrics(
        group_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    ).for_join()
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return checkpoint(connected_components(edges).toDF("doc_id", "component"))


def _bucket_members(unique_docs: DataFrame) -> DataFrame:
    """Return ``band`` and ``doc_id`` for shared bands, with each bucket's ``size`` and ``pivot`` (smallest id)."""
    doc_bands = unique_docs.select("doc_id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    return doc_bands.join(
        save_with_metrics(buckets.filter("size > 1")).for_join(), "band"
    )


def _find_pivot_edges(
    members: DataFrame,
    unique_docs: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    signatures = unique_docs.select("doc_id", "signature")
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return (
        members.filter("pivot <> doc_id")
        .selectExpr("pivot AS a", "doc_id AS b")
        .distinct()
        .join(signatures.toDF("a", "signature_a"), "a")
        .join(signatures.toDF("b", "signature_b"), "b")
        .filter(
            minhash.estimate(F.col("signature_a"), F.col("signature_b"))
            >= minhash.least_estimate
        )
        .join(shingle_sets.toDF("a", "set_a"), "a")
        .join(shingle_sets.toDF("b", "set_b"), "b")
        .filter(
            minhash.is_link(
                intersection_size, F.size("set_a").cast("long") + F.size("set_b")
            )
        )
        .select("a", "b")
    )


def _unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with their ``tile`` and the number of tiles to compare against.

    Pivots are excluded because they have already been compared with every member. ``home`` is the bucket's smallest
    component label, used as a grouping key shared by all its members.
    """
    labelled = (
        members.filter("size > 2 AND doc_id <> pivot")
        .join(labels, "doc_id", "left")
        .selectExpr("band", "doc_id", "nvl(component, doc_id) AS component")
    )
    buckets = save_with_metrics(
        labelled.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.min("component").alias("home"),
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.max("count").alias("settled"),
            (F.sum("count") - F.max("count")).alias("stragglers"),
        )
        .filter("stragglers > 0")
    )
    # Tiles of outliers (members outside the largest component) are numbered first and compared with every tile.
    # The remaining tiles all hold the same component, so they need not be compared with each other.
    fits_one_tile = F.col("settled") + F.col("stragglers") <= TILE_DOCS
    in_outlier_tile = (F.col("component") != F.col("largest")) | fits_one_tile
    outlier_tiles = F.ceil(F.col("stragglers") / TILE_DOCS)
    main_tiles = F.when(fits_one_tile, 0).otherwise(
        F.ceil(F.col("settled") / TILE_DOCS)
    )
    return labelled.join(buckets.for_join(), "band").select(
        "band",
        "doc_id",
        "component",
        "home",
        F.when(in_outlier_tile, _hash_partition(outlier_tiles))
        .otherwise(outlier_tiles + _hash_partition(main_tiles))
        .alias("tile"),
        F.when(in_outlier_tile, outlier_tiles + main_tiles)
        .otherwise(outlier_tiles)
        .alias("tiles_to_meet"),
    )


def _find_remaining_edges(
    unresolved: DataFrame,
    unique_docs: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Find edges between components. Documents are co-located in cells by ``home`` to limit shingle set replication."""
    docs_with_home = checkpoint(
        unresolved.groupBy("doc_id", "component")
        .agg(F.min("home").alias("home"))
        .join(unique_docs.select("doc_id", "n_shingles", "signature"), "doc_id")
    )
    cell_fraction = F.greatest(
        F.col("n_shingles") / CELL_SHINGLES, F.lit(1 / TILE_DOCS)
    )
    cell_counts = save_with_metrics(
        docs_with_home.groupBy("home").agg(F.ceil(F.sum(cell_fraction)).alias("cells"))
    )
    cell_assignments = checkpoint(
        docs_with_home.join(cell_counts.for_join(), "home").select(
            "doc_id",
            "component",
            "signature",
            F.xxhash64("home", _hash_partition(F.col("cells"))).alias("cell"),
        )
    )
    candidate_cells = (
        unresolved.drop("component")
        .join(cell_assignments, "doc_id")
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("tiles_to_meet") - 1))
        )
        .groupBy("band", F.least("tile", "other"), F.greatest("tile", "other"))
        .agg(
            F.collect_list(F.struct(*cell_assignments.columns, "tile")).alias("members")
        )
        .select("members")
        .mapInArrow(
            partial(_find_candidate_cells, minhash), "doc_id long, cells array<long>"
        )
        .groupBy("doc_id")
        .agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set("cells")))).alias(
                "other"
            )
        )
    )
    return (
        candidate_cells.join(cell_assignments, "doc_id")
        .join(shingle_sets, "doc_id")
        .withColumns(
            {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: _verify_candidate_pairs(minhash, rows), "a long, b long"
        )
    )


def _hash_partition(num_partitions: Column) -> Column:
    """Range-partition the hash of ``doc_id``. Tiles and cells use the same hash, so a tile overlaps few cells."""
    return F.shiftright(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 33) * num_partitions, 31
    )


def _candidate_mask(
    minhash: MinHash,
    components: np.ndarray,
    signatures: np.ndarray,
    partition_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of candidate pairs from different components, across two tiles or cells or within a single one."""
    is_cross_partition = partition_ids[:, None] != partition_ids
    is_eligible = (components[:, None] != components) & (
        is_cross_partition if is_cross_partition.any() else True
    )
    return minhash.plausible(signatures.reshape(len(components), -1)) & is_eligible


def _find_candidate_cells(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each member of a tile pair, yield the cells that contain a candidate match from another component."""
    for batch in batches:
        members = batch["members"].flatten()
        signatures = (
            members.field("signature").flatten().to_numpy().reshape(len(members), -1)
        )
        components, cells, tiles = (
            members.field(name).to_numpy() for name in ("component", "cell", "tile")
        )
        offsets = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        matched_rows = []
        candidate_cells = []
        for start, end in zip(offsets, offsets[1:]):
            rows = start + np.argsort(cells[start:end])
            group_starts = np.flatnonzero(changes(cells[rows]))
            is_candidate = _candidate_mask(
                minhash, components[rows], signatures[rows], tiles[rows]
            )
            member_idx, cell_idx = np.logical_or.reduceat(
                is_candidate, group_starts, axis=1
            ).nonzero()
            matched_rows.append(rows[member_idx])
            candidate_cells.append(cells[rows[group_starts[cell_idx]]])
        matched_rows = np.concatenate(matched_rows)
        group_starts = np.flatnonzero(changes(matched_rows))
        cells_by_member = list_array(
            np.append(group_starts, len(matched_rows)), np.concatenate(candidate_cells)
        )
        yield pa.record_batch(
            {
                "doc_id": members.field("doc_id").take(matched_rows[group_starts]),
                "cells": cells_by_member,
            }
        )


def _verify_candidate_pairs(minhash: MinHash, rows: pa.Table) -> pa.Table:
    """Verify candidate pairs on their shingle sets, across two cells or within one. Skip pairs already connected."""
    components = rows["component"].to_numpy().copy()
    cells = rows["cell"].to_numpy()
    shingle_sets = rows["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    dict_encoded = shingle_sets.flatten().dictionary_encode()
    shingles = np.split(dict_encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1])
    signatures = rows["signature"].combine_chunks().flatten().to_numpy()
    is_candidate = np.triu(_candidate_mask(minhash, components, signatures, cells))

    edges = []
    in_current_set = np.zeros(len(dict_encoded.dictionary), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[row] & (components != components[row]))
        if not len(candidates):
            continue
        in_current_set[shingles[row]] = True
        is_shared = in_current_set.take(
            np.concatenate([shingles[candidate] for candidate in candidates])
        )
        in_current_set[shingles[row]] = False
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_components = np.unique(
            components[
                candidates[
                    minhash.is_link(intersection_sizes, sizes[candidates] + sizes[row])
                ]
            ]
        )
        edges += [(components[row], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
