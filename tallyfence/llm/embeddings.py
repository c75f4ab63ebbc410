"""Find near-duplicate embeddings with E8 lattice LSH, verifying candidates by cosine similarity.

Identical vectors are deduplicated first. The hash tables store only integers, and a vector is
shuffled only to buckets where it collides with another. Tasks return edge counts and spanning
forests rather than all pairs, and dense clusters of near-duplicates are verified against their
centroid instead of pairwise.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
)

from tallyfence.llm.arrays import normalize_vectors
from tallyfence.llm.components import connected_components
from tallyfence.llm.crowds import Crowds
from tallyfence.llm.lattice import LatticeIndex
from tallyfence.llm.tiles import find_verified_edges
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot, snapshot, store

THRESHOLD = 0.95
RECALL = 0.98
TILE_SIZE = 1024

_VECTORS_PER_BATCH = 512


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows match if the double-precision cosine similarity of their ``embedding`` is at least
    ``threshold``. There are no false positives. Pairs exactly at the threshold are found with
    probability ``recall``, more similar pairs with higher probability, and identical vectors
    always. ``component_id`` is the smallest id in the connected component, and rows with that id
    are kept. ``tile_side`` does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match each other. Duplicate rows match each other. A null
    id is the smallest only if its component has no other id. An empty table gives an empty result,
    and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and tile_side >= 1):
        raise ValueError("Need 0 < threshold <= 1, 0 < recall < 1 and tile_side >= 1")
    df = vectors.select(col("vec_id").cast("long"), "embedding").toDF(
        "vec_id", "vector"
    )
    deduped = df.groupBy("vector").agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    valid_vectors = deduped.filter(_is_finite_nonzero(col("vector")))
    nodes = store(valid_vectors.withColumn("node", monotonically_increasing_id()))

    n_vectors = nodes.count()
    index = LatticeIndex.tuned(n_vectors, threshold, recall)
    bucketize = partial(
        _assign_buckets, index=index, crowds=Crowds.find(nodes, n_vectors, threshold)
    )
    bucketed = store(
        nodes.mapInArrow(
            bucketize, "node long, copies long, crowd long, cells array<long>"
        )
    )
    bucket_edges = find_verified_edges(nodes, bucketed, index, threshold, tile_side)
    edges = store(bucket_edges.union(_build_intra_cluster_edges(bucketed)))
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("n").alias("partners"))
    connected_nodes = degrees.join(connected_components(nodes, edges), "node")

    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    summaries = nodes.join(connected_nodes, "node", "left").select(
        "vector",
        n_links.alias("n_links"),
        coalesce("component_id", "id").alias("first"),
    )
    duplicates = large_snapshot(summaries.filter(col("n_links") > 0))
    component_id = coalesce("first", "vec_id")
    return join_group_summary(df, duplicates, ["vector"], null_safe=False).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _build_intra_cluster_edges(bucketed: DataFrame) -> DataFrame:
    members = bucketed.dropna(subset=["crowd"])
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("rows")
    )
    joined = join_group_summary(
        members, snapshot(totals), ["crowd"], "inner", null_safe=False
    )
    return joined.select("node", "hub", col("rows") - col("copies"))


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex, crowds: Crowds
) -> Iterator[pa.RecordBatch]:
    """Assign each vector its dense cluster and its buckets in every hash table.

    Bucket ids are offset to keep different tables and vector dimensions separate.
    """
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            unit_vectors, dims = (
                normalize_vectors(chunk["vector"]),
                chunk["vector"].value_lengths().to_numpy(),
            )
            offsets = dims[:, None] * np.int64(index.tables)
            buckets = np.hstack(
                [
                    index.cells(unit_vectors, t) + offsets + t
                    for t in range(index.tables)
                ]
            )
            bucket_lists = pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), buckets.shape[1]
            )
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "copies": chunk["copies"],
                    "crowd": crowds.assign(unit_vectors, dims),
                    "cells": bucket_lists.cast(pa.list_(pa.int64())),
                }
            )
