"""Distributed connected components using iterative graph contraction.

Each iteration merges every node into the neighbour with the lowest random priority, which removes a
constant fraction of the nodes (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via
local contractions", 2018). Iterations use partial aggregation and salted joins, so high-degree
nodes and giant components do not cause skew. Each result is written to the shared checkpoint
directory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tallyfence.llm.arrays import union_pairs
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import Snapshot, large_snapshot

# Stop contracting once at most this many edges (4 MB) remain, and finish with union-find.
MAX_LOCAL_EDGES = 250_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each connected ``node`` with its ``component_id``, the smallest reachable ``id``.

    ``nodes`` has one row per ``node`` with its ``id``. ``edges`` has the endpoints ``a`` and ``b``
    in either order, and may contain duplicates and self-loops.
    """
    labels = _label_components(edges, max_local_edges)
    members = join_group_summary(
        nodes.select("node", "id"), labels, ["node"], "inner", null_safe=False
    )
    min_ids = large_snapshot(
        members.groupBy("label").agg(F.min("id").alias("component_id"))
    )
    return join_group_summary(
        labels.table, min_ids, ["label"], "inner", null_safe=False
    ).drop("label")


def _label_components(edges: DataFrame, max_local_edges: int) -> Snapshot:
    """Assign each connected ``node`` a ``label`` that uniquely identifies its component."""
    graph, steps = _deduplicate_edges(edges), []
    while graph.num_rows > max_local_edges:
        steps.append(large_snapshot(_contract_graph(graph.table, seed=len(steps))))
        graph = _deduplicate_edges(
            _relabel(_relabel(graph.table, "a", steps[-1]), "b", steps[-1])
        )
    labels = large_snapshot(
        graph.table.coalesce(1).mapInArrow(
            _label_components_locally, "node long, label long"
        )
    )
    for step in reversed(steps):
        labels = large_snapshot(_relabel(step.table, "label", labels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> Snapshot:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return large_snapshot(ordered.filter(col("a") != col("b")).distinct())


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    def with_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("priority"),
            col(endpoint).alias("label"),
        )

    best = least(with_priority("a"), with_priority("b")).alias("best")
    candidates = edges.select(explode(array("a", "b")).alias("node"), best)
    return candidates.groupBy("node").agg(
        min_by("best.label", "best.priority").alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: Snapshot) -> DataFrame:
    label_mapping = labels.derive(labels.table.toDF(column, "new_label"))
    joined = join_group_summary(df, label_mapping, [column], null_safe=False)
    return joined.withColumn(column, coalesce("new_label", column)).drop("new_label")


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.split(indexes, 2))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
