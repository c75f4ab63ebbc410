"""Partition the vectors in each lattice cell into bounded-size tiles and compare them pairwise.

A cell's indexed vectors (``resident``) have it as their primary cell. Its query vectors
(``visitor``) are all vectors that probe it, including the indexed ones. Indexed vectors are hashed
to the rows of a grid and query vectors to its columns, so each query/indexed pair lands in exactly
one tile and a skewed cell is spread across many tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyfence.llm.arrays import split_by_size, normalize_vectors, union_pairs
from tallyfence.llm.lattice import LatticeIndex
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot

_MEMBERS_PER_MATRIX = 256


def find_verified_edges(
    nodes: DataFrame,
    placed: DataFrame,
    index: LatticeIndex,
    threshold: float,
    side: int,
) -> DataFrame:
    """Return, per tile, each matched node ``a``, a connected node ``b`` and its match count ``n``.

    ``nodes`` has columns ``node``, ``copies`` and ``vector``. ``placed`` has each node's ``cells``
    and ``crowd`` (its dense cluster, if any). Each edge is counted in exactly one tile, and edges
    within a cluster are excluded.
    """
    member = struct("node", "copies", "clique", "resident", "visitor", "vector")
    assigned = (
        _seats(placed, index, side).join(nodes, "node").repartition("cell", "tile")
    )
    tiles = assigned.groupBy("cell", "tile", "table").agg(
        collect_list(member).alias("members")
    )
    verify = partial(_verify_tiles, index=index, threshold=threshold)
    return tiles.select("table", "members").mapInArrow(verify, "a long, b long, n long")


def _seats(placed: DataFrame, index: LatticeIndex, side: int) -> DataFrame:
    """Return tile assignments: one row per node and tile in which it may form a candidate pair.

    If a cell contains exactly one cluster, its members are assigned to the last (inner) rows and
    columns of the grid, and the tiles that would hold only intra-cluster pairs are skipped.
    """
    entries = placed.select("node", "crowd", posexplode("cells").alias("slot", "cell"))
    is_primary = col("slot") % index.probes == 0
    is_unclustered = col("crowd").isNull()
    has_single_cluster = coalesce(F.min("crowd") == F.max("crowd"), lit(False))

    def count_blocks(axis: str, condition: Column) -> list[Column]:
        inner_nodes = when(
            has_single_cluster, count_if(condition & ~is_unclustered)
        ).otherwise(0)
        outer_blocks = ceil((count_if(condition) - inner_nodes) / side)
        return [
            outer_blocks.alias(f"outer_{axis}"),
            (outer_blocks + ceil(inner_nodes / side)).alias(axis),
        ]

    sizes = entries.groupBy("cell").agg(
        *count_blocks("rows", is_primary),
        *count_blocks("columns", lit(True)),
        F.count("*").alias("n"),
    )
    grids = sizes.filter("rows > 0 and outer_columns > 0 and n > 1").drop("n")
    candidates = join_group_summary(
        entries, large_snapshot(grids), ["cell"], "inner", null_safe=False
    )
    is_inner = ~is_unclustered & (col("columns") > col("outer_columns"))

    def assign_block(axis: str) -> Column:
        outer_blocks = col(f"outer_{axis}")
        node_hash = xxhash64("node")
        inner_block = outer_blocks + pmod(node_hash, col(axis) - outer_blocks)
        return when(is_inner, inner_block).otherwise(pmod(node_hash, outer_blocks))

    def get_target_blocks(axis: str) -> Column:
        count = when(is_inner, col(f"outer_{axis}")).otherwise(col(axis))
        return F.slice(sequence(lit(0), count), 1, count.cast("int"))

    width, tile = col("columns"), col("tile")
    query_tiles = transform(
        get_target_blocks("rows"), lambda row: row * width + assign_block("columns")
    )
    indexed_tiles = transform(
        get_target_blocks("columns"),
        lambda column: assign_block("rows") * width + column,
    )
    tiles = when(is_primary, array_union(query_tiles, indexed_tiles)).otherwise(
        query_tiles
    )
    return candidates.withColumn("tile", explode(tiles)).select(
        "node",
        "cell",
        "tile",
        expr(f"slot div {index.probes}").alias("table"),
        coalesce(-1 - col("crowd"), col("node")).alias("clique"),
        when(is_primary, floor(tile / width) == assign_block("rows"))
        .otherwise(False)
        .alias("resident"),
        (tile % width == assign_block("columns")).alias("visitor"),
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], index: LatticeIndex, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Check each tile's candidate pairs against the cosine similarity threshold and yield edges.

    Small tiles are batched into one matrix multiplication, with cross-tile pairs masked out.
    """
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, end in split_by_size(sizes, _MEMBERS_PER_MATRIX):
            members = batch["members"][start:end].flatten()
            node, copies, clique, is_indexed, is_query = (
                members.field(name).to_numpy(zero_copy_only=False)
                for name in ("node", "copies", "clique", "resident", "visitor")
            )
            tile = np.repeat(np.arange(start, end), sizes[start:end])
            unit_vectors = normalize_vectors(members.field("vector"))
            queries = np.flatnonzero(is_query)
            indexed = np.flatnonzero(is_indexed)
            is_match = unit_vectors[queries] @ unit_vectors[indexed].T >= threshold
            is_match &= (tile[queries, None] == tile[indexed]) & (
                clique[queries, None] != clique[indexed]
            )
            tables = batch["table"].to_numpy()[tile[queries], None]
            is_ascending = node[queries, None] < node[indexed]
            _deduplicate_pairs(
                is_match,
                index,
                unit_vectors[queries],
                unit_vectors[indexed],
                tables,
                is_ascending,
            )
            if not is_match.any():
                continue

            counts = np.zeros(len(node), np.int64)
            roots = np.arange(len(node))
            left, right = np.nonzero(is_match)
            np.add.at(counts, queries[left], copies[indexed[right]])
            np.add.at(counts, indexed[right], copies[queries[left]])
            union_pairs(roots, queries[left], indexed[right])
            yield pa.record_batch({"a": node, "b": node[roots], "n": counts}).filter(
                counts > 0
            )


def _deduplicate_pairs(
    is_match: np.ndarray,
    index: LatticeIndex,
    query_vectors: np.ndarray,
    indexed_vectors: np.ndarray,
    tables: np.ndarray,
    is_ascending: np.ndarray,
) -> None:
    """Clear ``is_match`` in place for pairs counted by another tile, avoiding a shuffle of pairs.

    A pair is counted in the first hash table in which it collides. If each node probes the other's
    primary cell there, only the direction with the lower node ID as the query is kept.
    """
    for table in range(index.tables):
        pending = is_match & (tables >= table)
        if not pending.any():
            return
        rows = pending.any(axis=1)
        columns = pending.any(axis=0)
        query_cells = index.cells(query_vectors[rows], table)
        indexed_cells = index.cells(indexed_vectors[columns], table)
        forward = _probe_mask(query_cells, indexed_cells)
        reverse = _probe_mask(indexed_cells, query_cells).T
        pairs = np.ix_(rows, columns)
        collided_earlier = (forward | reverse) & (tables[rows] > table)
        is_match[pairs] &= ~(collided_earlier | reverse & ~is_ascending[pairs])


def _probe_mask(query_cells: np.ndarray, indexed_cells: np.ndarray) -> np.ndarray:
    primary_cells, inverse = np.unique(indexed_cells[:, 0], return_inverse=True)
    return (query_cells[:, :, None] == primary_cells).any(axis=1)[:, inverse]
