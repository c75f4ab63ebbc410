"""Find near-duplicate documents using SimHash fingerprints and covering locality-sensitive hashing.

A covering family (Pagh, "Locality-sensitive hashing without false negatives", 2016) is a set of
bit masks such that two fingerprints within the Hamming radius collide under at least one mask.
Fingerprints are deduplicated first. A bucket that is still too large for one task is subdivided by
another covering family over its unmasked bits, which bounds group size without missing any pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    lit,
    size,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyfence.llm import documents
from tallyfence.llm.arrays import lengths_to_offsets, union_pairs
from tallyfence.llm.components import connected_components
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot, store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 2048

_BITS = 64
_SEED = 42
_HASHES_PER_VOTE = 2**15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Two documents are connected if their :func:`fingerprint` values differ in at most
    ``max_distance`` bits, and ``component_id`` is the smallest ID in the connected component.
    ``max_bucket`` limits the bucket size a task compares at once and does not affect the result.

    Null and empty texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows each produce an output row. A null ID is the smallest only if its
    component has no other ID. Empty input gives an empty result, and other columns are ignored.
    """
    if shingle_words < 1 or max_distance < 0 or max_bucket < 2**max_distance:
        raise ValueError(
            "Need shingle_words >= 1 and max_bucket >= 2 ** max_distance >= 1"
        )

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    keyed = documents.select_keyed_texts(docs)
    rows = store(
        keyed.select(*documents.KEY, compute_fingerprints("text").alias("node"))
    )
    nodes = store(
        rows.groupBy("node").agg(F.min("doc_id").alias("id"), count("*").alias("n"))
    )
    components = connected_components(
        nodes, find_near_duplicate_edges(nodes.select("node"), max_distance, max_bucket)
    )
    duplicates = nodes.filter(col("n") > 1).select(
        "node", col("id").alias("component_id")
    )
    groups = (
        components.unionByName(duplicates)
        .groupBy("node")
        .agg(F.min("component_id").alias("first"))
    )
    return join_group_summary(
        rows, large_snapshot(groups), ["node"], null_safe=False
    ).select(
        *documents.KEY,
        col("node").alias("fingerprint"),
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the smallest ID in each near-duplicate group, preserving all columns.

    Duplicate rows are kept once. Distinct texts that share the smallest ID are all kept.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    decisions = groups.withColumn("kept", equal_null("doc_id", "component_id"))
    return documents.apply_dedup_decisions(docs, decisions)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return extensions of ``base_mask`` such that, for any ``radius`` free bits, one omits all.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and the mask for vector v
    selects the bits whose vector has an odd inner product with v. Any ``radius`` vectors are
    orthogonal to some non-zero v, whose mask therefore selects none of their bits.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = [
        sum(1 << bit for bit in free_bits if (vector_by_bit[bit] & v).bit_count() % 2)
        for v in vectors
    ]
    return (np.array(masks, np.uint64).view(np.int64) | base_mask).tolist()


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``radius``. Each bucket emits
    a spanning forest of its matching pairs, so it has fewer edges than members. Each refinement
    roughly halves the free bits: at radius 3, no oversized bucket remains after the third.
    """
    members = nodes
    masks = lit(covering_masks(radius)).cast("array<long>")
    buckets = []
    while True:
        entries = members.select("node", explode(masks).alias("mask"))
        masked = col("node").bitwiseAND(col("mask"))
        entries = entries.withColumn("bucket", xxhash64("mask", masked))
        sizes = entries.groupBy("bucket").count()
        oversized = large_snapshot(
            sizes.filter(col("count") > max_bucket).select("bucket")
        )
        if not oversized.num_rows:
            buckets.append(entries)
            break
        buckets.append(
            join_group_summary(entries, oversized, ["bucket"], "anti", null_safe=False)
        )
        members = store(
            join_group_summary(entries, oversized, ["bucket"], "semi", null_safe=False)
        )
        masks = _refine_masks(radius)

    partitioned = (
        reduce(DataFrame.union, buckets).select("bucket", "node").repartition("bucket")
    )
    grouped = partitioned.groupBy("bucket").agg(collect_list("node").alias("nodes"))
    candidates = grouped.filter(size("nodes") > 1).select("nodes")
    return candidates.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "a long, b long"
    )


def _refine_masks(radius: int) -> Column:
    @arrow_udf("array<long>")
    def refine(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        families = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(families, pa.list_(pa.int64())).take(encoded.indices)

    return refine("mask")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing members at offsets 1, 2, ..., vectorized across buckets."""
    for batch in batches:
        nodes = batch["nodes"].flatten().to_numpy()
        sizes = batch["nodes"].value_lengths().to_numpy()
        bits = nodes.view(np.uint64)
        ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        roots = np.arange(len(nodes))
        active = np.arange(len(nodes))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < ends[active]]
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
            ]
            union_pairs(roots, matches, matches + offset)
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})
