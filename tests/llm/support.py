"""Synthetic data generators and shared helpers for the corpus operator tests."""

import random
from collections import defaultdict

from pyspark.sql.functions import lit

DOCS = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "node",
        "count",
        "spans",
        "text_hash",
        "_salt",
        "_slices",
        "_lane",
        "stack",
    ),
    *(
        "score",
        "chunk",
        "size",
        "bucket",
        "host",
        "part",
        "vector",
        "queue",
        "ids",
        "a.b",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "ün", "pe", "di")


def words(count, seed):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed):
    return " ".join(words(count, seed))


def with_clashing_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
