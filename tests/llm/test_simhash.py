"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from tallyfence.llm import simhash
from tests.llm.support import (
    DOCS,
    random_text,
    reference_connected_components,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def bitmask_from_positions(positions):
    return sum(2**position for position in positions)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0𝔘", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_is_disjoint_from_some_mask(radius):
    differences = np.uint64(
        [bitmask_from_positions(bits) for bits in combinations(range(64), radius)]
    )
    fixed_mask = 0
    for _ in range(3):
        masks = simhash.covering_masks(radius, fixed_mask)
        candidates = differences[differences & np.uint64(fixed_mask % 2**64) == 0]
        assert (
            (candidates[:, None] & np.int64(masks).view(np.uint64) == 0)
            .any(axis=1)
            .all()
        )
        fixed_mask = min(masks, key=lambda mask: hamming_distance(mask, 0))
    assert 2 ** (64 - hamming_distance(fixed_mask, 0)) <= simhash.MAX_BUCKET


@pytest.mark.parametrize("max_bucket", [64, simhash.MAX_BUCKET])
def test_oversized_buckets_preserve_connected_components(table, max_bucket):
    rng = random.Random(2)
    flip_masks = {
        bitmask_from_positions(rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(600)
    }
    nodes = [mask ^ -0x1234_5678_9ABC for mask in flip_masks]
    edges = collect_rows(
        simhash.find_near_duplicate_edges(
            table(list(zip(nodes)), "node long"), 3, max_bucket
        )
    )
    expected = reference_connected_components(
        nodes, [p for p in combinations(nodes, 2) if hamming_distance(*p) <= 3]
    )
    assert 1 < len(set(expected.values())) < len(nodes)
    assert reference_connected_components(nodes, edges) == expected


def test_clusters_match_pairwise_comparison(table, either_join):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "two words",
        random_text(40_000, 0),
        random_text(40_000, 0) + " x",
    ]
    for seed in range(1, 6):
        tokens = words(300, seed)
        for step in range(12):
            tokens[step * 20] = "changed"
            texts += [" ".join(tokens)] * (1 + step % 2)
    rows = [*enumerate(texts), (3, "One")]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)

    actual = simhash.near_duplicates(with_clashing_columns(table(rows, DOCS))).collect()
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [(doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _ in rows],
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(table):
    rows = [
        (5, "a b c"),
        (2, "A b c"),
        (None, "a b c"),
        (None, "alone"),
        (5, "other"),
        (7, None),
    ]
    docs_df = with_clashing_columns(table(rows + rows[:4], DOCS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_input_returns_no_clusters(table):
    assert simhash.near_duplicates(table([], DOCS)).isEmpty()
