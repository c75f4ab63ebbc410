"""Test lattice hashing against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyfence.llm import tiles
from tallyfence.llm.embeddings import find_near_duplicates
from tallyfence.llm.lattice import ROOTS, LatticeIndex, nearest_points
from tests.llm.support import reference_connected_components, with_clashing_columns
from tests.support import INF, NAN, assert_rows_equal, collect_rows

VECTORS = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(cosine, vectors, rng):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    decoded = nearest_points(points)
    assert (
        len(np.unique(ROOTS, axis=0)) == 240
        and (np.square(ROOTS).sum(axis=1) == 2).all()
    )
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    assert ((points - decoded) @ ROOTS.T <= 1 + 1e-12).all()


def test_tuned_index_is_more_selective_for_larger_inputs():
    small, large = (LatticeIndex.tuned(size, 0.95, 0.98) for size in (10**3, 10**9))
    assert small.blocks < large.blocks and small.tables < large.tables < 100


def test_high_recall_at_threshold_without_false_positives(table):
    rng = np.random.default_rng(1)
    above, below = np.split(normalize_rows(rng.standard_normal((1500, 64))), [1000])
    vectors = [
        above,
        vectors_at_cosine(0.9501, above, rng),
        below,
        vectors_at_cosine(0.9499, below, rng),
    ]
    rows = find_near_duplicates(
        table(list(enumerate(np.vstack(vectors).tolist())), VECTORS)
    ).collect()
    matched = [row for row in rows if row.n_links]
    assert all(
        row.vec_id < 2000 and row[1:3] == (1, row.vec_id % 1000) for row in matched
    )
    assert len(matched) / 2000 >= 0.95


@pytest.mark.parametrize("tile_side", [32, 1024])
def test_counts_each_edge_once_in_sparse_dense_and_adjacent_clusters(table, tile_side):
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.standard_normal((300, 32)))
    centres = np.vstack(
        [background[[0, 0, 1]], vectors_at_cosine(0.96, background[1:2], rng)]
    )
    cosines = np.repeat([0.976, 0.992, 0.997, 0.997], 150)[:, None]
    clusters = vectors_at_cosine(cosines, np.repeat(centres, 150, axis=0), rng)
    vectors = np.vstack([background, clusters, clusters[::20], 3 * background[5:10]])
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in components.items()
    ]
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS)
    assert_rows_equal(
        find_near_duplicates(vectors_df, recall=1 - 1e-9, tile_side=tile_side), expected
    )


def test_dense_cluster_skips_pairwise_comparison(table, monkeypatch):
    assignments, assign_tiles = [], tiles._seats
    monkeypatch.setattr(
        tiles,
        "_seats",
        lambda *args: assignments.append(assign_tiles(*args)) or assignments[0],
    )
    rng = np.random.default_rng(3)
    cluster = vectors_at_cosine(0.998, normalize_rows(np.ones((3000, 32))), rng)
    result_df = find_near_duplicates(table(list(enumerate(cluster.tolist())), VECTORS))
    assert_rows_equal(result_df, [(n, 2999, 0, n == 0) for n in range(3000)])
    assert assignments[0].isEmpty()


def test_handles_edge_case_vectors(table, either_join):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    valid = [(20, [1e200, 1e200]), (21, [1e-200, 1e-200]), (None, [2.0, 2.0])]
    rows = [
        *enumerate(invalid),
        *valid,
        (23, [1.0, 1.0, 0.0]),
        *[(24, [1.0, -1.0])] * 2,
    ]
    assert_rows_equal(
        find_near_duplicates(with_clashing_columns(table(rows, VECTORS))),
        [(n, 0, n, True) for n in [*range(len(invalid)), 23]]
        + [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
        + [(24, 1, 24, True)] * 2,
    )


def test_empty_input_returns_no_groups(table):
    assert collect_rows(find_near_duplicates(table([], VECTORS))) == []
