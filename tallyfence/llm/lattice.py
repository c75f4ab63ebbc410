"""Task-local, multi-probe locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and decodes each
block to its nearest E8 point. Together, those points identify a lattice cell, the vector's primary
bucket. The vector also probes the neighbouring buckets with the nearest boundaries, each of which
shifts one block by one of the 240 roots.
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

# Upper bound on the expected number of unrelated vectors in a probed bucket.
_RANDOM_COLLISIONS_PER_CELL = 0.1
_SIMULATED_PAIRS = 2_000
_MAX_BLOCKS = 5


def _build_e8_roots() -> np.ndarray:
    """Return the shortest vectors of E8.

    Each has either two entries of +/-1, or all entries +/-0.5 with an even number of minus signs.
    """
    axes = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    int_roots = [
        s * axes[i] + t * axes[j]
        for i, j in combinations(range(8), 2)
        for s, t in signs
    ]
    half_int_roots = [
        root for root in product((0.5, -0.5), repeat=8) if sum(root) % 2 == 0
    ]
    return np.array(int_roots + half_int_roots)


ROOTS = _build_e8_roots()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row of eight coordinates (Conway and Sloane, 1982).

    E8 consists of the integer points with an even sum, and those points shifted by 0.5.
    """
    int_points = _nearest_even_sum(points)
    half_int_points = _nearest_even_sum(points - 0.5) + 0.5
    int_is_closer = np.square(points - int_points).sum(-1) <= np.square(
        points - half_int_points
    ).sum(-1)
    return np.where(int_is_closer[..., None], int_points, half_int_points)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(-1)[..., None]
    has_odd_sum = rounded.sum(-1, keepdims=True) % 2 != 0
    return rounded + np.where(is_max_error & has_odd_sum, np.copysign(1, errors), 0)


@dataclass(frozen=True)
class LatticeIndex:
    """An LSH index with ``tables`` hash tables of ``blocks`` lattices each.

    Each vector probes ``probes`` buckets per table.
    """

    width: float
    blocks: int
    tables: int
    probes: int = 4
    seed: int = 0

    @classmethod
    def tuned(cls, n_vectors: int, threshold: float, recall: float) -> "LatticeIndex":
        """Build an index that achieves ``recall`` at ``threshold`` with few random collisions.

        The collision probability of two unrelated vectors is at most the cell volume times the
        density of their projected difference at zero, which gives the width for any block count.
        The block count that needs the fewest tables is chosen. More similar pairs have higher
        recall.
        """

        def build_index(blocks: int) -> "LatticeIndex":
            collision_prob = _RANDOM_COLLISIONS_PER_CELL / max(n_vectors, 1)
            index = cls(
                math.sqrt(4 * math.pi) * collision_prob ** (1 / (8 * blocks)),
                blocks,
                tables=1,
            )
            tables = math.log(1 - recall) / math.log(1 - index._meeting_rate(threshold))
            return replace(index, tables=math.ceil(tables))

        return min(
            map(build_index, range(1, _MAX_BLOCKS + 1)), key=lambda index: index.tables
        )

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of probed bucket ids per unit vector, with the primary bucket first.

        Trailing zeros in a vector do not affect the result.
        """
        rng = np.random.default_rng([self.seed, table])
        projection = rng.standard_normal((vectors.shape[1], 8 * self.blocks))
        return self._decode(vectors @ projection)

    def _decode(self, projected: np.ndarray) -> np.ndarray:
        points = projected.reshape(-1, 8) / self.width
        lattice_points = nearest_points(points)
        probe_scores = (points - lattice_points) @ ROOTS.T
        probe_scores = probe_scores.reshape(len(projected), self.blocks * len(ROOTS))

        # A bucket id is linear in its coordinates, so each neighbour is at a constant offset.
        coefficients = np.random.default_rng(self.seed).integers(
            2**63, size=(self.blocks, 8)
        )
        offsets = (coefficients @ (2 * ROOTS).astype(np.int64).T).ravel()
        doubled = (
            (2 * lattice_points)
            .astype(np.int64)
            .reshape(len(projected), 8 * self.blocks)
        )
        buckets = [doubled @ coefficients.ravel()]
        for _ in range(self.probes - 1):
            best_probe = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(best_probe)), best_probe] = -np.inf
            buckets.append(buckets[0] + offsets[best_probe])
        return np.column_stack(buckets)

    def _meeting_rate(self, cosine: float) -> float:
        """Estimate the per-table collision probability of two vectors with the given cosine.

        Two vectors collide if either probes the other's primary bucket. The Gaussian projection of
        two unit vectors depends only on their cosine similarity, so no input data is needed.
        """
        shape = (2, _SIMULATED_PAIRS, 8 * self.blocks)
        projected, noise = np.random.default_rng(self.seed).standard_normal(shape)
        left = self._decode(projected)
        right = self._decode(cosine * projected + math.sqrt(1 - cosine**2) * noise)
        collisions = (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(
            axis=1
        )
        return (collisions.sum() + 0.5) / (_SIMULATED_PAIRS + 1)
