"""Detect large, dense clusters of near-duplicates that need no pairwise comparison.

If two vectors are each within half the threshold angle of the same centroid, they are within the
threshold angle of each other. Comparing each member to the centroid therefore verifies all pairs,
so the cost stays linear even when one cluster contains much of the table.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfence.llm.arrays import normalize_vectors

# Centroids come from a sample. Sampling affects how an edge is verified, never whether it is valid.
MAX_SAMPLE = 2048
_MAX_SAMPLED_SHARE = 1 / 16
_MIN_SAMPLED_MEMBERS = 4
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Unit-length centroids of dense clusters and the minimum cosine similarity for membership."""

    centres: tuple[np.ndarray, ...]
    min_cosine: float

    @classmethod
    def find(cls, vectors: DataFrame, n_vectors: int, threshold: float) -> "Crowds":
        """Detect dense clusters in a bounded sample of the ``vector`` column."""
        fraction = min(MAX_SAMPLE / max(n_vectors, 1), _MAX_SAMPLED_SHARE)
        sample = (
            vectors.select("vector")
            .sample(fraction, seed=0)
            .toArrow()["vector"]
            .combine_chunks()
        )
        unit_vectors = normalize_vectors(sample)
        dims = sample.value_lengths().to_numpy()
        is_similar = (unit_vectors @ unit_vectors.T >= threshold) & (
            dims[:, None] == dims
        )
        centroids = []
        unassigned = np.ones(len(unit_vectors), bool)
        for seed in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            members = is_similar[seed] & unassigned
            if members.sum() >= _MIN_SAMPLED_MEMBERS:
                centroid = unit_vectors[members, : dims[seed]].sum(axis=0)
                centroids.append(centroid / np.linalg.norm(centroid))
                unassigned &= ~members
        return cls(
            tuple(centroids), math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
        )

    def assign(self, unit_vectors: np.ndarray, dims: np.ndarray) -> pa.Array:
        """Return the index of each unit vector's first matching cluster, or null if none match."""
        cluster_ids = np.full(len(unit_vectors), -1)
        for cluster_id, centroid in enumerate(self.centres):
            if len(centroid) <= unit_vectors.shape[1]:
                is_similar = (
                    unit_vectors[:, : len(centroid)] @ centroid >= self.min_cosine
                )
                cluster_ids[
                    is_similar & (dims == len(centroid)) & (cluster_ids < 0)
                ] = cluster_id
        return pa.array(cluster_ids, mask=cluster_ids < 0)
