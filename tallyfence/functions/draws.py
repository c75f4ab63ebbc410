"""Deterministic random draws that depend only on a seed and a row id.

``rand(seed)`` depends on the partitioning, so its output is not reproducible across clusters.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_DOUBLE_PRECISION_BITS = 53


class RandomDraws:
    """Per-row random value generator. Draws with different names are independent."""

    def __init__(self, row_id: Column, seed: int) -> None:
        self._row_id = row_id
        self._seed = lit(seed).cast("bigint")

    def uniform(self, name: str) -> Column:
        """Draw a double uniformly from [0, 1)."""
        bits = xxhash64(self._seed, self._row_id, lit(name))
        return (
            shiftrightunsigned(bits, 64 - _DOUBLE_PRECISION_BITS)
            / 2.0**_DOUBLE_PRECISION_BITS
        )

    def integer(self, name: str, upper_bound: int) -> Column:
        """Draw an integer uniformly from 0 to ``upper_bound - 1``."""
        return floor(self.uniform(name) * upper_bound)

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Draw one of ``options`` with equal probability."""
        return lit(list(options))[self.integer(name, len(options))]

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Draw a normally distributed double using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{name} radius")))
        return mean + stddev * radius * cos(math.tau * self.uniform(f"{name} angle"))
