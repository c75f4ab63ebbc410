"""Repeat the outlier rule on one group's histogram, inside a task."""

import numpy as np
import pyarrow as pa

CELL = pa.schema({"_low": pa.float64(), "_high": pa.float64(), "_weight": pa.int64()})
LAYER = pa.schema(
    {
        "round_no": pa.int32(),
        "num_amounts": pa.int64(),
        "q1": pa.float64(),
        "q3": pa.float64(),
        "num_high": pa.int64(),
        "num_low": pa.int64(),
    }
)
OUTCOME = pa.schema([*LAYER, *CELL, pa.field("_in_doubt", pa.bool_())])

# An estimate may be a little off, so this many cells on either side of it are in doubt too.
_NEIGHBOURS = 3


def compute_outlier_layers(
    group: pa.Table, factor: float, tolerance: float
) -> pa.Table:
    """The group's ``LAYER`` rows if they are exact, or else its cells with those ``_in_doubt``."""
    cells = group.sort_by("_low")
    histogram = _Histogram(*(np.array(cells[name].to_pylist()) for name in CELL.names))
    layers = _compute_layers(histogram, factor, tolerance)
    if histogram.is_exact:
        size = len(layers)
        found = dict(zip(LAYER.names, zip(*layers)))
    else:
        size = len(cells)
        found = cells.select(CELL.names).to_pydict()
        found["_in_doubt"] = histogram.cells_in_doubt()
    outcome = group.drop_columns(CELL.names).take([0] * size)
    for field in OUTCOME:
        column = pa.array(found.get(field.name, [None] * size), field.type)
        outcome = outcome.append_column(field, column)
    return outcome


class _Histogram:
    """Sorted cells, which remember where they were consulted and whether they had to estimate."""

    def __init__(self, low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> None:
        self._low = low
        self._high = high
        self._weight = weight
        self._before = np.cumsum(weight) - weight
        self._consulted = np.zeros(len(weight), dtype=bool)
        self.size = int(weight.sum())
        self.is_exact = True

    def value_at(self, rank: int) -> float:
        """The value with this rank, from 1."""
        cell = np.searchsorted(self._before, rank) - 1
        low, high, before, weight = self._consult(cell)
        self.is_exact &= low == high
        return low + (high - low) * ((rank - before) / weight)

    def count_below(self, limit: float, or_equal: bool = False) -> int:
        """The number of values below the limit."""
        limit = np.nextafter(limit, np.inf) if or_equal else limit
        cell = max(np.searchsorted(self._low, limit) - 1, 0)
        low, high, before, weight = self._consult(cell)
        if not low < limit <= high:
            return before + (weight if high < limit else 0)
        self.is_exact = False
        return before + int(weight * ((limit - low) / (high - low)))

    def cells_in_doubt(self) -> np.ndarray:
        """Which cells hold several values and lie near a place that was consulted."""
        return self._consulted & (self._low < self._high)

    def _consult(self, cell: int) -> tuple[float, float, int, int]:
        self._consulted[max(cell - _NEIGHBOURS, 0) : cell + _NEIGHBOURS + 1] = True
        columns = self._low, self._high, self._before, self._weight
        return tuple(column[cell].item() for column in columns)


def _compute_layers(
    histogram: _Histogram, factor: float, tolerance: float
) -> list[tuple]:
    """Peeling takes values from the two ends only, so what remains is a span of ranks."""
    layers, start, end = [], 0, histogram.size
    while True:
        size = end - start
        lower_rank = start + (size + 3) // 4
        upper_rank = start + (3 * size + 3) // 4
        q1 = histogram.value_at(lower_rank)
        q3 = histogram.value_at(upper_rank)
        reach = (factor * (q3 - q1) if factor else 0.0) + tolerance
        below = histogram.count_below(q1 - reach)
        not_above = histogram.count_below(q3 + reach, or_equal=True)
        num_low = max(min(below, lower_rank - 1) - start, 0)
        num_high = max(end - max(not_above, upper_rank), 0)
        layers.append((len(layers) + 1, size, q1, q3, num_high, num_low))
        if not num_low + num_high:
            return layers
        start, end = start + num_low, end - num_high
