"""A suffix array over one shard of word numbers, inside a task.

Number 0 is a barrier that no match may cross: the end of a text, or a word that nobody looks for.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The sought suffixes whose first ``length`` words occur, each with its range of the array."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The ``order`` of all suffixes of ``words``, compared up to their barrier or ``depth`` words.

    It is built by prefix doubling, and each pass sorts only the suffixes that are still tied.
    ``words`` must end with a barrier.
    """

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self.words = words
        self.order = np.flatnonzero(words)
        barriers = np.flatnonzero(words == 0)
        reach = np.repeat(barriers, np.diff(barriers, prepend=-1)) - np.arange(
            len(words)
        )
        ranks = words.astype(np.int64)
        tied = np.arange(len(self.order))
        span = 1
        while len(tied):
            starts = self.order[tied]
            keys = ranks[starts] << 32 | ranks[starts + span]
            by_key = np.argsort(keys)
            starts, keys = starts[by_key], keys[by_key]
            opens_group = np.diff(keys, prepend=-1) != 0
            self.order[tied] = starts
            ranks[starts] = np.maximum.accumulate(np.where(opens_group, tied, 0)) + 1
            span *= 2
            alone = opens_group & np.append(opens_group[1:], True)
            tied = tied[~alone & (reach[starts] >= span) & (span < depth)]

    def search(self, sought: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of ``sought``, a word at a time, for as long as any matches.

        ``sought`` must end with a barrier and have at most ``depth`` words between barriers.
        """
        suffixes = np.flatnonzero(sought)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        for length in range(len(sought)):
            wanted = sought[suffixes + length]
            low = self._first_at_least(wanted, length, low, high)
            high = self._first_at_least(wanted + 1, length, low, high)
            found = (low < high) & (wanted != 0)
            if not found.any():
                return
            suffixes = suffixes[found]
            low = low[found]
            high = high[found]
            yield Matches(length + 1, suffixes, low, high)

    def _first_at_least(
        self, wanted: np.ndarray, column: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        open_ranges = np.flatnonzero(low < high)
        while len(open_ranges):
            middle = (low[open_ranges] + high[open_ranges]) // 2
            below = self.words[self.order[middle] + column] < wanted[open_ranges]
            low[open_ranges[below]] = middle[below] + 1
            high[open_ranges[~below]] = middle[~below]
            open_ranges = open_ranges[low[open_ranges] < high[open_ranges]]
        return low
