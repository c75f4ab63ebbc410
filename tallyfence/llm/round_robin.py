"""Closed-form deficit round-robin over token queues, so any task can start at any round.

In each round, every queue receives its share of a window as credit and sends as many whole tokens
as that credit covers. The fractional remainder is its deficit, which carries over to the next
round. An exhausted queue's share is redistributed to the others.

The number of tokens a queue has sent is therefore the floor of its cumulative credit. This depends
only on the round, so tasks can account for deficits across partitions without synchronization.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyfence.llm.arrays import expand_ranges


class ScheduledSlices(NamedTuple):
    """Token run slices: ``run`` index, ``start`` in the run, ``length`` and output ``position``."""

    run: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class DeficitRoundRobin:
    """A schedule for queues with the given token ``totals`` and positive ``weights``."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self._totals = np.int64(totals)
        self._weights = np.float64(weights)
        self._window = window
        self._rounds = int(self._totals.sum()) // window + 2

        # Virtual time is credit per unit of weight. A phase ends whenever a queue is exhausted.
        finish_order = np.argsort(self._totals / self._weights)
        totals = self._totals[finish_order]
        weights = self._weights[finish_order]
        self._dry_at = np.concatenate([[0], (totals / weights)[:-1], [np.inf]])
        self._dry_tokens = np.cumsum(totals) - totals
        self._live_weight = np.cumsum(weights[::-1])[::-1]
        phase_end_tokens = (
            self._dry_tokens[1:] + self._dry_at[1:-1] * self._live_weight[1:]
        )
        self._phase_ends = np.maximum.accumulate(phase_end_tokens)

    def sent(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the given round."""
        return self._sent_at(queues, self._time(rounds))

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> ScheduledSlices:
        """Split token runs, given by queue, start offset and length, into per-round slices."""
        first_round = self._round_of(queues, starts)
        last_round = self._round_of(queues, starts + lengths - 1)
        n_rounds = last_round - first_round + 1
        run, rounds = expand_ranges(first_round, np.minimum(n_rounds, lengths))
        # A queue credited less than one token per round skips rounds, so enumerate tokens instead.
        is_sparse = (n_rounds > lengths)[run]
        rounds[is_sparse] = self._round_of(
            queues[run[is_sparse]], (rounds + (starts - first_round)[run])[is_sparse]
        )
        is_new_slice = (np.diff(run, prepend=-1) != 0) | (
            np.diff(rounds, prepend=-1) != 0
        )

        queue = queues[run]
        start_time = self._time(rounds)
        end_time = self._time(rounds + 1)
        begin = np.maximum(self._sent_at(queue, start_time), starts[run])
        end = np.minimum(self._sent_at(queue, end_time), (starts + lengths)[run])
        position = begin - self._sent_at(queue, start_time)
        for other_queue in range(len(self._totals)):
            position += self._sent_at(
                other_queue, np.where(other_queue < queue, end_time, start_time)
            )
        mask = is_new_slice & (begin < end)
        return ScheduledSlices(
            run[mask], (begin - starts[run])[mask], (end - begin)[mask], position[mask]
        )

    def _time(self, rounds: np.ndarray) -> np.ndarray:
        tokens = rounds * self._window
        phase = np.searchsorted(self._phase_ends, tokens)
        time = (tokens - self._dry_tokens[phase]) / self._live_weight[phase]
        return np.clip(time, self._dry_at[phase], self._dry_at[phase + 1])

    def _sent_at(self, queues: np.ndarray | int, time: np.ndarray) -> np.ndarray:
        return np.minimum(self._weights[queues] * time, self._totals[queues]).astype(
            np.int64
        )

    def _round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue sends the token at the given offset."""
        rounds = np.zeros(len(offsets), np.int64)
        for bit in reversed(range(self._rounds.bit_length())):
            candidates = rounds + 2**bit
            rounds = np.where(
                self.sent(queues, candidates) <= offsets, candidates, rounds
            )
        return rounds
