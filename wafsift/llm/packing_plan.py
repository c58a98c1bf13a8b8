"""Bin packing using the linear grouping scheme of Fernandez de la Vega and Lueker (1981).

The planner works on the length histogram and tracks ranges of identical sequences instead of
individual ones. Runtime and plan size therefore scale with sequence capacity, not piece count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the linear program is within this relative gap of its optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PIVOTS_PER_SIZE = 40


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at `first_rank`, to consecutive sequences.

    Starting at `first_sequence`, each sequence holds `per_sequence` contiguous pieces beginning at
    `first_offset`.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """`size` consecutive sequences starting at `first`, each with `room` tokens of free space."""

    room: int
    first: int
    size: int


class PackingPlan:
    """Accumulates placements and tracks the number of sequences they use."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.n_sequences = 0
        self._placed: Counter[int] = Counter()
        self._runs: list[_SequenceRange] = []

    def substitute(self, slots: list[Counter[int]], n_sequences: int) -> None:
        """Open new sequences and assign each the longest remaining piece per group in `slots`."""
        runs = [self._open(n_sequences)]
        for group in slots:
            next_runs = []
            for run in runs:
                while run.size and group:
                    length = max(group)
                    assigned, run = self._place(
                        run, min(run.size, group[length]), length, 1
                    )
                    group -= Counter({length: assigned.size})
                    next_runs.append(assigned)
                next_runs.append(run)
            runs = [run for run in next_runs if run.size]
        self._runs = sorted(self._runs + runs)

    def best_fit(self, length_counts: Mapping[int, int]) -> None:
        """Apply best-fit decreasing: longest piece first, into the fullest sequence it fits in."""
        for length, remaining in sorted(length_counts.items(), reverse=True):
            while remaining:
                index = bisect_left(self._runs, (length,))
                if index < len(self._runs):
                    run = self._runs.pop(index)
                else:
                    run = self._open(max(remaining // (self.capacity // length), 1))
                per_sequence = min(run.room // length, remaining)
                assigned, unassigned = self._place(
                    run, min(run.size, remaining // per_sequence), length, per_sequence
                )
                remaining -= assigned.size * per_sequence
                for subrange in (assigned, unassigned):
                    if subrange.size and subrange.room:
                        insort(self._runs, subrange)

    def _open(self, size: int) -> _SequenceRange:
        self.n_sequences += size
        return _SequenceRange(self.capacity, self.n_sequences - size, size)

    def _place(
        self, run: _SequenceRange, size: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRange, _SequenceRange]:
        """Add `per_sequence` pieces to each of the first `size` sequences in `run`.

        Returns the updated range and the unchanged remainder.
        """
        rank = self._placed[length]
        offset = self.capacity - run.room
        self.placements.append(
            Placement(
                length, rank, size * per_sequence, run.first, per_sequence, offset
            )
        )
        self._placed[length] += size * per_sequence
        assigned = _SequenceRange(run.room - per_sequence * length, run.first, size)
        return assigned, _SequenceRange(run.room, run.first + size, run.size - size)


def build_linear_groups(
    length_counts: Mapping[int, int], n_groups: int
) -> dict[int, Counter[int]]:
    """Partition pieces, longest first, into groups of equal cardinality keyed by maximum length.

    Groups with the same maximum length are merged.
    """
    group_size = -(-sum(length_counts.values()) // n_groups)
    groups: dict[int, Counter[int]] = {}
    free_slots = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            if not free_slots:
                group = groups.setdefault(length, Counter())
                free_slots = group_size
            n_assigned = min(remaining, free_slots)
            group[length] += n_assigned
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961).

    Returns a matrix of piece counts per size, with one row per configuration, and the fractional
    usage count of each configuration. Every iteration satisfies the demands exactly.
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demands
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((usage[candidates] + 1e-9) / direction[candidates])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage = np.maximum(usage - step * direction, 0)
        configurations[leaving], basis_inverse[leaving], usage[leaving] = (
            entering,
            pivot_row,
            step,
        )
    return configurations, usage


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack problem for the configuration with the highest total price."""
    best_values = np.concatenate(
        [np.full(capacity, -np.inf), np.zeros(2 * capacity + 1)]
    )
    min_size = int(sizes.min())
    windows = np.lib.stride_tricks.sliding_window_view(best_values, min_size)
    for index in range(capacity + min_size, 2 * capacity + 1, min_size):
        best_values[index : index + min_size] = (
            windows[index - sizes] + prices[:, None]
        ).max(axis=0, initial=0)
    configuration = np.zeros(len(sizes), np.int64)
    index = 2 * capacity
    while best_values[index] > 0:
        best_item = np.argmax(best_values[index - sizes] + prices)
        configuration[best_item] += 1
        index -= sizes[best_item]
    return configuration


def plan_packing(
    length_counts: Mapping[int, int],
    capacity: int,
    small_piece_fraction: float,
    n_groups: int,
) -> PackingPlan:
    """Build a packing plan for `length_counts[length]` pieces of each length.

    Pieces longer than `small_piece_fraction * capacity` are rounded up within `n_groups` groups.
    The configuration LP is solved for those sizes, and each configuration's usage count is rounded
    down before it is filled with actual pieces. Best-fit decreasing then places the remaining
    large pieces and all small ones.
    """
    large_counts = {
        length: n
        for length, n in length_counts.items()
        if length > small_piece_fraction * capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    plan = PackingPlan(capacity)
    if groups:
        sizes = np.array(list(groups))
        demands = np.array([group.total() for group in groups.values()], float)
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            if n_sequences := int(usage + 1e-6):
                plan.substitute(
                    [groups[size] for size in np.repeat(sizes, configuration)],
                    n_sequences,
                )
    plan.best_fit(sum(groups.values(), Counter(length_counts) - Counter(large_counts)))
    return plan
