"""Build a bin-packing plan for sequences from a histogram of piece lengths.

The cost depends on the sequence capacity rather than the number of pieces: each combination of
lengths is found once and reused as many times as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


class _PieceInventory:
    """Track unused pieces and the number of ways one, two or three lengths add up to each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self.ways = np.zeros((4, len(counts)), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            for n_terms in (1, 2, 3):
                self.ways[n_terms, length:] += self.ways[n_terms - 1, :-length]

    def longest(self, limit: int, selected: tuple[int, ...] = ()) -> int:
        """Return the longest length up to ``limit`` left after taking ``selected``, or 0."""
        remaining = self.counts - np.bincount(
            np.array(selected, int), minlength=len(self.counts)
        )
        return int(np.flatnonzero(remaining[: limit + 1] > 0).max(initial=0))

    def available(self, lengths: tuple[int, ...]) -> int:
        return min(
            int(self.counts[length]) // needed
            for length, needed in Counter(lengths).items()
        )

    def complements(
        self, gap: int, n_terms: int, evenly: bool
    ) -> Iterator[tuple[int, ...]]:
        """Yield lengths summing to ``gap``, most balanced first if ``evenly``, else most frequent."""
        if n_terms == 0:
            yield ()
        elif self.ways[n_terms, gap]:
            remaining = self.counts[: gap + 1].astype(float)
            lengths = np.flatnonzero(remaining * self.ways[n_terms - 1, gap::-1])
            if evenly:
                lengths = lengths[lengths * n_terms <= gap][::-1]
            else:
                fill_counts = (
                    np.convolve(remaining, remaining) if n_terms == 3 else remaining
                )
                lengths = lengths[
                    np.argsort(
                        -remaining[lengths] * fill_counts[gap - lengths], kind="stable"
                    )
                ]
            for length in lengths.tolist():
                for rest in self.complements(gap - length, n_terms - 1, evenly):
                    yield length, *rest

    def completed(
        self, selected: tuple[int, ...], n_terms: int, evenly: bool
    ) -> tuple[int, ...]:
        """Extend ``selected`` to an exact fill with ``n_terms`` available lengths, or return ``()``."""
        gap = len(self.counts) - 1 - sum(selected)
        complements = (
            self.complements(gap, n_terms, evenly) if n_terms or not gap else ()
        )
        return next(
            filter(
                self.available, (selected + complement for complement in complements)
            ),
            (),
        )

    def use_up(self, lengths: tuple[int, ...]) -> PackingPattern:
        n_sequences = self.available(lengths)
        for length in lengths:
            self.counts[length] -= n_sequences
            if self.counts[length] == 0:
                for n_terms in (3, 2, 1):
                    self.ways[n_terms, length:] -= self.ways[n_terms - 1, :-length]
        return PackingPattern(lengths, n_sequences)


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns covering every piece; ``counts`` is indexed by length, from 0 to capacity.

    Each sequence starts with a seed piece, and one, two or three pieces that fill it exactly are
    looked up by their sum. Only pieces with no exact fill fall back to best-fit decreasing.

    Seeding with long pieces wastes no space while short pieces are plentiful. When short pieces are
    scarce, they are better used as seeds themselves. So unless a plan reaches the lower bound on
    the sequence count, it is rebuilt with more short pieces placed first.
    """
    lower_bound = -(-(counts @ np.arange(len(counts))) // (len(counts) - 1))
    plans = {}
    for max_terms in (1, 2, 3):
        plan = _build_plan(counts, max_terms)
        plans.setdefault(sum(pattern.sequences for pattern in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _build_plan(counts: np.ndarray, max_terms: int) -> list[PackingPattern]:
    """Complete short seeds with up to ``max_terms`` pieces, then pack the rest longest first."""
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    exact_patterns = []
    residual_counts = np.zeros_like(counts)
    for n_terms in range(1, max_terms + 1):
        for seed_length in np.flatnonzero(inventory.counts).tolist():
            while inventory.counts[seed_length] and (
                lengths := inventory.completed((seed_length,), n_terms, True)
            ):
                exact_patterns.append(inventory.use_up(lengths))
    while seed_length := inventory.longest(capacity):
        if lengths := _find_exact_fill(inventory, seed_length, capacity):
            exact_patterns.append(inventory.use_up(lengths))
        else:
            residual_counts[seed_length] = inventory.use_up((seed_length,)).sequences
    return exact_patterns + _best_fit_decreasing(residual_counts)


def _find_exact_fill(
    inventory: _PieceInventory, seed_length: int, capacity: int
) -> tuple[int, ...]:
    selected = (seed_length,)
    gap = capacity - seed_length
    while True:
        for n_terms in range(4):
            if lengths := inventory.completed(selected, n_terms, evenly=False):
                return lengths
        # The gap may be too large for three pieces; add the longest piece that fits and retry.
        if not (length := inventory.longest(gap, selected)):
            return ()
        selected, gap = (*selected, length), gap - length


def _best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Run best-fit decreasing on groups of identical sequences, stored as (gap, lengths, count)."""
    capacity = len(counts) - 1
    groups = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap, lengths, n_sequences = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (gap, lengths, n_sequences - n_filled))
            remaining -= n_filled * per_sequence
    return [
        PackingPattern(lengths, n_sequences)
        for _, lengths, n_sequences in groups
        if lengths
    ]
