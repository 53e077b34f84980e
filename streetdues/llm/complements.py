"""Bin packing on a histogram of lengths: exact complements first, then best fit for the remainder.

Pieces of equal length are interchangeable, so the plan is a list of patterns, each with the number of
sequences that use it. Plan size and planning time depend on the capacity, not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3
_get_gap = itemgetter(0)


class PackingPattern(NamedTuple):
    """A layout of ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter[int]
    sequences: int


class PieceInventory:
    """Counts of the pieces not yet packed, with an index of the sums reachable with up to three of them.

    ``_ways[k][s]`` counts the ordered choices of ``k`` available lengths that sum to ``s``. It is indexed
    directly by sum, so checking whether a gap has an exact complement takes one lookup.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.astype(np.int64)
        self._ways = [(np.arange(len(counts)) == 0).astype(np.int64)]
        for _ in range(_MAX_COMPLEMENT_PIECES):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: len(counts)]
            )

    def complement(self, gap: int, available: np.ndarray) -> list[int] | None:
        """Return the lengths of the fewest ``available`` pieces that fill ``gap`` exactly, or None if not found."""
        candidates = (
            self._lengths_adding_to(gap, n_pieces, available)
            for n_pieces in range(_MAX_COMPLEMENT_PIECES + 1)
        )
        return next((lengths for lengths in candidates if lengths is not None), None)

    def consume(self, pieces: Counter[int]) -> PackingPattern:
        """Remove the combination from the inventory as many times as possible and return the resulting pattern."""
        n_sequences = min(
            int(self.counts[length]) // n_required
            for length, n_required in pieces.items()
        )
        for length, n_required in pieces.items():
            self.counts[length] -= n_sequences * n_required
            if not self.counts[length]:
                self._drop_from_index(length)
        return PackingPattern(pieces, n_sequences)

    def _lengths_adding_to(
        self, gap: int, n_pieces: int, available: np.ndarray
    ) -> list[int] | None:
        if not self._ways[n_pieces][gap]:
            return None
        if n_pieces == 0:
            return []
        candidates = np.flatnonzero(
            (available[: gap + 1] > 0) & (self._ways[n_pieces - 1][gap::-1] > 0)
        )
        # Try pieces of similar length first, to save short pieces for the gaps that need them.
        for length in candidates[
            np.argsort(abs(candidates * n_pieces - gap), kind="stable")
        ].tolist():
            available[length] -= 1
            remaining_lengths = self._lengths_adding_to(
                gap - length, n_pieces - 1, available
            )
            available[length] += 1
            if remaining_lengths is not None:
                return [length, *remaining_lengths]
        return None

    def _drop_from_index(self, length: int) -> None:
        """Subtract the choices that use ``length`` once, twice or three times."""
        size = len(self.counts)
        for n_pieces in range(1, _MAX_COMPLEMENT_PIECES + 1):
            for n_uses in range(1, min(n_pieces, (size - 1) // length) + 1):
                shift = n_uses * length
                self._ways[n_pieces][shift:] -= (
                    comb(n_pieces, n_uses)
                    * self._ways[n_pieces - n_uses][: size - shift]
                )


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` pieces of each length ``n`` from 1 to the capacity (the last index)."""
    capacity = len(counts) - 1
    inventory = PieceInventory(counts)
    residuals = np.zeros(len(counts), np.int64)
    patterns = []
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            if pieces := _find_exact_fill(inventory, capacity):
                patterns.append(inventory.consume(pieces))
            else:
                residuals[length] = inventory.consume(Counter([length])).sequences
    return patterns + pack_best_fit(residuals)


def _find_exact_fill(inventory: PieceInventory, capacity: int) -> Counter[int] | None:
    """Greedily add the longest piece that fits until the remaining gap has an exact complement."""
    pieces = Counter()
    gap = capacity
    available = inventory.counts.copy()
    while len(fitting_lengths := np.flatnonzero(available[: gap + 1])):
        longest = int(fitting_lengths[-1])
        # A gap above three times the longest piece has no complement, so add those copies in one step.
        n_copies = min(
            int(available[longest]), max(1, gap // longest - _MAX_COMPLEMENT_PIECES)
        )
        pieces[longest] += n_copies
        available[longest] -= n_copies
        gap -= n_copies * longest
        if (complement := inventory.complement(gap, available)) is not None:
            return pieces + Counter(complement)
    return None


def pack_best_fit(counts: np.ndarray) -> list[PackingPattern]:
    """Pack with best-fit decreasing, processing identical pieces and identical sequences in bulk."""
    capacity = len(counts) - 1
    patterns_by_gap = [(capacity, PackingPattern(Counter(), int(counts.sum())))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[length])
        while n_remaining:
            gap, (pieces, n_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, length, key=_get_gap)
            )
            n_copies = min(gap // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_copies)
            n_remaining -= n_filled * n_copies
            extended_pattern = PackingPattern(
                pieces + Counter({length: n_copies}), n_filled
            )
            insort(
                patterns_by_gap,
                (gap - n_copies * length, extended_pattern),
                key=_get_gap,
            )
            if n_filled < n_sequences:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(pieces, n_sequences - n_filled)),
                    key=_get_gap,
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.pieces]
