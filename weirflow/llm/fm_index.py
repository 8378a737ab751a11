"""Bidirectional FM-index over word ids, used on executors to enumerate the n-grams of a shard.

Each n-gram maps to an interval in the sorted rotations of the text and an equal-sized interval for the reversed text.
The Burrows-Wheeler transform symbols in the forward interval are its left extensions, and those in the backward interval
are its right extensions. Extending in either direction updates both intervals, and the interval size is the n-gram count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from weirflow.llm.batches import lengths_to_offsets, concat_ranges, run_starts

# Symbol that terminates each text segment. N-grams never cross it.
SEPARATOR_ID = 0


class Ngrams(NamedTuple):
    """Distinct n-grams of equal length: symbols (one n-gram per row), counts, and forward and backward interval starts."""

    symbols: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def reversed(self) -> Ngrams:
        """Return these n-grams as represented in the index of the reversed text."""
        return Ngrams(self.symbols[:, ::-1], self.counts, self.backward, self.forward)


class _BurrowsWheelerTransform:
    """Burrows-Wheeler transform with rotations sorted by their first ``depth`` symbols, the maximum n-gram length."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._alphabet = int(text.max()) + 1
        sort_keys = text
        for offset in range(1, depth):
            if (int(sort_keys.max()) + 1) * self._alphabet >= 2**63:
                sort_keys = np.unique(sort_keys, return_inverse=True)[1]
            sort_keys = sort_keys * self._alphabet + np.roll(text, -offset)
        self._last = text[sort_keys.argsort() - 1]
        # Sorted (symbol, row) pairs. A binary search in this array gives the LF mapping used by backward search.
        self._occurrences = np.sort(self._last * len(text) + np.arange(len(text)))

    def prepend(self, ngrams: Ngrams) -> Ngrams:
        """Return all single-symbol left extensions of the given n-grams."""
        parent_indices = np.arange(len(ngrams.counts)).repeat(ngrams.counts)
        pairs = np.sort(
            parent_indices * self._alphabet
            + self._last[concat_ranges(ngrams.forward, ngrams.counts)]
        )
        starts = np.flatnonzero(run_starts(pairs))
        counts = np.diff(starts, append=len(pairs))
        is_word = pairs[starts] % self._alphabet != SEPARATOR_ID
        starts = starts[is_word]
        parent_indices, symbols = np.divmod(pairs[starts], self._alphabet)
        forward = self._occurrences.searchsorted(
            symbols * len(self._last) + ngrams.forward[parent_indices]
        )
        # In the opposite index, an n-gram's interval is partitioned among its extensions in symbol order.
        backward = (
            ngrams.backward[parent_indices]
            + starts
            - lengths_to_offsets(ngrams.counts)[parent_indices]
        )
        return Ngrams(
            np.column_stack([symbols, ngrams.symbols[parent_indices]]),
            counts[is_word],
            forward,
            backward,
        )


class FmIndex:
    """FM-index over a sequence of word ids ending in ``SEPARATOR_ID``, supporting n-grams of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._counts = np.bincount(text)
        self._depth = depth
        self._forward = _BurrowsWheelerTransform(text, depth)
        self._backward = _BurrowsWheelerTransform(text[::-1], depth)

    def words(self) -> Ngrams:
        symbols = np.flatnonzero(self._counts[SEPARATOR_ID + 1 :]) + SEPARATOR_ID + 1
        starts = lengths_to_offsets(self._counts)[symbols]
        return Ngrams(symbols[:, None], self._counts[symbols], starts, starts)

    def extend_left(self, ngrams: Ngrams) -> Ngrams:
        return self._forward.prepend(ngrams)

    def extend_right(self, ngrams: Ngrams) -> Ngrams:
        return self._backward.prepend(ngrams.reversed()).reversed()

    def ngrams(self) -> Iterator[Ngrams]:
        """Yield the n-grams of each length, starting from unigrams and alternately extending right and left."""
        yield (current := self.words())
        for length in range(2, self._depth + 1):
            yield (
                current := (
                    self.extend_left(current)
                    if length % 2
                    else self.extend_right(current)
                )
            )
