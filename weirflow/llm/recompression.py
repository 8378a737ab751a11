"""Recompression (Jeż, 2015): a parse that gives identical passages the same symbols regardless of position.

Levels alternate between two steps. Block compression replaces each run of a symbol with a new symbol. Pair compression
partitions the symbols into left and right sets and replaces each adjacent left-right pair. A new symbol's id and side
are hashes of what it replaces, so ids are consistent across the corpus and no dictionary has to be shuffled.

Only a passage's boundary symbols can merge with the surrounding text. Removing them at each level leaves an interior
that is parsed identically in every occurrence, so the removed symbols form a canonical decomposition of the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from weirflow.llm.batches import GOLDEN_GAMMA, deterministic_random, mix64

# Decompositions are context-independent, so very long texts can be parsed in chunks of this many words.
_CHUNK_WORDS = 1 << 17


class Pieces(NamedTuple):
    """One piece per listed window: a symbol hash and the word range covered by zero or more repeats of that symbol."""

    windows: np.ndarray
    names: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def decompose_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> Iterator[Pieces]:
    """Yield the canonical pieces of the ``length``-word windows at ``starts``, which must be in ascending order."""
    split_indices = np.searchsorted(
        starts, np.arange(_CHUNK_WORDS, len(word_hashes), _CHUNK_WORDS)
    )
    for window_ids in filter(len, np.split(np.arange(len(starts)), split_indices)):
        yield from _parse_levels(word_hashes, starts[window_ids], length, window_ids)


def _parse_levels(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, window_ids: np.ndarray
) -> Iterator[Pieces]:
    """Parse the words spanned by the windows level by level, yielding and removing each window's boundary symbols."""
    offsets = np.arange(starts[0], starts[-1] + length + 1)
    symbols = word_hashes[offsets[0] : offsets[-1]]
    low = starts - offsets[0]
    high = starts - offsets[0] + length
    level = 0
    while len(window_ids):
        is_pair_level = level % 2 == 1
        if is_pair_level:
            is_left = mix64(symbols + np.uint64(level)) >= 1 << 63
            merges_with_next = is_left[:-1] & ~is_left[1:]
        else:
            merges_with_next = symbols[:-1] == symbols[1:]
        is_group_start = np.concatenate(([True], ~merges_with_next, [True]))
        group_starts = np.flatnonzero(is_group_start)
        parents = np.cumsum(is_group_start) - 1

        last = high - 1
        inner_low = (
            low + ~is_left[low]
            if is_pair_level
            else np.minimum(group_starts[parents[low] + 1], high)
        )
        inner_high = np.maximum(
            high - is_left[last] if is_pair_level else group_starts[parents[last]],
            inner_low,
        )
        yield Pieces(window_ids, symbols[low], offsets[low], offsets[inner_low])
        yield Pieces(window_ids, symbols[last], offsets[inner_high], offsets[high])

        active = np.flatnonzero(inner_low < inner_high)
        window_ids = window_ids[active]
        low = parents[inner_low[active]]
        high = parents[inner_high[active]]
        symbols = _next_level_hashes(symbols, group_starts)
        offsets = offsets[group_starts]
        level += 1


def _next_level_hashes(symbols: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Compute the next level's symbol hashes. A run or pair is identified by its first symbol, last symbol and size."""
    sizes = np.diff(group_starts)
    next_symbols = symbols[group_starts[:-1]]
    merged = np.flatnonzero(sizes > 1)
    last_symbols = symbols[group_starts[merged + 1] - 1]
    next_symbols[merged] = mix64(
        (next_symbols[merged] * GOLDEN_GAMMA + last_symbols) * GOLDEN_GAMMA
        + sizes[merged].view(np.uint64)
    )
    return next_symbols


def find_anchor_positions(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the midpoint of each window's longest piece. Hashes break ties, so adjacent windows mostly agree."""
    best_ranks = np.zeros(len(starts), np.int64)
    for window_ids, symbols, begins, ends in decompose_windows(
        word_hashes, starts, length
    ):
        rank = (
            (ends - begins) << 48
            | (symbols >> 48).view(np.int64) << 32
            | (begins + ends) >> 1
        )
        np.maximum.at(best_ranks, window_ids, rank)
    return best_ranks & 0xFFFFFFFF


def compute_window_signatures(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return two 64-bit hashes of each window's decomposition. Decompositions match if and only if the words do."""
    signatures = np.zeros((2, len(starts)), np.uint64)
    for window_ids, symbols, begins, ends in decompose_windows(
        word_hashes, starts, length
    ):
        packed_span = ((begins - starts[window_ids] + 1) << 16 | (ends - begins)).view(
            np.uint64
        )
        for signature_half, seed in zip(
            signatures, deterministic_random(2) | 1, strict=True
        ):
            np.add.at(signature_half, window_ids, mix64(symbols + packed_span * seed))
    return signatures
