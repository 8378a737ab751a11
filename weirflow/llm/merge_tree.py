"""Byte-pair merging with a segment tree per word, for use inside tasks.

A leaf holds the rank of the pair that starts at its place, with that place below it as a tie-break, and every other
node the minimum of its children. The root therefore names the leftmost merge of the lowest rank. A merge changes three
leaves, and each change climbs to the root, so a word of n bytes takes n log n steps however its merges fall.

Words of a similar length have trees of one shape, which are columns of one array and take their steps together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from weirflow.llm.batches import lengths_to_offsets, concat_ranges

_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max
# What stands where a merge has taken a symbol away, and after each word.
_NO_SYMBOL = -1


@dataclass(frozen=True, eq=False)
class MergeTable:
    """The pairs that merge, in ascending order, with their ranks, and the symbol that each rank gives."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> MergeTable:
        """From the left, right and merged symbol of each rank. A pair that is listed twice has its later rank."""
        rank_of = {
            _pack_pair(left, right): rank for rank, (left, right, _) in enumerate(rules)
        } | {_NO_MERGE: 0}
        pairs, ranks = np.array(sorted(rank_of.items()), np.int64).T.copy()
        return cls(pairs, ranks, np.array([merged for _, _, merged in rules], np.int64))

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive words of the given lengths until no pair is left, and give them in the same form."""
        starts = lengths_to_offsets(lengths + 1) + 1
        row = np.full(starts[-1], _NO_SYMBOL, np.int64)
        row[concat_ranges(starts[:-1], lengths)] = symbols
        links = np.arange(len(row)) + [[-1], [1]]
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]):
            self._merge_words(
                row,
                *links,
                starts[:-1][depths == depth],
                lengths[depths == depth],
                depth,
            )
        is_left = row != _NO_SYMBOL
        return row[is_left], np.diff(lengths_to_offsets(is_left)[starts])

    def _merge_words(
        self,
        row: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        depth: int,
    ) -> None:
        """Merge some words of ``row`` in place. ``before`` and ``after`` link each symbol to its living neighbours."""
        words, width = np.arange(len(starts)), 1 << depth
        at = concat_ranges(starts, sizes)
        owners = words.repeat(sizes)
        trees = np.full((2 * width, len(words)), _NO_MERGE)
        trees[width + at - starts[owners], owners] = self._leaves(
            row[at], row[at + 1], at - starts[owners]
        )
        for level in reversed(range(depth)):
            children = trees[2 << level : 4 << level]
            trees[1 << level : 2 << level] = np.minimum(children[::2], children[1::2])

        while len(words := words[trees[1, words] != _NO_MERGE]):
            (ranks, places), firsts = (
                np.divmod(trees[1, words], 1 << _POSITION_BITS),
                starts[words],
            )
            left = firsts + places
            previous, right = before[left], after[left]
            following = after[right]
            row[left], row[right], after[left], before[following] = (
                self.results[ranks],
                _NO_SYMBOL,
                following,
                left,
            )

            _update_leaves(trees, words, right - firsts, np.full(len(words), _NO_MERGE))
            _update_leaves(
                trees, words, places, self._leaves(row[left], row[following], places)
            )
            (inner,) = places.nonzero()
            earlier = (previous - firsts)[inner]
            _update_leaves(
                trees,
                words[inner],
                earlier,
                self._leaves(row[previous[inner]], row[left[inner]], earlier),
            )

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        pairs = _pack_pair(left, right)
        found = self.pairs.searchsorted(pairs)
        return np.where(
            self.pairs[found] == pairs,
            self.ranks[found] << _POSITION_BITS | places,
            _NO_MERGE,
        )


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _update_leaves(
    trees: np.ndarray, words: np.ndarray, places: np.ndarray, values: np.ndarray
) -> None:
    """Set one leaf in each of some trees. An ancestor becomes the least of it and of the siblings on the way up."""
    width, cells = len(trees) // 2, trees.ravel()
    path = (width + places) >> np.arange(width.bit_length())[:, None]
    met = np.concatenate(
        [values[None], cells.take((path[:-1] ^ 1) * trees.shape[1] + words)]
    )
    cells[path * trees.shape[1] + words] = np.minimum.accumulate(met)
