"""Tokenize texts into vocabulary pieces.

An Aho-Corasick automaton scans the text once and, through its output links, matches every piece that ends at each
position. Each match relaxes that position's best score, giving a single-pass Viterbi search.

A unigram model's scores are log-probabilities, and the best path is its encoding. A BPE model's scores are merge
priorities instead. Its encoding is the unique path on which no two adjacent pieces would have merged differently, so
the search allows only those transitions and produces the same ids as standard BPE merging.

Every path has a boundary between two characters that are not adjacent in any piece. The *fragments* between these
boundaries are deduplicated and then searched together with vectorized operations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.batches import (
    GOLDEN_GAMMA,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# A task clears its token id cache once it holds more than this many fragments.
MAX_CACHE_SIZE = 1 << 18

_SLOT_BITS = 21
_NEG_INF = -math.inf
_UTF_32 = "utf-32-le"


class Segmenter:
    """Viterbi tokenizer. ``pieces`` maps pieces to (id, score); ``byte_ids`` is the fallback for unknown characters."""

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
    ):
        self._pieces = pieces
        self._byte_ids = byte_ids
        self._is_bpe = is_bpe
        self._priorities = {piece: score for piece, (_, score) in pieces.items()}
        # Pieces are indexed from 1. An out-of-vocabulary character is indexed by its code point, offset past the last
        # piece. As in SentencePiece, it scores 10 less than the lowest-scoring piece.
        self._texts = ["", *pieces]
        self._sizes = np.array([*map(len, self._texts), 1])
        self._scores = np.array(
            [0, *self._priorities.values(), min(self._priorities.values()) - 10]
        )

        self._automaton = ahocorasick.Automaton()
        for piece_index, piece in enumerate(pieces, start=1):
            self._automaton.add_word(piece, piece_index)
        self._automaton.make_automaton()

        within_piece = concat_ranges(0, self._sizes[:-1])[1:] > 0
        self._may_be_neighbours = np.zeros(1 << _SLOT_BITS, bool)
        self._may_be_neighbours[
            _bigram_hashes(_code_points("".join(pieces)))[within_piece]
        ] = True
        self._known: dict[bytes, bytes] = {}
        self._verdicts = np.full(1 << _SLOT_BITS, -1)
        self._history = cache(self._merge_history)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        code_points = _code_points("".join(texts))
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_be_neighbours[_bigram_hashes(code_points)]
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(bounds * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        if len(self._known) > MAX_CACHE_SIZE:
            self._known.clear()
        fragments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, fragments), object, len(fragments))
        if (cache_misses := np.equal(ids, None)).any():
            ids[cache_misses] = self._search(fragments[cache_misses])
            self._known.update(
                zip(fragments[cache_misses], ids[cache_misses], strict=True)
            )
        ids_per_text = _concat_parts(
            pa.array(ids, pa.binary()).take(dict_encoded.indices),
            np.diff(np.searchsorted(bounds, text_starts)),
        )
        return list_array(
            np.frombuffer(b"".join(ids_per_text), np.int32),
            [len(packed) // 4 for packed in ids_per_text],
        )

    def _search(self, fragments: Sequence[bytes]) -> Sequence[bytes]:
        """Return the token ids on each fragment's best path, packed as 32-bit integers."""
        text = b"".join(fragments).decode(_UTF_32)
        lengths = np.array([len(fragment) // 4 for fragment in fragments])
        ends, piece_indices, prev_ends, matches_per_depth = self._matches(
            text, concat_ranges(1, lengths)
        )

        # Viterbi state per character: the best score, the piece ending there, and the end of the previous piece.
        # The sentinel at index -1 is the start state of every fragment.
        best_scores = np.append(np.full(len(text), _NEG_INF), 0)
        best_pieces = np.zeros(len(best_scores), np.int64)
        backpointers = np.zeros(len(best_scores), np.int64)
        scores = self._scores.take(piece_indices, mode="clip")
        for start, stop in pairwise(lengths_to_offsets(matches_per_depth).tolist()):
            end = ends[start:stop]
            piece_index = piece_indices[start:stop]
            prev_end = prev_ends[start:stop]
            path_scores = best_scores[prev_end] + scores[start:stop]
            if self._is_bpe:
                path_scores[
                    ~self._allowed(best_pieces[prev_end] << 32 | piece_index)
                ] = _NEG_INF
            np.maximum.at(best_scores, end, path_scores)
            best_matches = np.flatnonzero(path_scores == best_scores[end])
            best_pieces[end[best_matches]], backpointers[end[best_matches]] = (
                piece_index[best_matches],
                prev_end[best_matches],
            )

        on_path = np.zeros(len(text), bool)
        cursors = np.cumsum(lengths) - 1
        while len(cursors):
            on_path[cursors] = True
            cursors = backpointers[cursors][backpointers[cursors] >= 0]
        path = pa.array(best_pieces[:-1][on_path]).dictionary_encode()
        ids = pa.array(
            map(self._ids, path.dictionary.to_numpy().tolist()), pa.binary()
        ).take(path.indices)
        return _concat_parts(
            ids,
            np.add.reduceat(on_path, lengths_to_offsets(lengths)[:-1], dtype=np.int64),
        )

    def _matches(
        self, text: str, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's end position, piece index and preceding position, plus the match count per depth.

        ``depths`` holds each character's 1-based position in its fragment. Matches are sorted by their end depth.
        """
        ends, piece_indices = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        oov_positions = np.flatnonzero(
            np.bincount(ends[self._sizes[piece_indices] == 1], minlength=len(text)) == 0
        )
        ends = np.concatenate([ends, oov_positions])
        piece_indices = np.concatenate(
            [
                piece_indices,
                len(self._texts) + _code_points(text)[oov_positions].astype(np.int64),
            ]
        )
        sizes = self._sizes.take(piece_indices, mode="clip")
        end_depths = depths[ends]
        valid_matches = np.flatnonzero(sizes <= end_depths)
        order = valid_matches[
            np.argsort(
                end_depths[valid_matches].astype(np.min_scalar_type(depths.max())),
                kind="stable",
            )
        ]
        prev_ends = np.where(sizes == end_depths, -1, ends - sizes)
        return (
            ends[order],
            piece_indices[order],
            prev_ends[order],
            np.bincount(end_depths[valid_matches])[1:],
        )

    def _allowed(self, pairs: np.ndarray) -> np.ndarray:
        """Evaluate ``_stay_apart`` for an array of packed piece pairs, using a direct-mapped cache."""
        slots = _slots(pairs.view(np.uint64))
        cached = self._verdicts[slots]
        cache_misses = np.flatnonzero(cached >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            is_allowed = map(
                self._stay_apart,
                (new_pairs >> 32).tolist(),
                (new_pairs & 0xFFFFFFFF).tolist(),
            )
            self._verdicts[slots[cache_misses]] = cached[cache_misses] = (
                new_pairs << 1 | np.fromiter(is_allowed, bool)
            )[inverse]
        return cached & 1 == 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE-merging the characters of two pieces, leftmost first on ties, yields the same two pieces.

        Each piece merges as it would in isolation, unless a merge across the boundary takes priority at some step.
        """
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (left_priority, _, left_suffix), (right_priority, right_prefix, _) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_priority = (
                self._priorities.get(left_suffix + right_prefix, _NEG_INF)
                if left_suffix
                else _NEG_INF
            )
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_priority, right_prefix, _ = next(right_history)
            elif left_priority > _NEG_INF:
                left_priority, _, left_suffix = next(left_history)
            else:
                return right_prefix == self._text(right)

    def _merge_history(self, piece_index: int) -> list[tuple[float, str, str]]:
        """Return (next merge priority, first symbol, last symbol) for each step of merging a piece's characters."""
        symbols = list(self._text(piece_index)) or [""]
        history = []
        while True:
            priorities = [
                self._priorities.get(first + second, _NEG_INF)
                for first, second in pairwise(symbols)
            ]
            history.append(
                (
                    max_priority := max(priorities, default=_NEG_INF),
                    symbols[0],
                    symbols[-1],
                )
            )
            if max_priority == _NEG_INF:
                return history
            merge_index = priorities.index(max_priority)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]

    def _text(self, piece_index: int) -> str:
        return (
            self._texts[piece_index]
            if piece_index < len(self._texts)
            else chr(piece_index - len(self._texts))
        )

    def _ids(self, piece_index: int) -> bytes:
        text = self._text(piece_index)
        ids = (
            self._pieces[text][:1]
            if text in self._pieces
            else [self._byte_ids[byte] for byte in text.encode()]
        )
        return np.array(ids, np.int32).tobytes()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(_UTF_32), np.uint32)


def _bigram_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a slot. A collision only joins two fragments and does not change the best path."""
    return _slots(code_points[:-1].astype(np.uint64) << 32 | code_points[1:])


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * GOLDEN_GAMMA >> 64 - _SLOT_BITS).view(np.int64)


def _concat_parts(parts: pa.Array, counts: np.ndarray) -> Sequence[bytes]:
    return pc.binary_join(list_array(parts, counts), b"").to_numpy(zero_copy_only=False)
