"""Hash the words, word shingles and character n-grams in a batch of texts. Texts must not be null."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from weirflow.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Words are delimited by ASCII whitespace."""

    data: bytes
    # Mask of the bytes in ``data`` that belong to a word, and each word's start and end offsets.
    in_word: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    # Start offset of each text, in bytes and in words. A final entry marks the end of the last text.
    byte_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([*encoded, b""])
        byte_values = np.frombuffer(data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        byte_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            data,
            in_word,
            bounds[::2],
            bounds[1::2],
            byte_offsets,
            np.searchsorted(bounds[::2], byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Each distinct word is hashed once."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.ends - self.begins)),
            pa.py_buffer(word_bytes),
        ]
        dict_encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.begins), buffers
        ).dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            dict_encoded.indices.to_numpy()
        ]


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive hashes at each start index into a single hash."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined[starts])


def shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed word shingles of the ASCII-lowercased texts and the count per text, including duplicates.

    A text with fewer than ``shingle_words`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(words.counts + shingle_words)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    return (
        sequence_hashes(
            padded, concat_ranges(padded_offsets[:-1], counts), shingle_words
        ),
        counts,
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, counts = shingles(texts, shingle_words)
    return [
        distinct(hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    ]


class Ngrams(NamedTuple):
    """N-grams in text order, as parallel arrays of row index, position within the batch, and hash."""

    rows: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


def char_ngrams(texts: pa.Array, sizes: Sequence[int]) -> Iterator[Ngrams]:
    """Yield the character n-grams of all texts in chunks of bounded size.

    N-grams are lowercased and lie within a run of letters, marks and digits, padded with a boundary marker at each end.
    """
    strings = texts.to_pylist()
    code_points = _casefold_code_points(
        np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    )
    rows = np.repeat(
        np.arange(len(strings), dtype=np.int32), [len(string) + 1 for string in strings]
    )
    for start in range(0, len(rows), SLICE_BYTES):
        chunk = code_points[start : start + SLICE_BYTES + max(sizes) - 1].astype(
            np.uint64
        )
        in_word = chunk > 0
        hashes = np.ones(SLICE_BYTES, np.uint64)
        interior_in_word = np.ones(SLICE_BYTES, bool)
        for size in range(1, min(max(sizes), len(chunk)) + 1):
            count = min(SLICE_BYTES, len(chunk) - size + 1)
            hashes = (
                hashes[:count] + chunk[size - 1 : size - 1 + count]
            ) * GOLDEN_GAMMA
            if size > 2:
                is_valid = interior_in_word = (
                    interior_in_word[:count] & in_word[size - 2 : size - 2 + count]
                )
            else:
                is_valid = in_word[:count] | in_word[size - 1 : size - 1 + count]
            if size in sizes:
                positions = np.flatnonzero(is_valid)
                yield Ngrams(
                    rows[start:][positions], start + positions, hashes[positions]
                )


def _casefold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points, mapping non-word characters to 0."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]
