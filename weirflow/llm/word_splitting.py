r"""Splitting texts into the words within which a byte-level vocabulary merges, for use inside tasks.

The words are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. They are
found from the kinds of neighbouring characters, which is several times faster than matching and makes no string.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from weirflow.llm.batches import lengths_to_offsets, concat_ranges

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The letters and numbers added after Unicode 16, by which the tokenizers library splits texts. To it they are signs.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF
    18CD6-18CDA 18D09-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479"""


def split_words(
    texts: Sequence[str], is_atomic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The UTF-8 words of some texts in order, and where each text's begin. An atomic text is a single word."""
    joined = "".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = _build_char_class_table().take(codes)
    begins_text = np.zeros(len(codes) + 1, bool)
    begins_text[offsets] = True
    begins = begins_text.copy()
    begins[1:-1] |= kinds[1:] != kinds[:-1]

    # The last white space before a word leaves its run, and if it is a plain space it joins that word.
    last_spaces = np.flatnonzero((kinds == _SPACE) & begins[1:] & ~begins_text[1:])
    begins[last_spaces], begins[last_spaces + 1] = True, codes[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(begins[:-1] & (codes == ord("'")))
    for ending in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in ending:
            ends = ends[~begins_text[ends]]
            ends = ends[codes[ends] == ord(letter)] + 1
        begins[ends - len(ending)], begins[ends] = False, True

    begins[concat_ranges(offsets[:-1][is_atomic], np.diff(offsets)[is_atomic])] = False
    (starts,), data = (begins | begins_text).nonzero(), np.frombuffer(
        joined.encode() + b" ", np.uint8
    )
    buffers = [
        None,
        pa.py_buffer(np.flatnonzero(data >> 6 != 0b10)[starts]),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ), starts.searchsorted(offsets)


@cache
def _build_char_class_table() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(characters), _SIGN, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    for span in _NEWER_CODE_POINTS.split():
        first, _, last = span.partition("-")
        kinds[int(first, 16) : int(last or first, 16) + 1] = _SIGN
    return kinds
