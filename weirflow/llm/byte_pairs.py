"""Text encoding and decoding with a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import list_array, lengths_to_offsets, text_udf
from weirflow.llm.frames import column
from weirflow.llm.merge_tree import MergeTable
from weirflow.llm.word_splitting import split_words

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file. All other bytes map to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}

# BPE merges are applied once per distinct word in each slice of this size.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True, eq=False)
class BytePairTokenizer:
    merges: MergeTable
    byte_ids: np.ndarray
    # Token bytes indexed by id, followed by an empty sentinel entry.
    spellings: pa.Array
    # Special tokens, each encoded as a single id wherever it appears in the text.
    special_ids: Mapping[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a local Hugging Face ``tokenizers`` file, defaulting to the one in ``TOKENIZER_DIR``.

        Only plain, lossless byte-level BPE is supported. Truncation, padding and post-processing settings are ignored.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")

        vocab = config["model"]["vocab"]
        extra_code_points = count(256)
        char_to_byte = {
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
            for byte in range(256)
        }
        merge_rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_rules
                ]
            ),
            np.array([vocab[char] for char in char_to_byte]),
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ],
                pa.binary(),
            ),
            special_ids,
        )

    def encode(self, text: Column, *, special_tokens: bool = True) -> Column:
        """Encode a text column as token ids. Null or empty text yields an empty array.

        If ``special_tokens`` is false, special token strings are encoded as ordinary text.
        """
        encode_udf = text_udf(
            partial(self.encode_texts, special_tokens=special_tokens),
            "ARRAY<INT>",
            _SLICE_BYTES,
        )
        return encode_udf(F.coalesce(text.cast("string"), F.lit("")))

    def decode(self, ids: Column, *, special_tokens: bool = True) -> Column:
        """Decode a column of token ids to text. A null array yields an empty string.

        Unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return F.arrow_udf(
            lambda id_lists: self.decode_lists(id_lists, special_tokens=special_tokens),
            "STRING",
        )(ids)

    def encode_texts(
        self, texts: pa.Array, *, special_tokens: bool = True
    ) -> pa.ListArray:
        """Encode an Arrow array of texts. This is the executor-side implementation of ``encode``."""
        split_texts = [
            _split_on_special_tokens(text, self.special_ids if special_tokens else ())
            for text in texts.to_pylist()
        ]
        segments = [*chain(*split_texts)]
        is_special = np.array(
            [i % 2 for parts in split_texts for i in range(len(parts))], bool
        )
        words, segment_offsets = split_words(segments, is_special)
        encoded_words = words.dictionary_encode()
        word_bytes = np.frombuffer(
            b"".join(encoded_words.dictionary.to_numpy(zero_copy_only=False)), np.uint8
        )
        ids, lengths = self.merges.apply(
            self.byte_ids[word_bytes],
            pc.binary_length(encoded_words.dictionary).to_numpy(),
        )

        # Append separate entries for the special tokens after the entries for the distinct words.
        word_indices = encoded_words.indices.to_numpy().copy()
        matched_ids = [self.special_ids[s] for s in compress(segments, is_special)]
        word_indices[segment_offsets[:-1][is_special]] = len(lengths) + np.arange(
            len(matched_ids)
        )
        ids = np.append(ids, matched_ids).astype(np.int32)
        lengths = np.append(lengths, np.ones(len(matched_ids), int))
        token_counts = np.diff(
            lengths_to_offsets(lengths[word_indices])[
                segment_offsets[
                    lengths_to_offsets([len(parts) for parts in split_texts])
                ]
            ]
        )
        return list_array(
            list_array(ids, lengths).take(word_indices).flatten(), token_counts
        )

    def decode_lists(
        self, id_lists: pa.Array, *, special_tokens: bool = True
    ) -> pa.Array:
        """Decode an Arrow array of token id lists. This is the executor-side implementation of ``decode``."""
        sentinel_id = len(self.spellings) - 1
        skipped_ids = [] if special_tokens else list(self.special_ids.values())
        ids = id_lists.flatten().fill_null(sentinel_id).to_numpy()
        token_bytes = self.spellings.take(
            np.where(
                (ids < 0) | (ids > sentinel_id) | np.isin(ids, skipped_ids),
                sentinel_id,
                ids,
            )
        )
        text_bytes = pc.binary_join(
            list_array(token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes.to_pylist()],
            pa.string(),
        )


def add_byte_pair_ids(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    *,
    special_tokens: bool = True,
) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    Null or empty text yields no tokens. Texts and words are never truncated, and merges of equal rank are applied
    left to right. Duplicate rows are preserved, and empty input returns no rows.
    """
    ids = tokenizer.encode(column(text_col), special_tokens=special_tokens)
    # The explode stops the optimizer from inlining the UDF, which would re-encode the text in downstream steps.
    return docs.withColumn("token_ids", F.explode_outer(F.array(ids))).withColumn(
        "n_tokens", F.size("token_ids")
    )


def token_ids_to_bytes(ids: Column) -> Column:
    """Serialize token ids as little-endian uint32, the format used by training shards. Null yields empty bytes."""

    def pack(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            4 * id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(id_lists.flatten().to_numpy().astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    return F.arrow_udf(pack, "BINARY")(ids)


def _split_on_special_tokens(text: str, special_tokens: Iterable[str]) -> list[str]:
    """Split text into alternating ordinary segments and special tokens, preferring the longest match."""
    matched_tokens = sorted(
        (token for token in special_tokens if token in text), key=len, reverse=True
    )
    return (
        re.split(f"({'|'.join(map(re.escape, matched_tokens))})", text)
        if matched_tokens
        else [text]
    )


def _is_plain_byte_level_bpe(config: Mapping) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        config["normalizer"],
        model.get("ignore_merges"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    tokenizer_type = (
        model.get("type", "BPE"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return tokenizer_type == ("BPE", "ByteLevel", True) and not any(unsupported_options)
