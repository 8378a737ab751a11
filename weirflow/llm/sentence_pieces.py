"""Encode and decode text with a SentencePiece vocabulary."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import list_array, text_udf
from weirflow.llm.frames import column
from weirflow.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "▁"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    # The id and score of each regular piece (keyed by its text with plain spaces), and the byte fallback ids.
    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    is_bpe: bool
    # The dummy prefix that the model prepends to every text.
    prefix: str = " "

    @classmethod
    def load(cls, model_path: str | None = None) -> Vocabulary:
        """Load a local model file, by default the one in ``TOKENIZER_DIR``. The model must encode losslessly."""
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        probe = "a  ﬁ\nB "
        normalized = model.normalize(probe).replace(SPACE_MARKER, " ")
        if normalized not in (probe, f" {probe}") or model.unk_id() in byte_ids:
            raise ValueError(
                f"{path} loses text: it normalises its input or has no byte fallback."
            )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            token_id
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_checks)
        ]
        texts = model.id_to_piece(regular_ids)
        scores = model.get_score(regular_ids)
        pieces = {
            text.replace(SPACE_MARKER, " "): entry
            for text, entry in zip(texts, zip(regular_ids, scores))
        }
        # Infer the model type from the scores: BPE merge priorities are integers, unigram log-probabilities are not.
        return cls(
            pieces,
            byte_ids,
            all(score.is_integer() for score in scores),
            normalized.removesuffix(probe),
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array.

        A literal "▁" is encoded as bytes so that it is not decoded as a space.
        """

        def encode_slice(texts: pa.Array) -> pa.ListArray:
            return self._segmenter.encode(
                [text and self.prefix + text for text in texts.to_pylist()]
            )

        return text_udf(encode_slice, "ARRAY<INT>")(
            F.coalesce(text.cast("string"), F.lit(""))
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. A null array gives an empty string.

        Special, unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            empty_id = len(self._spellings) - 1
            token_ids = id_lists.flatten().fill_null(empty_id).to_numpy()
            token_bytes = self._spellings.take(
                np.where((token_ids < 0) | (token_ids > empty_id), empty_id, token_ids)
            )
            joined = pc.binary_join(
                list_array(
                    token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
                ),
                b"",
            )
            texts = [
                data.decode(errors="replace").removeprefix(self.prefix)
                for data in joined.to_pylist()
            ]
            return pa.array(texts, pa.string())

        return F.arrow_udf(decode_batch, "STRING")(ids)

    @cached_property
    def _segmenter(self) -> Segmenter:
        """The segmenter, built lazily once per encoding task."""
        return Segmenter(self.pieces, self.byte_ids, self.is_bpe)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for null and out-of-range ids."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        )


def add_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns without a shuffle. A null or empty text has no tokens."""
    # The explode makes the ids a plain column. Otherwise, downstream steps that read them would re-evaluate the UDF.
    encoded = docs.withColumn(
        "token_ids", F.explode_outer(F.array(vocabulary.encode(column(text_col))))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids"))
