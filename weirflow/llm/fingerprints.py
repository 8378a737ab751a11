"""Compact document fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017), storing
only the lowest bits of each value, as in b-bit MinHash (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.llm.batches import deterministic_random, list_array, mix64, text_udf
from weirflow.llm.frames import column
from weirflow.llm.text import shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins`` values of ``bits`` bits each, packed into an array of 64-bit words.

    Fingerprints are only comparable if they were computed with the same settings.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "The bits must be a power of two up to 32, and the bins must fill whole 64-bit words."
            )

    def fingerprint(self, text: Column) -> Column:
        """Fingerprint a text column. Null, empty and blank texts share one fingerprint, dissimilar to all others."""
        return text_udf(self._fingerprints, "ARRAY<LONG>")(F.coalesce(text, F.lit("")))

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity in [0, 1], correcting for chance collisions of the b-bit values."""
        low_bit_mask = F.lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left: Column, right: Column) -> Column:
            shifted = [
                F.shiftrightunsigned(left.bitwiseXOR(right), shift)
                for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(first, second, count_mismatches),
            F.lit(0),
            lambda total, count: total + count,
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return F.greatest(estimate, F.lit(0.0))

    def _fingerprints(self, texts: pa.Array) -> pa.ListArray:
        hashes, counts = shingles(texts, self.shingle_words)
        bin_indices = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            np.repeat(np.arange(len(texts)) * self.bins, counts) + bin_indices,
            hashes,
        )
        # Rehash with a per-bin salt. Otherwise bins densified from the same source would have correlated collisions.
        values = mix64(
            densify(min_hashes.reshape(-1, self.bins)) + deterministic_random(self.bins)
        ) & np.uint64(2**self.bits - 1)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        packed_words = (values.reshape(-1, len(shifts)) << shifts).sum(axis=1)
        return list_array(
            packed_words.view(np.int64), np.full(len(texts), self.bins // len(shifts))
        )


def densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its random probe sequence, which is the same for all texts."""
    n_bins = min_hashes.shape[1]
    probes = np.argsort(
        deterministic_random(n_bins * n_bins).reshape(n_bins, n_bins), axis=0
    )
    is_filled = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe in probes:
        source_bins = probe[empty_bins]
        found = is_filled[rows, source_bins]
        dense[rows[found], empty_bins[found]] = min_hashes[
            rows[found], source_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return dense


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )


def add_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column without a shuffle. It depends only on the text, and null text is treated as empty."""
    return docs.withColumn(output_col, fingerprinter.fingerprint(column(text_col)))
