"""Min-max hashing (Ji et al., 2013) of shingle sets, with LSH banding to find candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from weirflow.llm.batches import deterministic_random, list_array, mix64, struct_array
from weirflow.llm.text import shingle_sets

SKETCH_SCHEMA = "n_shingles LONG, digest BINARY, bands ARRAY<LONG>"

# Number of shingles to run through all permutations at once. The resulting matrix should fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity between the shingle sets of near duplicates.
    threshold: float = 0.8
    # Signature values per band. Larger bands produce fewer false positives but require more bands.
    band_size: int = 8
    # False negative rate: the probability that a pair exactly at the threshold shares no band. Drops steeply above it.
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and min(self.shingle_words, self.band_size) > 0
        ):
            raise ValueError(
                f"Sizes must be positive, and the threshold and chance between 0 and 1: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def permutations(self) -> int:
        """The number of permutations: half the signature length, since each yields a minimum and a maximum."""
        collision_prob = self.threshold**self.band_size
        n_bands = (
            math.log(self.miss_chance) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return math.ceil(n_bands / 2) * self.band_size


def min_max_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute each set's signature: its minimum under every permutation, followed by the corresponding maxima.

    Shingle hashes are reduced to odd 32-bit integers, on which multiplication by an odd number is a permutation.
    """
    multipliers = (deterministic_random(n_permutations).astype(np.uint32) | 1)[:, None]
    minima = np.full((len(sets), n_permutations), 0xFFFFFFFF, np.uint32)
    maxima = np.zeros_like(minima)
    for shingles, min_hashes, max_hashes in zip(sets, minima, maxima, strict=True):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted_hashes = multipliers * (
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            )
            np.minimum(min_hashes, permuted_hashes.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted_hashes.max(axis=1), out=max_hashes)
    return np.hstack([minima, maxima])


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Return each text's distinct shingle count, a 128-bit digest of its shingle set, and one key per LSH band.

    A band holds only minima or only maxima, so its values come from different permutations and are independent.
    """
    sets = shingle_sets(texts, similarity.shingle_words)
    signatures = min_max_signatures(sets, similarity.permutations)
    signature_length = signatures.shape[1]
    band_keys = (
        mix64(signatures + deterministic_random(signature_length))
        .reshape(-1, similarity.band_size)
        .sum(axis=1)
    )
    return struct_array(
        n_shingles=pa.array(map(len, sets), pa.int64()),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        ),
        bands=list_array(
            band_keys.view(np.int64),
            np.full(len(sets), signature_length // similarity.band_size),
        ),
    )
