import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from weirflow.llm.batches import deterministic_random, mix64
from weirflow.llm.fingerprints import Fingerprinter, add_fingerprints, to_hex, densify
from weirflow.llm.text import shingles


def compute_similarities(spark, fingerprinter, pairs):
    pairs_df = make_documents(spark, pairs, "one STRING, other STRING")
    fingerprints_df = pairs_df.select(
        *(
            fingerprinter.fingerprint(F.col(name)).alias(name)
            for name in pairs_df.columns
        )
    )
    return np.array(
        [
            value
            for (value,) in fingerprints_df.select(
                fingerprinter.likeness(*map(F.col, pairs_df.columns))
            ).collect()
        ]
    )


@pytest.mark.parametrize("bits", [1, 4, 32])
@pytest.mark.parametrize("shingles", [6, 1500], ids=["mostly empty bins", "full bins"])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, shingles):
    word_lists = [
        random_text(seed, shingles * 4 // 3 + 4, 10**6).split() for seed in range(150)
    ]
    pairs = [
        (" ".join(words[: shingles + 4]), " ".join(words[-shingles - 4 :]))
        for words in word_lists
    ]
    estimates = compute_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert estimates.std() < 0.07


def test_similarity_uses_full_text_and_blank_texts_match_only_each_other(spark):
    prefix = random_text(1, 150_000, 10**6)
    pairs = [
        (None, ""),
        ("", " \n"),
        ("A b", "a  B"),
        ("", "text"),
        (random_text(1, 50), random_text(2, 50)),
    ]
    pairs += [(prefix, f"{prefix} {random_text(2, 150_000, 10**6)}")]
    similarities = compute_similarities(spark, Fingerprinter(), pairs)
    assert similarities[:3].tolist() == [1, 1, 1]
    assert (
        similarities[3:] == pytest.approx([0, 0, 0.5], abs=0.1)
        and similarities.min() >= 0
    )


def test_densify_fills_empty_bins_uniformly_and_consistently_across_texts():
    minima = np.full((2, 256), np.iinfo(np.uint64).max, np.uint64)
    minima[:, :2], minima[1, 2] = [10, 11], 12
    from_two_bins, from_three_bins = densify(minima)
    assert np.mean(from_two_bins == 10) == pytest.approx(0.5, abs=0.1) and set(
        from_two_bins
    ) == {10, 11}
    assert np.all((from_three_bins == from_two_bins) | (from_three_bins == 12))


def test_identical_texts_have_identical_fingerprints_across_partitions(spark):
    docs = with_clashing_columns(
        make_documents(
            spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, None), (3, "")]
        )
    )
    fingerprints_df = add_fingerprints(docs.repartition(3))
    assert_clashing_columns_preserved(fingerprints_df)
    counts_df = fingerprints_df.groupBy(
        to_hex(F.col("fingerprint")).alias("hex")
    ).count()
    assert collect_sorted_rows(
        counts_df.withColumn("digits", F.length("hex")), "count", "digits"
    ) == [(2, 256), (3, 256)]
    assert add_fingerprints(make_documents(spark, [])).collect() == []


def test_binning_densification_packing_and_similarity_match_reference(spark):
    fingerprinter = Fingerprinter(bins=32)
    texts = [random_text(1, 14), random_text(1, 20), random_text(2, 400), "two words"]
    priorities = deterministic_random(32 * 32).reshape(32, 32)

    def compute_reference_signature(text):
        minima = {}
        for shingle in sorted(shingles(pa.array([text]), 5)[0].tolist()):
            minima.setdefault(shingle * 32 >> 64, shingle)
        source_bins = [
            bin_id if bin_id in minima else min(minima, key=priorities[:, bin_id].item)
            for bin_id in range(32)
        ]
        return (
            mix64(
                np.array([minima[source_bin] for source_bin in source_bins], np.uint64)
                + deterministic_random(32)
            )
            % 16
        ).tolist()

    expected = list(map(compute_reference_signature, texts))
    actual = collect_sorted_rows(
        add_fingerprints(make_documents(spark, enumerate(texts)), fingerprinter),
        "doc_id",
        "fingerprint",
    )
    assert [
        [word >> shift & 15 for word in words for shift in range(0, 64, 4)]
        for _, words in actual
    ] == expected
    match_rate = np.equal(*expected[:2]).mean()
    similarity = fingerprinter.likeness(
        *(F.lit(words).cast("array<long>") for _, words in actual[:2])
    )
    assert spark.range(1).select(similarity).first()[0] == pytest.approx(
        (match_rate - 1 / 16) / (1 - 1 / 16)
    )
