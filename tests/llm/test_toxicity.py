import random
import string
from collections import Counter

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
from weirflow.llm.batches import SLICE_BYTES
from weirflow.llm.jobs import toxicity_scores
from weirflow.llm.tables import read_corpus_table
from weirflow.llm.text import char_ngrams
from weirflow.llm.toxicity import (
    ToxicityTraining,
    add_toxicity,
    drop_toxic,
    fit_toxicity,
)

# Synthetic insults used as test data.
INSULTS = ["grobnak", "zulfwit", "snarvish"]


def labels(spark, rows):
    return make_documents(spark, rows, "doc_id LONG, toxic INT")


@pytest.fixture(scope="module")
def examples(spark):
    doc_rows = [
        (
            n,
            random_text(n, 60)
            + (f" {random.Random(n).choice(INSULTS)}" if n % 5 == 0 else ""),
        )
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return make_documents(
        spark, [*doc_rows, (400, None), (401, ""), (None, "x"), doc_rows[1]]
    ), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*map(with_clashing_columns, examples))


def test_detects_single_insult_at_any_position_and_keeps_clean_texts(spark, model):
    long_text = random_text(7, 300_000)
    rows = [
        (1, "you GROBNAK!"),
        (2, f"{long_text} zulfwits"),
        (3, long_text),
        (4, None),
        (5, ""),
        (None, "w1"),
    ] + [(6, "é")] * 2
    docs_df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "toxicity", F.lit("own")
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (5,),
        (6,),
        (6,),
    ]
    assert_clashing_columns_preserved(add_toxicity(docs_df, model))
    assert add_toxicity(make_documents(spark, []), model).collect() == []


def test_ratios_use_all_rows_regardless_of_sampling_and_partitioning(examples, model):
    docs_df, labels_df = examples
    np.testing.assert_array_equal(
        fit_toxicity(docs_df.repartition(5), labels_df).weights, model.weights
    )
    sampled_model = fit_toxicity(docs_df, labels_df, ToxicityTraining(max_fit_rows=100))
    np.testing.assert_array_equal(sampled_model.ratios, model.ratios)
    assert not np.array_equal(sampled_model.weights, model.weights)


@pytest.mark.parametrize("own_words", [0, 3], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_mask_other_insults(
    spark, examples, own_words
):
    long_text = f"{random_text(1000, 4000, vocabulary=10**6)} {INSULTS[0]}"
    duplicates = [
        (n, f"{long_text} {random_text(n, own_words)}") for n in range(1000, 1300)
    ]
    docs_df, labels_df = examples
    labels_df = labels_df.union(labels(spark, [(n, 1) for n, _ in duplicates]))
    fitted_model = fit_toxicity(
        docs_df.union(make_documents(spark, duplicates)), labels_df
    )
    test_rows = [
        (n, random_text(n, 60) + (f" {INSULTS[n % 3]}" if n % 2 else ""))
        for n in range(2000, 2060)
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, test_rows), fitted_model), "doc_id"
    ) == [(n,) for n in range(2000, 2060, 2)]


def test_all_informative_features_contribute_to_score(spark):
    # Synthetic insults built from random letters, yielding about 9,000 features.
    insults = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=24))
        for n in range(150)
    ]
    train_rows = [
        (n, random_text(n, 40) + (f" {insults[n % 150]}" if n < 1200 else ""))
        for n in range(6000)
    ]
    labels_df = labels(spark, [(n, int(n < 1200)) for n in range(6000)])
    large_model = fit_toxicity(
        make_documents(spark, train_rows),
        labels_df,
        ToxicityTraining(max_fit_rows=2000),
    )
    assert len(large_model.weights) == len(large_model.features.names) > 9000
    test_rows = [
        (n, random_text(n + 6000, 40) + (f" {insults[n]}" if n < 150 else ""))
        for n in range(200)
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, test_rows), large_model), "doc_id"
    ) == [(n,) for n in range(150, 200)]


def test_detects_all_insults_with_fewer_slots_than_features(spark, examples, model):
    small_model = fit_toxicity(*examples, ToxicityTraining(slot_bits=6))
    assert len(small_model.weights) <= 2**6 and len(small_model.weights) < len(
        model.weights
    )
    test_rows = [
        (n, random_text(n, 60) + (f" {INSULTS[n % 3]}" if n % 2 else ""))
        for n in range(2000, 2060)
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, test_rows), small_model), "doc_id"
    ) == [(n,) for n in range(2000, 2060, 2)]


def test_fit_scans_corpus_once(spark, examples):
    (docs_df, labels_df), rows_read = examples, spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit_toxicity(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        labels_df,
        ToxicityTraining(steps=1),
    )
    assert rows_read.value == docs_df.count()


@pytest.mark.parametrize(
    ("marks", "toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, toxic):
    docs_df = make_documents(spark, [(1, "some words"), (2, None)])
    ((score,),) = (
        add_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
        .select("toxicity")
        .distinct()
        .collect()
    )
    assert (score >= 0.5) == toxic


def test_extracts_ngrams_per_word_across_chunk_boundaries():
    texts = ["Ab, c", "", "ab " * (SLICE_BYTES // 2), "x" * 9, "É é"]
    hashes_by_row = [[] for _ in texts]
    for row_indices, _, hashes in char_ngrams(pa.array(texts), (1, 2, 4)):
        for row_index, ngram_hash in zip(row_indices.tolist(), hashes.tolist()):
            hashes_by_row[row_index].append(ngram_hash)
    for text, hashes in zip(texts, hashes_by_row):
        words = [f" {word} " for word in text.lower().replace(",", "").split()]
        ngrams = [
            word[start : start + size]
            for word in words
            for size in (1, 2, 4)
            for start in range(len(word) - size + 1)
        ]
        ngrams = [ngram for ngram in ngrams if ngram != " "]
        assert (len(hashes), len(set(hashes))) == (len(ngrams), len(set(ngrams)))


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir)
    assert (
        scores_df.where("score BETWEEN 0 AND 1").count()
        == read_corpus_table(spark, sample_dir, "documents").count()
    )
    held_out_df = scores_df.where("held_out").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.03


def test_ratios_and_scores_match_reference_implementation(spark):
    config = ToxicityTraining(steps=50)

    def extract_features(text):
        chunks = char_ngrams(pa.array([text]), config.ngram_sizes)
        counts = Counter(
            ngram >> 16 for chunk in chunks for ngram in chunk.hashes.tolist()
        )
        return {
            4 * ngram + level
            for ngram, count in counts.items()
            for level in range(4)
            if count >= 2**level
        }

    texts = [
        random_text(n, 30) + f" {INSULTS[n % 3]}" * (n % 4 == 0) * (1 + n % 8 // 4)
        for n in range(200)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    fitted_model = fit_toxicity(
        docs_df, labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]), config
    )

    toxic_counts, clean_counts = Counter(), Counter()
    for n, text in enumerate(texts):
        (clean_counts if n % 4 else toxic_counts).update(extract_features(text))
    ratios = {}
    for feature in sorted(toxic_counts | clean_counts):
        pooled_rate = (toxic_counts[feature] + clean_counts[feature]) / (
            toxic_counts.total() + clean_counts.total()
        )
        g_statistic = 2 * sum(
            counts[feature] * np.log(counts[feature] / pooled_rate / counts.total())
            for counts in (toxic_counts, clean_counts)
            if counts[feature]
        )
        ratio = np.log((toxic_counts[feature] + 0.25) / toxic_counts.total()) - np.log(
            (clean_counts[feature] + 0.25) / clean_counts.total()
        )
        if g_statistic >= config.min_evidence and abs(ratio) >= config.min_ratio:
            ratios[feature] = ratio
    assert ratios and dict(
        zip(fitted_model.features.names.tolist(), fitted_model.ratios)
    ) == pytest.approx(ratios)

    terms = {
        feature: ratio * weight
        for (feature, ratio), weight in zip(ratios.items(), fitted_model.weights)
    }
    logits = np.array(
        [
            fitted_model.intercept
            + sum(terms.get(feature, 0) for feature in extract_features(text))
            for text in texts
        ]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            add_toxicity(docs_df, fitted_model), "doc_id", "toxicity"
        )
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-logits)))
