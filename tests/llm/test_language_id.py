import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from weirflow.llm.jobs import document_languages
from weirflow.llm.language_id import (
    LanguageTrainingConfig,
    add_language,
    fit_language_model,
)

# Synthetic test languages. The first two share most of their syllables.
SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "ka lo mi sa vo", "cc": "же ду на ри бо"}
LABELLED_SCHEMA = "doc_id LONG, text STRING, lang STRING"


def random_sentence(lang, seed, num_words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"aa": 600, "bb": 40, "cc": 5}
    rows = [
        (n, random_sentence(lang, n, 30), lang)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    return make_documents(
        spark,
        [*rows, rows[0], (None, None, "aa"), (1, "123", "dd"), (2, "kalo", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_clashing_columns(labelled))


def test_identifies_languages_despite_class_imbalance(spark, model):
    test_df = make_documents(
        spark,
        [
            (n, random_sentence(lang, -n, 15), lang)
            for lang in SYLLABLES
            for n in range(1, 80)
        ],
        LABELLED_SCHEMA,
    )
    assert model.languages == ("aa", "bb", "cc")
    assert add_language(test_df, model).where("language != lang").count() <= 2


def test_confidence_is_calibrated_on_single_words(spark, model):
    words_df = make_documents(
        spark,
        [
            (n, random_sentence(lang, -n, 1), lang)
            for lang in ("aa", "bb")
            for n in range(500)
        ],
        LABELLED_SCHEMA,
    )
    accuracy, confidence, accepted_accuracy = (
        add_language(words_df, model)
        .selectExpr(
            "avg(int(likeliest_language = lang))",
            "avg(language_confidence)",
            "avg(int(nullif(language, 'und') = lang))",
        )
        .first()
    )
    assert accuracy < 0.9 and confidence == pytest.approx(accuracy, abs=0.08)
    assert accepted_accuracy > accuracy + 0.05


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    mostly_cc = (
        f"{random_sentence('aa', 0, 20_000)} {random_sentence('cc', 0, 200_000)}"
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "12 - 3 🙂"),
        (3, "你好世界"),
        (4, mostly_cc),
        (5, "ЖЕДУ НАРИ"),
        (5, "ЖЕДУ НАРИ"),
    ]
    result_df = add_language(with_clashing_columns(make_documents(spark, rows)), model)
    assert_clashing_columns_preserved(result_df)
    assert [
        language for _, language in collect_sorted_rows(result_df, "doc_id", "language")
    ] == ["und"] * 4 + ["cc"] * 3
    assert collect_sorted_rows(
        result_df.where("likeliest_language = 'und'"), "doc_id", "language_confidence"
    ) == [
        (None, 0),
        (1, 0),
        (2, 0),
    ]


def test_model_fit_on_bounded_sample_is_independent_of_partitioning(labelled):
    config = LanguageTrainingConfig(sample_chars=9000, steps=200)
    baseline_model = fit_language_model(labelled, config)
    repartitioned_model = fit_language_model(labelled.repartition(7), config)
    assert baseline_model.languages == ("aa", "bb", "cc")
    np.testing.assert_array_equal(
        baseline_model.embeddings, repartitioned_model.embeddings
    )


@pytest.mark.parametrize(("rows", "language"), [([], "und"), ([(1, "a", "aa")], "aa")])
def test_handles_empty_or_minimal_training_data(spark, rows, language):
    model = fit_language_model(
        make_documents(spark, rows, LABELLED_SCHEMA), LanguageTrainingConfig(steps=10)
    )
    assert (
        add_language(make_documents(spark, [(1, "kalo")]), model).first().language
        == language
    )
    assert add_language(make_documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .where("held_out AND lang_pred != 'und'")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.97


def test_learns_from_texts_exceeding_per_language_sample_budget(spark):
    rows = [
        (n, "12 " * 5000 + f"{random_sentence(lang, n, 16_000)} " * 51, lang)
        for n, lang in enumerate(["aa", "cc"])
    ]
    assert (
        min(len(text) for _, text, _ in rows)
        > LanguageTrainingConfig().sample_chars / 2
    )
    fitted_model = fit_language_model(
        make_documents(spark, rows, LABELLED_SCHEMA), LanguageTrainingConfig(steps=200)
    )
    test_df = make_documents(
        spark,
        [
            (n, random_sentence(lang, "unseen", 20))
            for n, lang in enumerate(["aa", "cc"])
        ],
    )
    assert collect_sorted_rows(
        add_language(test_df, fitted_model), "doc_id", "language"
    ) == [(0, "aa"), (1, "cc")]


@pytest.mark.parametrize("sample_chars", [1, 2_400])
def test_small_sample_retains_all_languages(spark, sample_chars):
    languages = tuple(f"l{index:02}" for index in range(40))
    rows = [
        (n, random_sentence("aa", f"{lang}{n}", 10), lang)
        for lang in languages
        for n in range(30)
    ]
    config = LanguageTrainingConfig(sample_chars=sample_chars, steps=5)
    assert (
        fit_language_model(
            make_documents(spark, rows, LABELLED_SCHEMA), config
        ).languages
        == languages
    )


def test_learns_language_with_only_long_texts_among_100_languages(spark):
    rows = [
        (n, random_sentence("aa", f"{lang}{n}", 10), f"l{lang:02}")
        for lang in range(99)
        for n in range(5)
    ]
    long_rows = [(n, random_sentence("cc", n, 18_000), "cc") for n in range(5)]
    assert (
        min(len(text) for _, text, _ in long_rows)
        > LanguageTrainingConfig().sample_chars / 100
    )
    fitted_model = fit_language_model(
        make_documents(spark, rows + long_rows, LABELLED_SCHEMA),
        LanguageTrainingConfig(steps=200),
    )
    assert len(fitted_model.languages) == 100
    test_df = make_documents(spark, [(1, random_sentence("cc", "unseen", 20))])
    assert add_language(test_df, fitted_model).first().likeliest_language == "cc"


def test_confidences_match_reference_softmax_of_mean_embedding(spark, model):
    texts = [random_sentence("aa", 0, 1), random_sentence("bb", 0, 3), "kalo жеду"]
    expected = []
    for doc_id, text in enumerate(texts):
        subwords = [
            subword
            for chunk in model.training.subwords(pa.array([text]))
            for subword in chunk.hashes
        ]
        mean = sum(model.embeddings[subword] for subword in subwords) / len(subwords)
        exp_logits = np.exp(
            mean
            @ model.weights
            * model.sharpness
            * len(subwords)
            / (len(subwords) + model.half_trust)
        )
        expected.append(
            (
                doc_id,
                model.languages[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum(), 1e-4),
            )
        )
    result_df = add_language(make_documents(spark, enumerate(texts)), model)
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "likeliest_language", "language_confidence"
        )
        == expected
    )
