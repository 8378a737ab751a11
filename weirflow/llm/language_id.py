"""Language identification with a softmax classifier over averaged hashed subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirflow.functions.expressions import summarize
from weirflow.llm.batches import (
    list_array,
    lengths_to_offsets,
    run_starts,
    struct_array,
    text_udf,
)
from weirflow.llm.frames import (
    column,
    pack_columns,
    text_or_empty,
    uniform,
    unpack_columns,
)
from weirflow.llm.text import Ngrams, char_ngrams
from weirflow.operators.joins import lookup_join
from weirflow.workspace import checkpoint

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageTrainingConfig:
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 17
    dimensions: int = 16
    # The training sample has at most ``sample_chars`` characters, split evenly across languages. It consists of
    # chunks of up to ``stretch_chars`` characters, sampled from anywhere in the texts.
    sample_chars: int = 8_000_000
    stretch_chars: int = 4_000
    steps: int = 2000
    batch_rows: int = 32
    learning_rate: float = 0.5
    # Fraction of the sample held out for calibration, and the precision that accepted predictions must reach on it.
    calibration_share: float = 0.2
    target_precision: float = 0.99

    def subwords(self, texts: pa.Array) -> Iterator[Ngrams]:
        """Yield the character n-grams of the texts, with hashes truncated to embedding bucket indices."""
        for rows, positions, hashes in char_ngrams(texts, self.ngram_sizes):
            yield Ngrams(
                rows, positions, (hashes >> 64 - self.bucket_bits).view(np.int64)
            )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    training: LanguageTrainingConfig
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    # Calibration: the logits of a text with n subwords are multiplied by sharpness * n / (n + half_trust), and a
    # prediction is accepted if its confidence is at least ``min_confidence``.
    sharpness: float = 1.0
    half_trust: float = 1.0
    min_confidence: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each text's language probabilities, given its mean embedding and subword count."""
        return _softmax(
            mean_embeddings
            @ self.weights
            * (self.sharpness * counts / (counts + self.half_trust))[:, None]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for rows, _, subwords in self.training.subwords(texts):
            row_starts = np.flatnonzero(run_starts(rows))
            counts[rows[row_starts]] += np.diff(row_starts, append=len(rows))
            for dimension, values in enumerate(self.embeddings.T):
                sums[rows[row_starts], dimension] += np.add.reduceat(
                    values.take(subwords), row_starts, dtype=np.float64
                )
        probs = self.probabilities(sums / np.maximum(counts, 1)[:, None], counts)
        languages = np.array(self.languages, object)[probs.argmax(axis=1)]
        is_identified = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & (languages != UNDETERMINED)
        return struct_array(
            language=pa.array(
                np.where(is_identified, languages, UNDETERMINED), pa.string()
            ),
            confidence=np.where(is_identified, probs.max(axis=1), 0.0),
        )


def add_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``likeliest_language``, ``language_confidence`` and ``language``, which is ``und`` if confidence is too low.

    Predictions depend only on the text. A text that is null or has no letters is ``und``, with confidence 0.
    """
    packed_df = pack_columns(
        docs,
        best=text_udf(model.identify, "language STRING, confidence DOUBLE")(
            text_or_empty(text_col)
        ),
    )
    prediction = F.col("best.language")
    confidence = F.col("best.confidence")
    language = F.when(confidence >= model.min_confidence, prediction).otherwise(
        UNDETERMINED
    )
    return unpack_columns(
        packed_df,
        likeliest_language=prediction,
        language_confidence=confidence,
        language=language,
    )


def fit_language_model(
    docs: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a bounded sample of the labelled texts.

    Rows with no label or no letters are ignored, and duplicate texts count once. Every remaining language is included,
    regardless of the number or length of its texts. With no training data, the model always predicts ``und``.
    """
    sample = _sample_training_data(
        docs.select(text_or_empty(text_col), column(label_col).cast("string")).toDF(
            "text", "lang"
        ),
        config,
    )
    if not len(sample):
        return LanguageModel(
            config,
            (UNDETERMINED,),
            np.zeros((1 << config.bucket_bits, 1)),
            np.zeros((1, 1)),
        )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    subwords = sample["subwords"].combine_chunks()
    bags = _SubwordBags(
        subwords.flatten().to_numpy(),
        lengths_to_offsets(subwords.value_lengths().to_numpy()),
        labels,
    )
    # The sample is sorted by language, and each language's first text always stays in the training set.
    is_holdout_candidate = (
        np.diff(np.floor(np.arange(len(labels) + 1) * config.calibration_share)) > 0
    )
    is_holdout = is_holdout_candidate & ~run_starts(labels)

    rng = np.random.default_rng(0)
    embeddings, weights = _fit_sgd(bags, np.flatnonzero(~is_holdout), config, rng)
    # Project the embeddings onto the subspace that affects the logits, which has at most one dimension per language.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        config, tuple(languages), np.asfortranarray(embeddings @ basis), weights
    )
    return _calibrate(
        model,
        bags,
        np.flatnonzero(is_holdout if is_holdout.any() else ~is_holdout),
        rng,
    )


def _sample_training_data(
    labelled_df: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Sample text chunks and return their ``lang`` and ``subwords``, in an order that depends only on the texts."""
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    seeded_df = valid_df.withColumn("seed", F.xxhash64("text"))
    lang_stats_df = checkpoint(
        summarize(
            seeded_df, ["lang"], chars="sum(length(text))", first_seed="min(seed)"
        )
    )
    char_budget = max(config.sample_chars // max(lang_stats_df.count(), 1), 1)
    chunk_size = min(config.stretch_chars, char_budget)

    # Oversample each language to about twice its budget, regardless of its size, then cap it with a running total.
    # One chunk per language, starting with a letter, is always sampled and sorts first.
    def is_sampled(start: Column) -> Column:
        return uniform(F.col("seed"), start) * F.col("chars") < 2 * char_budget

    joined_df = lookup_join(seeded_df, lang_stats_df, ["lang"]).withColumn(
        "first_letter", F.regexp_instr("text", F.lit(_LETTER_PATTERN))
    )
    guaranteed_starts = F.expr("IF(seed = first_seed, array(first_letter), array())")
    starts = F.array_union(
        guaranteed_starts,
        F.filter(
            F.sequence("first_letter", F.length("text"), F.lit(chunk_size)), is_sampled
        ),
    )
    is_guaranteed = F.expr("seed = first_seed AND start = first_letter")
    sort_key = (
        F.when(is_guaranteed, -1.0)
        .otherwise(uniform(F.col("seed"), F.col("start")))
        .alias("draw")
    )
    chunk = F.expr(f"substring(text, start, {chunk_size}) AS text")
    sampled_df = (
        joined_df.withColumn("start", F.explode(starts))
        .select("lang", sort_key, chunk)
        .distinct()
    )
    sampled_df = sampled_df.where(F.col("text").rlike(_LETTER_PATTERN))
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("lang").orderBy("draw")
    )

    def extract_subwords(texts: pa.Array) -> pa.ListArray:
        rows, positions, subwords = map(
            np.concatenate, zip(*config.subwords(texts), strict=True)
        )
        order = np.argsort(positions, kind="stable")
        return list_array(
            subwords[order].astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    capped_df = sampled_df.withColumn("spent", cumulative_chars).where(
        F.col("spent") <= char_budget
    )
    subwords_df = capped_df.select(
        "lang",
        "spent",
        text_udf(extract_subwords, "ARRAY<INT>")("text").alias("subwords"),
    )
    return subwords_df.toArrow().sort_by(
        [("lang", "ascending"), ("spent", "ascending")]
    )


@dataclass(frozen=True)
class _SubwordBags:
    """Subword ids and encoded language labels of the sampled texts."""

    subwords: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def excerpts(
        self, text_indices: np.ndarray, count: int, size: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample ``count`` labelled excerpts of ``size`` consecutive subwords, choosing languages uniformly."""
        language_starts = np.flatnonzero(run_starts(self.labels[text_indices]))
        languages = rng.integers(len(language_starts), size=count)
        sampled_indices = text_indices[
            rng.integers(
                language_starts[languages],
                np.append(language_starts, len(text_indices))[languages + 1],
            )
        ]
        lengths = np.diff(self.offsets)[sampled_indices, None]
        positions = (
            self.offsets[sampled_indices, None]
            + (rng.integers(lengths) + np.arange(size)) % lengths
        )
        return self.subwords[positions], self.labels[sampled_indices]


# Excerpts range from about one word to a paragraph, so that training and calibration also cover short texts.
_EXCERPT_SIZES = (8, 16, 32, 64, 128, 256)
_CALIBRATION_EXCERPTS = 1000


def _fit_sgd(
    bags: _SubwordBags,
    text_indices: np.ndarray,
    config: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with stochastic gradient descent. Unseen subwords keep a zero embedding."""
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = (
        rng.normal(size=(config.dimensions, bags.labels.max() + 1)).astype(np.float32)
        / 2
    )
    columns = np.arange(config.dimensions)
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        size = _EXCERPT_SIZES[step % len(_EXCERPT_SIZES)]
        subwords, labels = bags.excerpts(text_indices, config.batch_rows, size, rng)
        mean_embeddings = embeddings[subwords].mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ weights)
        logit_grads[np.arange(len(labels)), labels] -= 1
        updates = np.repeat(
            logit_grads @ weights.T * (learning_rate / size), size, axis=0
        )
        np.subtract.at(
            embeddings.ravel(),
            (subwords.reshape(-1, 1) * len(columns) + columns).ravel(),
            updates.ravel(),
        )
        weights -= mean_embeddings.T @ logit_grads * (learning_rate / len(labels))
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    bags: _SubwordBags,
    text_indices: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid-search the logit scaling by cross-entropy on excerpts of the texts, then set the confidence threshold."""
    batches = [
        bags.excerpts(text_indices, _CALIBRATION_EXCERPTS, size, rng)
        for size in _EXCERPT_SIZES
    ]
    mean_embeddings = np.concatenate(
        [model.embeddings[subwords].mean(axis=1) for subwords, _ in batches]
    )
    labels = np.concatenate([labels for _, labels in batches])
    counts = np.repeat(_EXCERPT_SIZES, _CALIBRATION_EXCERPTS)

    def cross_entropy(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(mean_embeddings, counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).mean()

    param_grid = [
        (2 ** (half_steps / 2), 4.0**power)
        for half_steps in range(-4, 5)
        for power in range(4)
    ]
    model = min(
        (replace(model, sharpness=a, half_trust=b) for a, b in param_grid),
        key=cross_entropy,
    )

    probs = model.probabilities(mean_embeddings, counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    precision = np.cumsum((probs.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    cutoff_indices = order[precision >= model.training.target_precision]
    return replace(
        model,
        min_confidence=(
            float(probs[cutoff_indices[-1]].max()) if len(cutoff_indices) else 1.0
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
