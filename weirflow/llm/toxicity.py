"""A toxicity classifier: logistic regression on character n-grams scaled by their naive Bayes log-count ratios.

This follows Wang and Manning (2012). Each binary feature indicates that an n-gram occurs at least 1, 2, 4 or 8 times.
Features are not normalized by text length, so an insult contributes equally to long and short texts. Only strongly
discriminative features are selected, because noise from the others would accumulate over a long clean text.

Duplicates add no evidence, so texts are deduplicated and each near-duplicate cluster has a total sample weight of 1.

Selected features are hashed into a fixed number of slots, which bounds the model size for any amount of labelled text
without dropping features. Each slot also holds a 64-bit Bloom filter of its features to reject unselected ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, double, summarize
from weirflow.llm.batches import (
    distinct,
    limit_arrow_batches,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    struct_array,
    text_udf,
)
from weirflow.llm.exact_dedup import content_hash
from weirflow.llm.frames import column, pack_columns, text_or_empty, unpack_columns
from weirflow.llm.near_dedup import mark_near_duplicates
from weirflow.llm.text import Ngrams, char_ngrams
from weirflow.operators.joins import lookup_join
from weirflow.workspace import checkpoint, materialize_to_parquet

# A feature id is the high bits of the n-gram hash followed by the frequency level. This leaves room in 64 bits for
# the row index within a batch slice, so (feature, row) pairs can be sorted as plain integers.
_LEVEL_BITS, _ROW_BITS = 2, 14
_FEATURE_HASH_BITS = 64 - _ROW_BITS
# Offsets of the six-bit fields in a feature id. Each field selects one bit of the slot's Bloom filter.
_FINGERPRINT_SHIFTS = range(_LEVEL_BITS, _LEVEL_BITS + 30, 6)
# A task merges its buffered feature counts at twice this size, and flushes them if at least this many remain.
_MAX_BUFFERED_COUNTS = 1 << 19
# Sample weights are fixed-point values with this scale, so they sum exactly in any order.
_SAMPLE_WEIGHT_SCALE = 1 << 20
# Feature index of the intercept in the fitted weights.
_INTERCEPT = -1


@dataclass(frozen=True)
class ToxicityTraining:
    ngram_sizes: tuple[int, ...] = (4, 6, 8)
    # Feature selection thresholds: minimum G statistic (p = 0.001) and minimum absolute log-count ratio.
    min_evidence: float = 10.83
    min_ratio: float = 2.0
    smoothing: float = 0.25
    # The model has at most 2 ** slot_bits slots of 32 bytes. Features in one slot share a ratio and a weight.
    slot_bits: int = 20
    # Approximate maximum number of texts fitted per task. Larger datasets are sharded and the weights averaged.
    max_fit_rows: int = 50_000
    l2_penalty: float = 3.0
    steps: int = 1500
    batch_rows: int = 256
    learning_rate: float = 0.02


@dataclass(frozen=True, eq=False)
class Features:
    """The occupied slots in sorted order, each with its minimum feature id (``names``) and Bloom filter (``marks``)."""

    ngram_sizes: tuple[int, ...]
    slot_bits: int
    names: np.ndarray
    marks: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        return _feature_slots(self.names, self.slot_bits)

    @cached_property
    def _filter(self) -> np.ndarray:
        """A mask of the feature id prefixes in use, which rejects nearly all other n-grams with one lookup."""
        occupied = np.zeros(1 << self.slot_bits - _LEVEL_BITS, bool)
        occupied[self._slots >> _LEVEL_BITS] = True
        return occupied

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and occupied-slot indices of the matching features, sorted by text and then slot."""
        feature_ids, rows = _extract_features(self._likely_ngrams(texts))
        slots = _feature_slots(feature_ids, self.slot_bits)
        fingerprints = _feature_fingerprints(feature_ids)
        columns = np.searchsorted(self._slots[:-1], slots)
        is_known = (self._slots[columns] == slots) & (
            self.marks[columns] & fingerprints == fingerprints
        )
        return np.divmod(
            distinct(rows[is_known] * len(self.names) + columns[is_known]),
            len(self.names),
        )

    def _likely_ngrams(self, texts: pa.Array) -> Iterator[Ngrams]:
        for chunk in char_ngrams(texts, self.ngram_sizes):
            candidates = np.flatnonzero(
                self._filter[
                    (chunk.hashes >> 64 - self.slot_bits + _LEVEL_BITS).view(np.int64)
                ]
            )
            yield Ngrams(*(values[candidates] for values in chunk))


def _feature_slots(feature_ids: np.ndarray, slot_bits: int) -> np.ndarray:
    """Map each feature id to its slot: the id's high bits followed by its frequency level."""
    return (
        feature_ids >> _FEATURE_HASH_BITS - slot_bits + _LEVEL_BITS << _LEVEL_BITS
        | feature_ids & (1 << _LEVEL_BITS) - 1
    )


def _feature_fingerprints(feature_ids: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (feature_ids >> shift & 63) for shift in _FINGERPRINT_SHIFTS]
    )


def _extract_features(chunks: Iterable[Ngrams]) -> tuple[np.ndarray, np.ndarray]:
    """Convert chunks of n-grams to parallel arrays of feature ids and row indices."""
    level_thresholds = [2**level for level in range(1 << _LEVEL_BITS)]
    pairs = [np.zeros(0, np.uint64)]
    for rows, _, hashes in chunks:
        chunk_pairs = np.sort(
            hashes >> _LEVEL_BITS + _ROW_BITS << _LEVEL_BITS + _ROW_BITS
            | rows.astype(np.uint64)
        )
        pairs.append(
            chunk_pairs[~_has_min_repeats(chunk_pairs, level_thresholds[-1] + 1)]
        )
    pairs = np.sort(np.concatenate(pairs))
    is_first = run_starts(pairs)
    pairs_by_level = [
        pairs[is_first & _has_min_repeats(pairs, threshold)] | level << _ROW_BITS
        for level, threshold in enumerate(level_thresholds)
    ]
    feature_pairs = np.concatenate(pairs_by_level)
    return (feature_pairs >> _ROW_BITS).view(np.int64), (
        feature_pairs & (1 << _ROW_BITS) - 1
    ).view(np.int64)


def _has_min_repeats(sorted_values: np.ndarray, min_repeats: int) -> np.ndarray:
    """Return a mask of the positions whose value occurs at least ``min_repeats`` times from that position onward."""
    shifted = sorted_values[min_repeats - 1 :]
    return np.concatenate(
        (
            shifted == sorted_values[: len(shifted)],
            np.zeros(len(sorted_values) - len(shifted), bool),
        )
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: Features
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score like texts with no known n-gram."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns = self.features.present(texts)
            weighted_sums = np.bincount(
                rows, (self.ratios * self.weights)[columns], len(texts)
            )
            return pa.array(_sigmoid(self.intercept + weighted_sums))

        return text_udf(score_batch, "DOUBLE")(
            F.coalesce(text.cast("string"), F.lit(""))
        )


def add_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with scores from 0 to 1. Scoring depends only on the text and needs no shuffle."""
    return docs.withColumn("toxicity", model.score(column(text_col)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    return unpack_columns(
        pack_columns(docs, toxicity=model.score(column(text_col))).where(
            F.col("toxicity") < threshold
        )
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTraining = ToxicityTraining(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Null ids and labels are ignored, and an id with both labels is treated as toxic. Duplicates count once per label.
    Without examples of both classes, every text gets the same score, which is 0.5 or more only if all were toxic.

    ``docs`` is scanned once. The labelled texts are materialized and reused by all later passes.
    """
    limit_arrow_batches(docs.sparkSession)
    texts_df = docs.select(column(id_col), text_or_empty(text_col)).toDF("id", "text")
    valid_labels_df = (
        labels.select(column(id_col), column(label_col).cast("boolean"))
        .toDF("id", "toxic")
        .dropna()
    )
    labelled_df = lookup_join(
        texts_df, summarize(valid_labels_df, ["id"], toxic="max(toxic)"), ["id"]
    )
    hash_cols = {"text_hash": F.xxhash64("text"), "hash": content_hash(F.col("text"))}
    labelled_df = materialize_to_parquet(
        labelled_df.withColumns(hash_cols), compression="zstd"
    )
    sample_weights_df = _compute_sample_weights(labelled_df)
    num_examples, toxic_total, clean_total = sample_weights_df.selectExpr(
        "count(*)",
        "nvl(sum(if(toxic, share * repeats, 0)), 0)",
        "nvl(sum(if(toxic, 0, share * repeats)), 0)",
    ).first()
    examples_df = lookup_join(
        labelled_df.drop("hash", "toxic"),
        sample_weights_df.drop("repeats"),
        ["id", "text_hash"],
    )

    features, ratios = _log_count_ratios(examples_df, training)
    prior = float(np.log((toxic_total + 0.5) / (clean_total + 1)))
    if not len(ratios):
        return ToxicityModel(features, ratios, np.zeros(0), prior)

    def vectorize(texts: pa.Array) -> pa.Array:
        rows, columns = features.present(texts)
        return list_array(
            columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_weights(shard, ratios, prior, training)

    vectorized_df = examples_df.withColumn(
        "features", text_udf(vectorize, "ARRAY<INT>")("text")
    ).drop("id", "text")
    shards = derive(
        vectorized_df,
        shard=f"pmod(text_hash, {math.ceil(num_examples / training.max_fit_rows)})",
    ).groupBy("shard")
    # Average each weight only over shards that contain the feature. Decimals make the mean independent of shard order.
    shard_weights_df = shards.applyInArrow(fit_shard, "feature LONG, weight DOUBLE")
    mean_weights_df = summarize(
        shard_weights_df,
        ["feature"],
        weight="double(avg(CAST(weight AS DECIMAL(24, 18))))",
    )
    parameters = mean_weights_df.toArrow().sort_by("feature")["weight"].to_numpy()
    return ToxicityModel(features, ratios, parameters[1:], float(parameters[0]))


def _compute_sample_weights(labelled_df: DataFrame) -> DataFrame:
    """Return one ``id`` per distinct text and label, with its row count (``repeats``) and per-row weight (``share``).

    The weights of near duplicates with the same label sum to 1. Unweighted, a large cluster would make its ordinary
    n-grams look discriminative and inflate its class total until truly predictive features fail feature selection.
    """
    join_keys = ["id", "text_hash"]
    row_counts_df = summarize(
        labelled_df, ["hash", "toxic", *join_keys], repeats="count(*)"
    )
    deduped_df = summarize(
        row_counts_df,
        ["hash", "toxic", "text_hash"],
        id="min(id)",
        repeats="min_by(repeats, id)",
    )
    nodes_df = derive(deduped_df, node="xxhash64(hash, toxic)").drop("hash")
    texts_df = lookup_join(labelled_df.drop("hash", "toxic"), nodes_df, join_keys)

    cluster_keys = ["component_id", "toxic"]
    members_df = checkpoint(
        mark_near_duplicates(texts_df, id_col="node")
        .select(*join_keys, *cluster_keys, "repeats")
        .distinct()
    )
    with_size_df = lookup_join(
        members_df,
        summarize(members_df, cluster_keys, size="count(*)").where("size > 1"),
        cluster_keys,
        "left",
    )
    weight_expr = f"ceil({_SAMPLE_WEIGHT_SCALE} / (nvl(size, 1) * repeats)) / {_SAMPLE_WEIGHT_SCALE}"
    return derive(with_size_df, share=weight_expr).select(
        *join_keys, "toxic", "repeats", "share"
    )


def _log_count_ratios(
    examples_df: DataFrame, training: ToxicityTraining
) -> tuple[Features, np.ndarray]:
    """Select the discriminative features and compute each slot's toxic-to-clean log-count ratio."""
    count_features = partial(_count_features, sizes=training.ngram_sizes)
    partial_counts_df = examples_df.select("text", "toxic", "share").mapInArrow(
        count_features, "feature LONG, toxic DOUBLE, clean DOUBLE"
    )
    counts_df = materialize_to_parquet(
        summarize(
            partial_counts_df, ["feature"], toxic="sum(toxic)", clean="sum(clean)"
        ),
        compression="zstd",
    )
    toxic_total, clean_total = counts_df.selectExpr("sum(toxic)", "sum(clean)").first()
    if not (toxic_total and clean_total):
        return Features(
            training.ngram_sizes, training.slot_bits, *np.zeros((2, 0), np.int64)
        ), np.zeros(0)

    def build_g_test_term(count_col: str, total: int) -> str:
        return f"if({count_col} = 0, 0, {count_col} * ln({count_col} / ((toxic + clean) * {double(total / (toxic_total + clean_total))})))"

    @F.arrow_udf("slot LONG, marks LONG")
    def assign_slots(feature_ids: pa.Array) -> pa.Array:
        return struct_array(
            slot=_feature_slots(feature_ids.to_numpy(), training.slot_bits),
            marks=_feature_fingerprints(feature_ids.to_numpy()),
        )

    smoothing = double(training.smoothing)
    ratio_expr = f"ln((toxic + {smoothing}) / (clean + {smoothing}) * {double(clean_total / toxic_total)})"
    scored_df = derive(
        counts_df,
        ratio=ratio_expr,
        evidence=f"2 * ({build_g_test_term('toxic', toxic_total)} + {build_g_test_term('clean', clean_total)})",
    )
    selected_df = scored_df.where(
        (F.col("evidence") >= training.min_evidence)
        & (F.abs("ratio") >= training.min_ratio)
    )
    assigned_df = selected_df.withColumn("place", assign_slots("feature")).select(
        "*", "place.*"
    )
    slots_df = summarize(
        assigned_df,
        ["slot"],
        name="min(feature)",
        marks="bit_or(marks)",
        toxic="sum(toxic)",
        clean="sum(clean)",
    )
    table = (
        derive(slots_df, ratio=ratio_expr)
        .select("slot", "name", "marks", "ratio")
        .toArrow()
        .sort_by("slot")
    )
    feature_ids, bloom_filters, ratios = (
        table[name].to_numpy() for name in ("name", "marks", "ratio")
    )
    return (
        Features(training.ngram_sizes, training.slot_bits, feature_ids, bloom_filters),
        ratios,
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's sample-weighted document frequency in a partition's toxic and clean texts."""
    buffer = []
    for batch in slice_batches(batches):
        feature_ids, rows = _extract_features(char_ngrams(batch["text"], sizes))
        starts = np.flatnonzero(run_starts(feature_ids))
        sample_weights, is_toxic = batch["share"].to_numpy(), batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        toxic_counts, clean_counts = (
            np.add.reduceat((sample_weights * in_class)[rows], starts)
            for in_class in (is_toxic, ~is_toxic)
        )
        buffer.append(
            pa.table(
                {
                    "feature": feature_ids[starts],
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )
        )
        if sum(map(len, buffer)) >= 2 * _MAX_BUFFERED_COUNTS:
            buffer = [_merge_feature_counts(buffer)]
            if len(buffer[0]) >= _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_feature_counts(buffer).to_batches()


def _merge_feature_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("feature", use_threads=False)
    sums = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
    return pa.table(
        {
            "feature": sums["feature"],
            "toxic": sums["toxic_sum"],
            "clean": sums["clean_sum"],
        }
    )


def _fit_weights(
    shard: pa.Table, ratios: np.ndarray, prior: float, training: ToxicityTraining
) -> pa.Table:
    """Fit L2-regularized logistic regression with Adam. Weights are clipped at 0 to preserve each ratio's sign."""
    shard = shard.sort_by([("text_hash", "ascending"), ("toxic", "ascending")])
    labels = shard["toxic"].to_numpy()
    cum_sample_weights = np.cumsum(shard["share"].to_numpy())
    lengths = pc.list_value_length(shard["features"]).to_numpy()
    shard_features, columns = np.unique(
        pc.list_flatten(shard["features"]).to_numpy(), return_inverse=True
    )
    starts = lengths_to_offsets(lengths)
    ratios = ratios[shard_features]

    rng = np.random.default_rng(0)
    parameters = np.append(np.zeros(len(ratios)), prior)
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(training.steps):
        rows = np.searchsorted(
            cum_sample_weights, rng.random(training.batch_rows) * cum_sample_weights[-1]
        )
        row_indices = np.repeat(np.arange(len(rows)), lengths[rows])
        col_indices = columns[concat_ranges(starts[rows], lengths[rows])]
        errors = (
            _sigmoid(
                np.bincount(row_indices, (ratios * weights)[col_indices], len(rows))
                + parameters[-1]
            )
            - labels[rows]
        )
        loss_gradient = (
            ratios
            * np.bincount(col_indices, errors[row_indices], len(ratios))
            / len(rows)
        )
        gradient = np.append(
            loss_gradient + training.l2_penalty * weights / cum_sample_weights[-1],
            errors.mean(),
        )
        first_moment += (gradient - first_moment) * max(0.1, 1 / (step + 1))
        second_moment += (gradient**2 - second_moment) * max(0.01, 1 / (step + 1))
        parameters -= (
            training.learning_rate
            * (1 - step / training.steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return pa.table(
        {
            "feature": pa.array(np.append(shard_features, _INTERCEPT), pa.int64()),
            "weight": parameters,
        }
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
