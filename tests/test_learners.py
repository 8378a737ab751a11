"""Tests for the tree and neural network learners and the default training budget."""

import inspect
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext, TaskContext

from tests.helpers import count_jobs
from weirflow.jobs import JOBS
from weirflow.models import families, lstm, trees
from weirflow.models.families import (
    BoostingParams,
    TrainingBudget,
    ForestParams,
    RecurrentParams,
)
from weirflow.models.grouped_trees import build_binned_shards, fit_trees
from weirflow.models.predictors import (
    apply_predictors,
    pack_predictor,
    merge_predictor_parts,
    cogroup_with_models,
    with_forecast,
)
from weirflow.models.recurrent import fit_networks, build_sequence_shards
from weirflow.models.shards import FINAL_FOLD, TRIAL_SCHEMA, find_early_stopping_points
from weirflow.session import BLOCK_ROWS
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import checkpoint

RANDOM = np.random.default_rng(9)
X = RANDOM.uniform(-1, 1, (600, 4))
Y = 100 + 3 * X[:, 2] + np.abs(X[:, 0]) + RANDOM.normal(0, 0.1, 600)
COARSE_X = RANDOM.integers(-4, 4, (200, 3)) / 4
NOISE = RANDOM.normal(size=200)

# Test cases trained in a single call, each on its first 500 rows.
CASES = {
    "boosted": (BoostingParams(4, 3, 0.7), X, Y),
    "subsampled": (BoostingParams(4, 3, 0.7, row_share=0.7, feature_share=0.7), X, Y),
    "forest": (ForestParams(20, 7), X, Y),
    "stump": (BoostingParams(1, 1, 1.0), COARSE_X, NOISE),
    "large leaves": (BoostingParams(1, 7, 1.0, leaf_size=20), X[:500], Y[:500]),
    "constant features": (BoostingParams(3, 3, 0.1), np.ones((9, 2)), np.arange(9.0)),
    "constant label": (ForestParams(3, 3), np.arange(9.0)[:, None], np.full(9, 0.1)),
    "single row": (
        BoostingParams(3, 3, 0.1, row_share=0.1),
        np.ones((1, 1)),
        np.ones(1),
    ),
    "longer": (BoostingParams(30, 3, 0.7, row_share=0.7, feature_share=0.7), X, Y),
    "smaller forest": (ForestParams(7, 7), X, Y),
}


def make_examples(set_no, x, y, n_train=500):
    """Build one dataset, using the first `n_train` rows for training and the rest for validation."""
    pdf = pd.DataFrame(
        {"set_no": set_no, "row_no": range(1, len(y) + 1), "n_rows": len(y), "label": y}
    )
    split = np.where(pdf.row_no <= n_train, "train", "validation")
    return pdf.assign(features=x.tolist(), row_key=pdf.row_no, split=split)


def make_trials(spark, pairs, stops_early=False):
    """Build one trial on the full training split for each (set_no, setting_no) pair."""
    rows = [(*pair, FINAL_FOLD, stops_early) for pair in pairs]
    return create_small_dataframe(spark, rows, f"{TRIAL_SCHEMA}, stops_early BOOLEAN")


def predictions(df, parts, recent_expr="array(features)"):
    inputs_df = df.selectExpr("set_no", "row_no", f"{recent_expr} AS recent")
    return (
        apply_predictors(inputs_df, pack_predictor(parts), ["set_no"])
        .toPandas()
        .sort_values("row_no")
    )


@pytest.fixture(scope="module")
def grown(spark):
    """Return the examples and the fit result for all test cases."""
    df = spark.createDataFrame(
        pd.concat(make_examples(n, x, y) for n, (_, x, y) in enumerate(CASES.values()))
    )
    settings = {
        setting_no: setting for setting_no, (setting, _, _) in enumerate(CASES.values())
    }
    result = fit_trees(
        build_binned_shards(df, 1000),
        make_trials(spark, zip(settings, settings)),
        settings,
    )
    return df, result._replace(parts=checkpoint(result.parts))


@pytest.fixture(scope="module")
def fitted(grown):
    """Map each case to its predictions for all rows, gain per feature and validation error after each tree."""
    df, result = grown
    predicted = predictions(df, result.parts)
    errors = result.errors.toPandas().sort_values("size")
    gains = dict(result.gains.select("set_no", "gains").collect())
    return {
        name: (
            predicted.prediction[predicted.set_no == n].to_numpy(),
            gains[n],
            list(errors.mse[errors.set_no == n]),
        )
        for n, name in enumerate(CASES)
    }


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(10)
    setting = RecurrentParams(units=3, layers=2, dropout=0)
    batch = rng.normal(size=(5, 4, 2)), rng.normal(size=5)
    weights = lstm.initial_weights(2, setting).astype(float)

    def loss(perturbed_weights):
        return np.mean(
            (lstm.predict(perturbed_weights, batch[0], setting) - batch[1]) ** 2
        )

    numeric_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert lstm.compute_gradient(weights, batch, setting, rng) == pytest.approx(
        numeric_grad, abs=1e-7
    )


@pytest.mark.parametrize("name", ["boosted", "subsampled", "forest"])
def test_each_ensemble_type_predicts_held_out_rows(fitted, name):
    predicted, gains, errors = fitted[name]
    assert np.sqrt(np.mean((predicted - Y)[500:] ** 2)) < 0.35 * Y.std()
    assert families.is_important(gains) == [False, False, True, False]
    assert errors[-1] == pytest.approx(np.mean((predicted - Y)[500:] ** 2), rel=1e-5)


def test_stump_split_matches_brute_force(fitted):
    left_masks = [
        COARSE_X[:, feature] <= threshold / 4
        for feature in range(3)
        for threshold in range(-4, 3)
    ]
    best_sse = min(
        NOISE[left].var() * left.sum() + NOISE[~left].var() * (~left).sum()
        for left in left_masks
    )
    assert np.sum((fitted["stump"][0] - NOISE) ** 2) == pytest.approx(best_sse)


def test_leaves_respect_min_size_and_predict_label_mean(fitted):
    leaves = pd.Series(Y[:500]).groupby(fitted["large leaves"][0])
    assert leaves.ngroups > 10 and leaves.size().min() >= 20
    assert list(leaves.mean()) == pytest.approx(list(leaves.mean().index))


@pytest.mark.parametrize("name", ["constant features", "constant label", "single row"])
def test_predicts_label_mean_when_no_split_is_possible(fitted, name):
    assert fitted[name][0] == pytest.approx(CASES[name][2].mean())


@pytest.mark.parametrize(
    ("smaller", "larger"), [("subsampled", "longer"), ("smaller forest", "forest")]
)
def test_error_curve_of_smaller_ensemble_is_prefix_of_larger(fitted, smaller, larger):
    n_trees = CASES[smaller][0].trees
    assert (
        fitted[larger][2][:n_trees] == fitted[smaller][2]
        and len(fitted[larger][2]) == CASES[larger][0].trees
    )


@given(st.integers(0, 10**6), st.integers(1, 80), st.integers(1, 5))
def test_histogram_and_sort_based_splits_match(seed, n_rows, leaf_size):
    rng = np.random.default_rng(seed)
    setting = BoostingParams(1, 1, 1.0, bins=8, leaf_size=leaf_size)
    level = (
        rng.integers(0, 8, (3, n_rows), np.uint8),
        rng.integers(0, 4, n_rows),
        rng.integers(-3, 3, n_rows),
    )
    np.testing.assert_equal(
        trees._find_histogram_splits(*level, setting),
        trees._cuts_by_sorting(*level, setting),
    )


@pytest.mark.parametrize(
    "setting",
    [BoostingParams(5, 4, 0.3, row_share=0.8, feature_share=0.8), ForestParams(5, 6)],
)
def test_trees_are_independent_of_other_samples_in_batch(setting):
    def make_sample(row_slice, is_train=True):
        levels = np.rint((X[row_slice] + 1) / 2 * trees.QUANTIZATION_LEVELS)
        return trees.Sample(
            levels,
            np.rint(1000 * Y[row_slice]),
            np.full(len(levels), is_train),
            np.zeros(len(levels)),
        )

    samples = [
        make_sample(slice(500)),
        make_sample(slice(9), is_train=False),
        make_sample(slice(500, 540)),
    ]
    batched, standalone = (
        trees.grow(batch, setting, range(5), True)[2]
        for batch in (samples, samples[2:])
    )
    np.testing.assert_equal(batched[2], standalone[0])
    assert not batched[1].outputs.any()


def make_full_sample(row_slice=slice(None)):
    levels = np.rint((X[row_slice] + 1) / 2 * trees.QUANTIZATION_LEVELS).astype(
        np.int16
    )
    return trees.Sample(
        levels,
        np.rint(1000 * Y[row_slice]),
        np.full(len(levels), True),
        np.zeros(len(levels)),
    )


@pytest.mark.parametrize(
    "setting",
    [
        BoostingParams(9, 7, 0.3),
        BoostingParams(2, 3, 0.3, leaf_size=999),
        ForestParams(5, 12),
    ],
)
@pytest.mark.parametrize("n_rows", [0, 1, 64, 9_001])
def test_leaf_lookup_by_slot_matches_tree_traversal(setting, n_rows):
    (ensemble,) = trees.grow([make_full_sample()], setting, range(setting.trees), True)[
        2
    ]
    inputs = np.random.default_rng(12).choice(
        [np.nan, -np.inf, *np.unique(ensemble.thresholds)], (n_rows, 4)
    )
    leaf_indices = [nodes[slots] for nodes, slots in ensemble.slots(inputs)]
    np.testing.assert_array_equal(
        leaf_indices, np.concatenate(list(ensemble.leaves(inputs)))
    )


@pytest.mark.parametrize(
    "setting",
    [
        BoostingParams(5, 4, 0.3),
        BoostingParams(5, 7, 0.3, row_share=0.8),
        ForestParams(5, 12),
    ],
)
def test_batched_leaf_stats_equal_sum_of_per_shard_stats(setting):
    samples = [
        make_full_sample(),
        make_full_sample(slice(0)),
        make_full_sample(slice(40, 90)),
    ]
    (ensemble,) = trees.grow(samples[:1], setting, range(5), True)[2]
    shard_stats = [
        trees.compute_leaf_stats([sample], [], ensemble, setting, 0)
        for sample in samples
    ]
    np.testing.assert_array_equal(
        shard_stats[0][1], shard_stats[0][0] * ensemble.outputs
    )
    np.testing.assert_array_equal(
        trees.compute_leaf_stats(samples, [], ensemble, setting, 0), sum(shard_stats)
    )


def test_leaf_values_use_training_rows_from_all_shards(spark):
    df = spark.createDataFrame(make_examples(0, X, Y))
    result = fit_trees(
        build_binned_shards(df, 50),
        make_trials(spark, [(0, 0)]),
        {0: BoostingParams(1, 2, 1.0)},
    )
    predicted = predictions(df, result.parts).prediction.to_numpy()
    leaves = pd.Series(Y[:500]).groupby(predicted[:500])
    assert leaves.ngroups == 4 and list(leaves.mean()) == pytest.approx(
        list(leaves.mean().index)
    )
    assert result.errors.first().mse == pytest.approx(
        np.mean((predicted - Y)[500:] ** 2), rel=1e-5
    )


def test_sharded_fit_keeps_accuracy_with_job_count_independent_of_tree_count(spark):
    df = spark.createDataFrame(make_examples(0, X, Y))
    errors = {}
    job_counts = {}

    def fit(shards, n_trees):
        settings = {0: BoostingParams(n_trees, 3, 0.05), 1: ForestParams(n_trees, 7)}
        errors_df = fit_trees(
            shards, make_trials(spark, [(0, 0), (0, 1)]), settings
        ).errors.where(f"size = {n_trees}")
        errors[shard_rows, n_trees] = np.sqrt(
            errors_df.toPandas().sort_values("setting_no").mse.to_numpy()
        )

    for shard_rows, n_trees in ((1000, 200), (300, 200), (300, 2)):
        job_counts[shard_rows, n_trees] = count_jobs(
            spark, partial(fit, build_binned_shards(df, shard_rows), n_trees)
        )
    assert (errors[300, 200] < 1.2 * errors[1000, 200]).all()
    assert job_counts[300, 200] <= job_counts[300, 2] + 5 and job_counts[1000, 200] < 40


def test_resumed_boosting_matches_uninterrupted_boosting(spark):
    shards = build_binned_shards(spark.createDataFrame(make_examples(0, X, Y)), 1000)
    settings = {0: BoostingParams(15, 2, 0.05, row_share=0.8)}
    # With a patience of one tree, early stopping is checked after ten trees.
    uninterrupted, resumed = (
        fit_trees(shards, make_trials(spark, [(0, 0)], stops_early), settings).parts
        for stops_early in (False, True)
    )
    assert sorted(resumed.selectExpr("part", "size(ensemble.sizes)").collect()) == [
        (0, 10),
        (10, 5),
    ]
    assert (
        merge_predictor_parts(pack_predictor(resumed), []).first()
        == merge_predictor_parts(pack_predictor(uninterrupted), []).first()
    )


def test_boosting_on_noise_stops_early(spark):
    shards = build_binned_shards(
        spark.createDataFrame(make_examples(0, COARSE_X, NOISE, n_train=150)), 1000
    )
    result = fit_trees(
        shards,
        make_trials(spark, [(0, 0)], stops_early=True),
        {0: BoostingParams(10**6, 1, 1.0)},
        patience=2,
    )
    (part,) = result.parts.collect()
    assert 1 <= len(part.ensemble.sizes) == part.size == result.errors.count() - 2 < 10
    assert len(part.ensemble.outputs) == sum(part.ensemble.sizes)


def test_forest_predictions_match_across_parts_merged_model_and_row_blocks(
    grown, fitted, configure
):
    df, parts = (
        table.where(f"set_no = {list(CASES).index('forest')}")
        for table in (grown[0], grown[1].parts)
    )
    configure(BLOCK_ROWS, 100)
    assert parts.count() == 2 and list(predictions(df, parts).prediction) == list(
        fitted["forest"][0]
    )
    recent_with_nulls = "CASE row_no WHEN 1 THEN NULL WHEN 2 THEN array(array(0D, 0D, NULL, 0D)) ELSE array(features) END AS recent"
    inputs_df = df.where("row_no <= 9").join(
        merge_predictor_parts(pack_predictor(parts), ["set_no"]), "set_no"
    )
    scored_df = (
        with_forecast(inputs_df.selectExpr("row_no", "predictor", recent_with_nulls))
        .orderBy("row_no")
        .select("prediction")
    )
    assert [row.prediction for row in scored_df.collect()] == [
        None,
        None,
        *fitted["forest"][0][2:9],
    ]


def test_cogroup_sends_model_once_per_block_and_spreads_blocks_across_tasks(spark):
    df = spark.range(100_000).selectExpr("'a' AS name", "id % 3 AS block")
    parts = spark.range(2).selectExpr("'a' AS name", "id AS part", "3L AS n_blocks")

    def count_inputs(block, model):
        return pa.table(
            {
                "n_rows": [len(block)],
                "n_parts": [len(model)],
                "task": [TaskContext.get().partitionId()],
            }
        )

    calls = cogroup_with_models(
        df, parts, ["name"], count_inputs, "n_rows LONG, n_parts LONG, task LONG", 3
    ).toPandas()
    assert (calls.n_rows.sum(), list(calls.n_parts), sorted(calls.task)) == (
        100_000,
        [2, 2, 2],
        [0, 1, 2],
    )


def test_network_weights_are_independent_of_core_count(spark, monkeypatch):
    df = spark.createDataFrame(make_examples(0, X, Y)).selectExpr(
        "*", "array(features, features) AS inputs"
    )
    models = []
    settings = {0: RecurrentParams(16, 2, 0.02, epochs=4, batch_size=8)}
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        models.append(
            fit_networks(
                build_sequence_shards(df.repartition(cores), 200),
                make_trials(spark, [(0, 0)]),
                settings,
            )
        )
    np.testing.assert_allclose(
        *(model.parts.first().network.weights for model in models), atol=1e-6
    )
    predicted = predictions(df, models[0].parts, "inputs").prediction.to_numpy()
    assert np.sqrt(np.mean((predicted - Y)[500:] ** 2)) < 0.35 * Y.std()


def test_successive_halving_prunes_networks_until_best_remains(spark):
    df = spark.createDataFrame(make_examples(0, X, Y)).selectExpr(
        "*", "array(features, features) AS inputs"
    )
    settings = {
        setting_no: RecurrentParams(8, 1, rate, epochs=1000)
        for setting_no, rate in enumerate((1e-6, 0.003, 0.03, 1e-5))
    }
    trials = make_trials(spark, [(0, setting_no) for setting_no in settings])
    result = fit_networks(
        build_sequence_shards(df, 1000), trials, settings, race_from=1
    )
    settings_by_epoch = result.errors.toPandas().groupby("size").setting_no.agg(sorted)
    assert settings_by_epoch.to_dict() == {1: [0, 1, 2, 3], 2: [1, 2], 1000: [2]}


def test_network_early_stopping_keeps_best_weights(spark):
    df = spark.createDataFrame(make_examples(0, COARSE_X, NOISE, 140)).selectExpr(
        "*", "array(features) AS inputs"
    )
    trials = make_trials(spark, [(0, 0)], stops_early=True)
    settings = {0: RecurrentParams(16, 1, 0.05, epochs=1000)}
    result = fit_networks(build_sequence_shards(df, 1000), trials, settings, patience=3)
    errors = result.errors.toPandas()
    predicted = predictions(df, result.parts, "inputs").prediction.to_numpy()
    curve = errors.set_index("size").mse.sort_index()
    stop_epochs = [
        epoch for epoch in curve.index if epoch - curve.loc[:epoch].idxmin() >= 3
    ]
    assert stop_epochs == [curve.index.max()] and curve.index.max() < 1000
    assert np.mean((predicted - NOISE)[140:] ** 2) == pytest.approx(
        errors.mse.min(), rel=1e-4
    )


def test_distributed_early_stopping_points_match_local_computation(spark):
    curves = np.random.default_rng(11).integers(0, 6, (200, 8)).astype(float).tolist()
    points = [
        (set_no, 0, 0, *point)
        for set_no, curve in enumerate(curves)
        for point in enumerate(curve, start=1)
    ]
    actual_df = find_early_stopping_points(
        create_small_dataframe(spark, points, f"{TRIAL_SCHEMA}, size INT, mse DOUBLE"),
        3,
    ).orderBy("set_no")
    expected_stops = (families.find_early_stopping_point(curve, 3) for curve in curves)
    assert actual_df.select("best_size", "has_stopped").collect() == [
        (best, stop - best == 3) for best, stop in expected_stops
    ]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=20), st.integers(1, 5))
def test_early_stopping_point_is_patience_trees_after_first_minimum(errors, patience):
    best, stop = families.find_early_stopping_point(errors, patience)
    assert best == errors.index(min(errors[:stop])) + 1
    assert stop == min(best + patience, len(errors))


def test_model_family_aliases_and_hyperparameter_grids():
    assert [
        families.resolve_family(name) for name in ("CatBoost", "lightgbm", "forest")
    ] == ["boosted", "boosted_min_leaf", "forest"]
    with pytest.raises(ValueError, match="Unknown model family"):
        families.resolve_family("arima")
    assert [
        len(TrainingBudget().settings(family))
        for family in families.DEFAULT_HYPERPARAMS
    ] == [16, 4, 18, 4, 2]
    assert len(TrainingBudget(max_trees=5).settings("boosted")) == 9
    assert TrainingBudget(max_trees=5).default("forest") == replace(
        families.DEFAULT_HYPERPARAMS["forest"], trees=5
    )
