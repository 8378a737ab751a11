"""Tests that batched tree training on many small datasets is cheap per dataset and matches separate fits."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.test_learner_work import random_sample
from tests.test_learners import COARSE_X, NOISE, X, Y, make_examples, make_trials
from weirflow.models import grouped_trees, trees
from weirflow.models.families import (
    BoostingParams,
    ForestParams,
    find_early_stopping_point,
)
from weirflow.models.shards import Shards
from weirflow.sources.tables import create_small_dataframe


def random_level(n_rows, n_nodes, width=6, n_bins=128):
    rng = np.random.default_rng(n_rows)
    bins = rng.integers(0, n_bins, (width, n_rows), np.uint8)
    return (
        bins,
        rng.integers(0, n_nodes, n_rows),
        rng.integers(-(1 << 24), 1 << 24, n_rows),
    )


@pytest.fixture
def rated(monkeypatch):
    """Record the number of candidate splits in each exact gain computation."""
    counts, original_gains = [], trees._gains
    monkeypatch.setattr(
        trees,
        "_gains",
        lambda *args: counts.append(args[0].size) or original_gains(*args),
    )
    return counts


@pytest.mark.parametrize(
    ("n_rows", "n_nodes"), [(500, 20), (1 << 14, 1 << 10), (40_000, 3_000)]
)
def test_sort_based_search_scores_one_split_per_row_and_finds_best_across_features(
    rated, n_rows, n_nodes
):
    level = random_level(n_rows, n_nodes, n_bins=256)
    setting = BoostingParams(1, 1, 1.0, bins=256)
    splits = trees._cuts_by_sorting(*level, setting)
    assert rated == [n_rows]
    np.testing.assert_equal(splits, trees._find_histogram_splits(*level, setting))


def test_histogram_search_computes_exact_gain_for_few_splits(rated):
    splits = trees._find_histogram_splits(
        *random_level(5_000, 10, width=40), BoostingParams(1, 1, 1.0, bins=128)
    )
    assert len(splits.nodes) == 10 and sum(rated) < 50


@given(
    st.integers(0, 10**6),
    st.integers(1, 3_000),
    st.integers(0, 23),
    st.integers(0, 23),
    st.integers(1, 30),
)
def test_single_precision_finds_best_split_at_any_value_offset(
    seed, n_rows, offset_bits, range_bits, leaf_size
):
    rng = np.random.default_rng(seed)
    setting = BoostingParams(1, 1, 1.0, bins=32, leaf_size=leaf_size)
    bins, node_ids, _ = random_level(n_rows, 3, n_bins=32)
    level = (
        np.concatenate([bins, 31 - bins]),
        node_ids,
        (1 << offset_bits) + rng.integers(-(1 << range_bits), 1 << range_bits, n_rows),
    )
    np.testing.assert_equal(
        trees._find_histogram_splits(*level, setting),
        trees._cuts_by_sorting(*level, setting),
    )


@pytest.mark.parametrize(
    "setting", [BoostingParams(80, 4, 0.3), BoostingParams(80, 4, 0.3, row_share=0.8)]
)
def test_early_stopped_sample_stops_splitting_while_others_continue(setting):
    samples = list(map(random_sample, (300, 200, 100)))
    errors, _, baseline = trees.grow(samples, setting, range(80), True)
    stopped_errors, _, stopped = trees.grow(
        samples, setting, range(80), True, np.array([5, np.inf, 9])
    )
    np.testing.assert_equal(stopped[1], baseline[1])
    for i, patience in ((0, 5), (2, 9)):
        _, stop = find_early_stopping_point(errors[i], patience)
        np.testing.assert_equal(stopped_errors[i, :stop], errors[i, :stop])
        assert stop < 40 and stopped[i].sizes.tolist() == [
            *baseline[i].sizes[:stop],
            *[1] * (80 - stop),
        ]


def test_refit_stops_splitting_early_only_with_validation_rows(spark):
    examples = pd.concat(
        [
            make_examples(0, COARSE_X, NOISE, n_train=150),
            make_examples(1, COARSE_X, NOISE),
        ]
    )
    shards = grouped_trees.build_binned_shards(spark.createDataFrame(examples), 1_000)
    trials = make_trials(spark, [(0, 0), (1, 0)], stops_early=True)
    result = grouped_trees.fit_trees(
        shards, trials, {0: BoostingParams(40, 3, 0.3)}, patience=4
    )
    sizes = dict(result.parts["set_no", "size"].collect())
    gains = dict(result.gains["set_no", "gains"].collect())
    assert sizes[0] < 20 and sizes[1] == 40
    shorter_fit = grouped_trees.fit_trees(
        shards, make_trials(spark, [(0, 0)]), {0: BoostingParams(sizes[0] + 4, 3, 0.3)}
    )
    assert gains[0] == shorter_fit.gains.first().gains


class PackCountCaptured(Exception):
    """Raised to abort a fit before training starts and report the planned number of packs."""


def count_planned_packs(spark, monkeypatch, widths, setting, n_rows, keep):
    def capture_pack_count(*args):
        raise PackCountCaptured(args[-1])

    monkeypatch.setattr(grouped_trees, "cogroup", capture_pack_count)
    set_metadata = [
        (set_no, n_rows, 1, width, 0, 0.0, 1.0) for set_no, width in enumerate(widths)
    ]
    schema = "set_no LONG, n_rows LONG, n_shards LONG, width INT, first_fold INT, offset DOUBLE, unit DOUBLE"
    shards = Shards(
        create_small_dataframe(spark, set_metadata, schema),
        create_small_dataframe(spark, [], "set_no LONG, shard LONG"),
    )
    with pytest.raises(PackCountCaptured) as exc_info:
        grouped_trees.fit_trees(
            shards,
            make_trials(spark, [(n, 0) for n in range(len(widths))]),
            {0: setting},
            keep=keep,
        )
    return exc_info.value.args[0]


def test_search_uses_larger_packs_than_fit_that_keeps_trees(spark, monkeypatch):
    n_search_packs, n_fit_packs = (
        count_planned_packs(
            spark, monkeypatch, [56] * 512, BoostingParams(9, 3, 0.1), 1_024, keep
        )
        for keep in (False, True)
    )
    assert (n_search_packs, n_fit_packs) == (32, 256)


@pytest.mark.parametrize(
    ("setting", "expected"),
    [
        (BoostingParams(9, 3, 0.1), 1),
        (BoostingParams(9, 3, 0.1, feature_share=0.9), 6),
        (ForestParams(9, 3), 6),
    ],
)
def test_small_sets_of_different_widths_share_pack_unless_features_are_subsampled(
    spark, monkeypatch, setting, expected
):
    assert (
        count_planned_packs(spark, monkeypatch, range(3, 9), setting, 100, keep=True)
        == expected
    )


def test_packing_with_wider_sets_does_not_change_model(spark):
    examples = pd.concat(
        make_examples(width, X[:150, :width], Y[:150], n_train=100)
        for width in (1, 3, 4)
    )
    shards = grouped_trees.build_binned_shards(spark.createDataFrame(examples), 1_000)

    def fit_and_collect_narrowest(set_numbers):
        result = grouped_trees.fit_trees(
            shards,
            make_trials(spark, [(n, 0) for n in set_numbers]),
            {0: BoostingParams(6, 3, 0.3)},
        )
        return [sorted(df.where("set_no = 1").collect()) for df in result]

    assert fit_and_collect_narrowest([1, 3, 4]) == fit_and_collect_narrowest([1])
