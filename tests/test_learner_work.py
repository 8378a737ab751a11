"""Tests that learners skip computation that cannot affect the fitted model."""

import tracemalloc

import numpy as np
import pytest

from weirflow.models import lstm, trees
from weirflow.models.families import BoostingParams, RecurrentParams


def random_sample(n_rows, width=4):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, width)).round(1)
    labels = np.rint(1000 * (x[:, 0] + rng.normal(size=n_rows)))
    return trees.Sample(
        trees.quantize(x), labels, np.arange(n_rows) < 0.8 * n_rows, np.zeros(n_rows)
    )


def fit_and_count_sorted_rows(monkeypatch, samples, params, keep):
    """Return the result of `trees.grow` and the total number of rows sorted to find splits."""
    row_counts = []
    original_fn = trees._cuts_by_sorting
    with monkeypatch.context() as patch:
        patch.setattr(
            trees,
            "_cuts_by_sorting",
            lambda *args: row_counts.append(len(args[1])) or original_fn(*args),
        )
        return trees.grow(samples, params, range(params.trees), keep), sum(row_counts)


def test_few_small_samples_use_only_sort_based_splits(monkeypatch):
    monkeypatch.delattr(trees, "_best_cuts")
    _, gains, _ = trees.grow(
        [random_sample(200), random_sample(30)],
        BoostingParams(2, 4, 0.3, 128),
        range(2),
        keep=False,
    )
    assert gains.argmax(axis=1).tolist() == [0, 0]


@pytest.mark.parametrize(
    "options", [{}, {"row_share": 0.9, "feature_share": 0.8, "leaf_size": 5}]
)
def test_histogram_splits_match_sort_based_splits_on_large_nodes(monkeypatch, options):
    samples = list(map(random_sample, (3_000, *range(1, 14))))
    params = BoostingParams(8, 4, 0.3, 128, **options)
    histogram_result, n_sorted = fit_and_count_sorted_rows(
        monkeypatch, samples, params, keep=True
    )
    assert n_sorted < params.trees * 3_000
    monkeypatch.setattr(trees, "_HISTOGRAM_ROWS_PER_BIN", 1e9)
    np.testing.assert_equal(
        histogram_result,
        fit_and_count_sorted_rows(monkeypatch, samples, params, keep=True)[0],
    )


def test_grid_search_stops_growing_trees_for_converged_samples(monkeypatch):
    samples = list(map(random_sample, (1, 5, 12, 20)))
    params = BoostingParams(200, 6, 0.3)
    (full_result, n_sorted_full), (search_result, n_sorted_search) = (
        fit_and_count_sorted_rows(monkeypatch, samples, params, keep) for keep in (1, 0)
    )
    np.testing.assert_equal(search_result[:2], full_result[:2])
    assert n_sorted_search < n_sorted_full / 3


def test_lstm_gradient_peak_memory_is_less_than_twice_input_size():
    rng = np.random.default_rng(1)
    params = RecurrentParams(units=4)
    batch = rng.normal(size=(32, 10, 500)).astype(np.float32), rng.normal(size=32)
    weights = lstm.initial_weights(500, params)
    tracemalloc.start()
    try:
        lstm.compute_gradient(weights, batch, params, rng)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * batch[0].nbytes
