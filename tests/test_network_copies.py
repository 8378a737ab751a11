"""Tests that network training shuffles and stores few copies of the model state."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import stage_metric_totals
from weirflow.models import lstm, recurrent
from weirflow.models.families import RecurrentParams
from weirflow.models.shards import FINAL_FOLD, TRIAL_SCHEMA
from weirflow.sources.tables import create_small_dataframe

RATES = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)
STATE_BYTES = lstm.initial_state(3, RecurrentParams(32, 1)).nbytes


def random_sequences(spark, shard_rows):
    x = np.random.default_rng(2).normal(size=(200, 4))
    row_numbers = np.arange(1, 201)
    pdf = pd.DataFrame(
        {
            "set_no": 0,
            "row_no": row_numbers,
            "row_key": row_numbers,
            "n_rows": 200,
            "label": x[:, 0] + x[:, 3],
        }
    )
    pdf = pdf.assign(
        features=x[:, :3].tolist(),
        split=np.where(row_numbers <= 140, "train", "validation"),
    )
    sequences = spark.createDataFrame(pdf).selectExpr(
        "*", "array(features, features) AS inputs"
    )
    return recurrent.build_sequence_shards(sequences, shard_rows)


def fit(spark, shards, epochs, folds=(FINAL_FOLD,), stops_early=False, **fit_kwargs):
    """Fit networks for each learning rate and return their errors and parts, plus the shuffle bytes written."""
    settings = {
        setting_no: RecurrentParams(32, 1, rate, epochs)
        for setting_no, rate in enumerate(RATES)
    }
    results = []
    rows = [
        (0, setting_no, fold, stops_early) for setting_no in settings for fold in folds
    ]
    trials = create_small_dataframe(spark, rows, f"{TRIAL_SCHEMA}, stops_early BOOLEAN")

    def run_fit():
        results.extend(
            recurrent.fit_networks(shards, trials, settings, **fit_kwargs)[:2]
        )

    shuffle_bytes = sum(stage_metric_totals(spark, run_fit, "shuffleWriteBytes"))
    return [sorted(df.collect()) for df in results], shuffle_bytes


@pytest.mark.parametrize(
    "rules", [{"folds": (0, 1), "race_from": 1}, {"stops_early": True, "patience": 2}]
)
def test_single_shard_fit_matches_multi_pass_fit_without_shuffling_state(
    spark, monkeypatch, rules
):
    shards = random_sequences(spark, 1_000)
    results, shuffle_bytes = fit(spark, shards, 7, **rules)
    assert shuffle_bytes < STATE_BYTES
    monkeypatch.setattr(
        recurrent, "_fit_in_tasks", lambda *args: recurrent._fit_in_passes(*args[:-1])
    )
    assert results == fit(spark, shards, 7, **rules)[0]


def test_multi_shard_search_shuffles_few_copies_of_each_state(spark, monkeypatch):
    shards = random_sequences(spark, 25)
    (_, parts), shuffle_bytes = fit(spark, shards, 1)
    assert shuffle_bytes < 6 * STATE_BYTES * len(RATES)
    monkeypatch.setattr(recurrent, "_TEAMS", 1)
    weights = (
        [part.network.weights for part in run_parts]
        for run_parts in (parts, fit(spark, shards, 1)[0][1])
    )
    np.testing.assert_allclose(*weights, rtol=2e-7)
