"""Tests that shuffle and storage volume do not scale with the number of hyperparameter sets, labels or steps."""

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.helpers import assert_same_rows, stage_metric_totals
from weirflow.models.families import BoostingParams
from weirflow.models.grouped_trees import build_binned_shards, fit_trees
from weirflow.models.predictors import cogroup_with_models
from weirflow.models.shards import FINAL_FOLD, TRIAL_SCHEMA
from weirflow.operators.joins import cogroup
from weirflow.operators.quantiles import quantiles_per_index
from weirflow.operators.series import number_rows
from weirflow.operators.splits import select_training_rows
from weirflow.session import BLOCK_ROWS, BROADCAST_BYTES
from weirflow.sources.tables import create_small_dataframe


def random_shards(spark, n_rows, n_features, rows_per_shard):
    x = np.random.default_rng(1).normal(size=(n_rows, n_features))
    row_numbers = np.arange(1, n_rows + 1)
    pdf = pd.DataFrame(
        {
            "set_no": 0,
            "row_no": row_numbers,
            "row_key": row_numbers,
            "n_rows": n_rows,
            "label": x[:, 0],
        }
    )
    pdf = pdf.assign(
        features=x.tolist(),
        split=np.where(row_numbers <= 0.8 * n_rows, "train", "validation"),
    )
    return build_binned_shards(spark.createDataFrame(pdf), rows_per_shard)


def run_tree_search(spark, shards):
    param_grid = {
        param_id: BoostingParams(2, 2, learning_rate)
        for param_id, learning_rate in enumerate((0.1, 0.3, 0.5))
    }
    trials = [(0, param_id, FINAL_FOLD, False) for param_id in param_grid]
    return fit_trees(
        shards,
        create_small_dataframe(spark, trials, f"{TRIAL_SCHEMA}, stops_early BOOLEAN"),
        param_grid,
    )


def test_grid_search_shuffles_less_than_one_copy_of_training_data(spark):
    shards = random_shards(spark, 20_000, 20, 200)
    shuffle_bytes = stage_metric_totals(
        spark,
        lambda: run_tree_search(spark, shards).errors.collect(),
        "shuffleWriteBytes",
    )
    assert 0 < sum(shuffle_bytes) < 20_000 * 20 * 2


def test_fit_results_are_unchanged_when_models_exceed_broadcast_limit(spark, configure):
    shards = random_shards(spark, 1_000, 3, 50)
    broadcast_result = run_tree_search(spark, shards)
    configure(BROADCAST_BYTES, 100)
    shuffle_result = run_tree_search(spark, shards)
    assert sorted(shuffle_result.parts.collect()) == sorted(
        broadcast_result.parts.collect()
    )
    assert_same_rows(shuffle_result.errors, broadcast_result.errors)


def test_model_replication_limits_fan_out_from_source_task(spark):
    df = spark.range(100, numPartitions=1).selectExpr("'a' AS name", "id AS block")
    model_df = spark.range(1, numPartitions=1).selectExpr(
        "'a' AS name", "id + 100 AS n_blocks"
    )
    results = []

    def count_model_parts(block, parts):
        return pa.table({"block": block["block"], "n_parts": [len(parts)]})

    cogrouped_df = cogroup_with_models(
        df, model_df, ["name"], count_model_parts, "block LONG, n_parts LONG", 100
    )
    shuffle_records = stage_metric_totals(
        spark, lambda: results.extend(cogrouped_df.collect()), "shuffleWriteRecords"
    )
    assert sorted(results) == [(block, 1) for block in range(100)]
    assert 0 < shuffle_records[0] <= 8


def test_model_array_columns_do_not_slow_down_cogroup(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr("0 AS key", "id")

    def measure_cpu_time(field_expr):
        model_df = spark.range(1).selectExpr(
            "0 AS key", *(f"{field_expr} AS field{i}" for i in range(20))
        )
        cogrouped_df = cogroup(
            df,
            model_df,
            ["key"],
            lambda left, _: pa.table({"n": [len(left)]}),
            "n LONG",
            "key",
            1,
        )
        return sum(stage_metric_totals(spark, cogrouped_df.collect, "executorCpuTime"))

    assert 3 * measure_cpu_time("id") > measure_cpu_time("array(id)")


def test_quantiles_per_index_are_exact_for_short_and_long_series(spark, configure):
    configure(BLOCK_ROWS, 1_000)
    array_expr = "slice(array(sin(id), double(id % 3), IF(id % 2 = 0, NULL, sqrt(id))), 1, IF(id % 5 = 0, 1, 3)) AS cells"
    df = spark.range(9_000).selectExpr("id", "int(id < 20) AS name", array_expr)
    actual = quantiles_per_index(
        number_rows(df, ["name"], ["id"]), "cells", (0.25, 0.5, 0.75)
    ).collect()
    grouped_values = (
        df.selectExpr("name", "posexplode(cells)")
        .dropna()
        .toPandas()
        .groupby(["name", "pos"])
        .col
    )
    expected = [np.quantile(values, (0.25, 0.5, 0.75)) for _, values in grouped_values]
    np.testing.assert_allclose(
        [row.quantiles for row in sorted(actual)], expected, rtol=1e-13
    )
