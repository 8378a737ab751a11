"""Training jobs with small models and hyperparameter grids, for smoke-testing data and settings before a full run.

Each returns the same columns as the full job of the same name, in a fraction of the time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from weirflow.models.families import BoostingParams, TrainingBudget
from weirflow.plans import (
    backfills,
    control_models,
    experiments,
    fleet_models,
    series_models,
)

_BOOSTED_FAMILIES = ("boosted", "boosted_subsampled", "boosted_min_leaf")

# Budget for one model family with default hyperparameters, or for one training step.
SINGLE_MODEL_EFFORT = TrainingBudget(
    max_trees=10,
    max_epochs=3,
    selector=BoostingParams(trees=5, depth=5, rate=0.3),
    patience=3,
)

# Budgets for a fleet-wide model: a grid search, and a single configuration that leaves time for more trees.
FLEET_EFFORT = replace(
    SINGLE_MODEL_EFFORT,
    max_trees=5,
    grids=dict.fromkeys(_BOOSTED_FAMILIES, {"depth": (3, 4), "rate": (0.1,)})
    | {
        "boosted": {"depth": (5, 6), "rate": (0.1,)},
        "forest": {"depth": (6, 8)},
        "recurrent": {"units": (32,), "rate": (0.001, 0.005), "epochs": (2,)},
    },
)
UNTUNED_EFFORT = replace(
    SINGLE_MODEL_EFFORT, grids={"boosted": {"depth": (5,), "rate": (0.1,)}}
)

# Budget for a grid search per request or plant.
PER_SERIES_EFFORT = TrainingBudget(
    max_trees=4,
    max_epochs=6,
    grids=dict.fromkeys(
        _BOOSTED_FAMILIES, {"depth": (2, 3), "rate": (0.6,), "bins": (32,)}
    )
    | {
        "forest": {"depth": (3, 4)},
        "recurrent": {"units": (16,), "layers": (1,), "rate": (0.005, 0.02)},
    },
    selector=BoostingParams(trees=1, depth=3, rate=0.5),
    patience=2,
)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.boosted_forecast(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def boosted_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.boosted_variants(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.forest_forecast(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def lstm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.lstm_forecast(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.select_features(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.grid_search(spark, data_dir, trees=FLEET_EFFORT.max_trees)


def early_stop_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.early_stop_refit(spark, data_dir, effort=SINGLE_MODEL_EFFORT)


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_models.train_forecaster(spark, data_dir, effort=FLEET_EFFORT)


def auto_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_models.auto_select_model(spark, data_dir, effort=FLEET_EFFORT)


def predict_with_trained_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_models.predict_with_trained_bundle(
        spark, data_dir, effort=UNTUNED_EFFORT
    )


def serve_trained_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_models.serve_trained_bundle(
        spark, data_dir, effort=replace(fleet_models.PLAIN, max_trees=10)
    )


def train_from_historian(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_models.train_from_historian(spark, data_dir, effort=PER_SERIES_EFFORT)


def train_from_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_models.train_from_datasets(spark, data_dir, effort=PER_SERIES_EFFORT)


def predict_with_request_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_models.predict_with_request_bundles(
        spark, data_dir, effort=PER_SERIES_EFFORT
    )


def legacy_train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_models.legacy_train_and_predict(
        spark, data_dir, effort=replace(PER_SERIES_EFFORT, scoring="r2")
    )


def publish_plant_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_models.publish_plant_models(spark, data_dir, effort=PER_SERIES_EFFORT)


def poll_published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfills.poll_published_models(spark, data_dir, effort=PER_SERIES_EFFORT)


def learned_control_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_models.learned_control_replay(
        spark, data_dir, effort=PER_SERIES_EFFORT
    )
