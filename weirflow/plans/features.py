"""Feature engineering jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirflow.functions.tags import filter_by_role
from weirflow.operators.cleaning import clean, deduplicate_timestamps, with_interval
from weirflow.operators.features import DEFAULT_INTERVAL_SECONDS, add_features
from weirflow.operators.forecasting import ForecastSpec
from weirflow.operators.recipes import MV_TOTAL, adaptive_recipe, legacy_recipe
from weirflow.operators.tag_features import tag_features
from weirflow.plans.inputs import (
    PLANT_KEY,
    load_cleaned_legacy_series,
    load_cleaned_series,
    load_uploaded_datasets,
)
from weirflow.schemas import LEGACY_MEASUREMENTS, MEASUREMENTS
from weirflow.sources.datasets import numeric_cells

__all__ = [
    "lag_diff_features",
    "rolling_features",
    "ewma_features",
    "adaptive_features",
    "legacy_features",
    "dataset_features",
]


def _build_feature_subset(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str],
    kinds: Sequence[str],
    interval_seconds: float,
) -> DataFrame:
    """Build features for the given roles and kinds. Measurements with other roles are not read or cleaned."""
    measurements = [
        name
        for name in MEASUREMENTS
        if any(filter_by_role([name], role) for role in roles)
    ]
    recipe = [
        feature
        for feature in adaptive_recipe(measurements)
        if feature.kind in kinds or feature.name == MV_TOTAL
    ]
    features = add_features(
        load_cleaned_series(spark, data_dir, measurements),
        recipe,
        interval_seconds / 60,
    )
    return features.rows.selectExpr(
        *PLANT_KEY, "ts", *(feature.name for feature in recipe)
    )


def lag_diff_features(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute lag and difference features for the inflow and outflow series."""
    return _build_feature_subset(
        spark, data_dir, ("inflow", "outflow"), ("lag", "diff"), interval_seconds
    )


def rolling_features(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute rolling means of inflow, dissolved oxygen and sludge (MLSS), and rolling sums of aeration."""
    return _build_feature_subset(
        spark,
        data_dir,
        ("inflow", "aeration", "do", "mlss"),
        ("mean", "sum"),
        interval_seconds,
    )


def ewma_features(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute exponentially weighted moving averages of the inflow series over each plant's full history."""
    return _build_feature_subset(
        spark, data_dir, ("inflow",), ("ewma",), interval_seconds
    )


def adaptive_features(
    spark: SparkSession,
    data_dir: str,
    *,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
) -> DataFrame:
    """Return the cleaned sensor records with all features derived from their column roles."""
    spec = ForecastSpec(MEASUREMENTS, interval_seconds=interval_seconds)
    return spec.pack(
        spec.add_features(load_cleaned_series(spark, data_dir)).rows, [*PLANT_KEY, "ts"]
    )


def legacy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy schema's fixed feature set, with process dead times, at each plant's sampling interval."""
    recipe = legacy_recipe()
    features = add_features(
        load_cleaned_legacy_series(spark, data_dir, infer_interval=True),
        recipe,
        "interval_min",
    )
    return features.rows.selectExpr(
        *PLANT_KEY, "ts", *LEGACY_MEASUREMENTS, *(feature.name for feature in recipe)
    )


def dataset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute role-based features from each dataset's columns and sampling interval, one row per feature value."""
    cells = numeric_cells(load_uploaded_datasets(spark, data_dir).cells())
    series = with_interval(
        deduplicate_timestamps(cells, ["dataset_name", "tag_no"], "line_no").drop(
            "line_no"
        )
    )
    cleaned = clean(
        series.with_rows(series.rows.where("interval_min IS NOT NULL")), ["reading"]
    )
    return tag_features(cleaned).selectExpr(
        "dataset_name",
        "ts",
        "inline(arrays_zip(names, values)) AS (feature, feature_value)",
    )
