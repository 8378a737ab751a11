"""Jobs that forecast with stored model bundles and report their metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.models import linear, published
from weirflow.models.messages import score_messages
from weirflow.operators.forecasting import ForecastSpec
from weirflow.plans.inputs import load_cleaned_series, load_forecast_bundles
from weirflow.schemas import MEASUREMENTS
from weirflow.sources.payloads import parse_messages
from weirflow.sources.tables import read_table

__all__ = ["bundle_metrics", "predict_messages", "predict_latest", "bundle_backtest"]


def bundle_metrics(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Return the model catalogue, with one RMSE, MAE and R2 per stored bundle."""
    return linear.summarize_bundle_metrics(
        load_forecast_bundles(spark, data_dir, store_dir)
    )


def predict_messages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Forecast the oxygen and outflow targets for each prediction message from the history in its payload."""
    messages_df = parse_messages(read_table(spark, data_dir, "predict_requests"))
    return score_messages(
        messages_df, load_forecast_bundles(spark, data_dir, store_dir)
    ).drop("received_at")


def predict_latest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Forecast from each plant's latest record, for every target in each of its bundles.

    If ``store_dir`` is set, bundles are loaded from that model store and ``is_trained`` marks the published ones.
    """
    cleaned_df = load_cleaned_series(spark, data_dir)
    bundles_df = load_forecast_bundles(spark, data_dir, store_dir)
    if store_dir:
        return published.forecast_newest(cleaned_df, bundles_df).drop("n_history")
    return linear.forecast_newest(
        cleaned_df, bundles_df, ForecastSpec(MEASUREMENTS)
    ).drop("n_history")


def bundle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each forecast bundle over its plant's full history and return the error metrics."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    return linear.backtest(
        load_cleaned_series(spark, data_dir), bundles_df, ForecastSpec(MEASUREMENTS)
    )
