"""Loaders for the preprocessed inputs shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirflow.functions.tags import require_columns
from weirflow.models.store import model_store
from weirflow.operators.cleaning import (
    clean,
    clip_sigma,
    deduplicate_timestamps,
    parse_records,
    with_interval,
)
from weirflow.operators.forecasting import ForecastSpec
from weirflow.operators.series import LENGTH, Series, number_rows
from weirflow.operators.splits import select_training_rows
from weirflow.schemas import LEGACY_MEASUREMENTS, MEASUREMENTS
from weirflow.sources.datasets import Datasets, TextFiles, store_uploads
from weirflow.sources.folders import Folder
from weirflow.sources.stores import VersionedTable
from weirflow.sources.tables import read_table
from weirflow.workspace import unique_shared_path

PLANT_KEY = ("plant_id",)

# Default forecast target for single-target jobs.
MAIN_TARGET = "outflow_cod"


def load_sensor_series(
    spark: SparkSession, data_dir: str, measurements: Sequence[str] = MEASUREMENTS
) -> Series:
    """Load sensor records, deduplicated by plant and valid timestamp. Only the given measurements are read."""
    records = read_table(spark, data_dir, "sensor_records").select(
        "id", *PLANT_KEY, "ts_text", *measurements
    )
    return deduplicate_timestamps(parse_records(records, measurements), PLANT_KEY, "id")


def load_cleaned_series(
    spark: SparkSession, data_dir: str, measurements: Sequence[str] = MEASUREMENTS
) -> Series:
    return clean(
        load_sensor_series(spark, data_dir, measurements).drop("id"), measurements
    )


def load_labelled_series(
    spark: SparkSession, data_dir: str, spec: ForecastSpec
) -> Series:
    """Load cleaned sensor records and add the spec's features, labels and training row numbers."""
    return spec.add_features_and_labels(
        load_cleaned_series(spark, data_dir, spec.measurements)
    )


def _read_stored_training_rows(
    spark: SparkSession, training_dir: str, spec: ForecastSpec
) -> Series:
    """Read the rows written by ``training_table``. Their sampling interval must match the spec's."""
    table = VersionedTable(Folder(spark, training_dir)).read()
    if table.schema["row_no"].metadata.get("interval_seconds") != spec.interval_seconds:
        raise ValueError(
            f"The table in {training_dir} was not built for {spec.interval_seconds} seconds per row."
        )
    require_columns(table.columns, [label.name for label in spec.labels], "label")
    return number_rows(spec.unpack(table), PLANT_KEY, ["row_no"]).derive(n_rows=LENGTH)


def load_training_rows(
    spark: SparkSession,
    data_dir: str,
    spec: ForecastSpec,
    training_dir: str | None = None,
) -> Series:
    """Load training rows with their ``split`` from ``training_dir`` if given, or build them from sensor records."""
    if training_dir:
        return _read_stored_training_rows(spark, training_dir, spec)
    return select_training_rows(load_labelled_series(spark, data_dir, spec))


def load_cleaned_legacy_series(
    spark: SparkSession, data_dir: str, *, infer_interval: bool = False
) -> Series:
    """Load and clean each plant's legacy-schema records, optionally inferring ``interval_min``."""
    records = parse_records(
        read_table(spark, data_dir, "legacy_records"), LEGACY_MEASUREMENTS
    )
    series = deduplicate_timestamps(records, PLANT_KEY, "seq").drop("seq")
    if infer_interval:
        series = with_interval(series)
        series = series.with_rows(series.rows.where("interval_min IS NOT NULL"))
    return clean(series, LEGACY_MEASUREMENTS, clip_sigma)


def load_forecast_bundles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load trained and uploaded bundles from the model store in ``store_dir`` if given, or read the uploads table."""
    return (
        model_store(Folder(spark, store_dir)).read()
        if store_dir
        else read_table(spark, data_dir, "model_bundles")
    )


def load_uploaded_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Parse datasets directly from the uploads table."""
    return Datasets.parse(
        TextFiles.of_uploads(read_table(spark, data_dir, "dataset_files"))
    )


def resolve_dataset_folder(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> Folder:
    """Return the folder at ``files_dir`` if given, or write the uploaded datasets to a new folder and return it."""
    if files_dir:
        return Folder(spark, files_dir)
    folder = Folder(spark, unique_shared_path(spark, "uploads"))
    store_uploads(read_table(spark, data_dir, "dataset_files"), folder)
    return folder
