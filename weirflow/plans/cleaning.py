"""Jobs that clean and resample the wide sensor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.functions.times import hours_to_steps
from weirflow.operators import cleaning
from weirflow.operators.recipes import format_hours
from weirflow.operators.resampling import resample
from weirflow.operators.series import LENGTH
from weirflow.plans.inputs import (
    PLANT_KEY,
    load_cleaned_legacy_series,
    load_cleaned_series,
    load_sensor_series,
)
from weirflow.schemas import LEGACY_MEASUREMENTS, MEASUREMENTS
from weirflow.sources.tables import read_table

__all__ = [
    "dedupe_timestamps",
    "clip_iqr",
    "fill_gaps",
    "clean_series",
    "legacy_clean_series",
    "infer_interval",
    "resample_records",
]


def dedupe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by plant and valid timestamp, keeping the first to arrive. Non-finite values become null."""
    return load_sensor_series(spark, data_dir).rows.select(
        *PLANT_KEY, "ts", "id", *MEASUREMENTS
    )


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip spikes and fault codes in sensor records to each plant's IQR fences."""
    clipped_series = cleaning.clip_iqr(
        load_sensor_series(spark, data_dir), MEASUREMENTS
    )
    return clipped_series.rows.select(*PLANT_KEY, "ts", *MEASUREMENTS)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing sensor values by limited interpolation, without clipping outliers."""
    filled_series = cleaning.fill_gaps(
        load_sensor_series(spark, data_dir), MEASUREMENTS
    )
    return filled_series.rows.select(*PLANT_KEY, "ts", *MEASUREMENTS)


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard cleaning to sensor records: parse timestamps, deduplicate, clip outliers and fill gaps."""
    return load_cleaned_series(spark, data_dir).rows.select(
        *PLANT_KEY, "ts", *MEASUREMENTS
    )


def legacy_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records in the legacy schema, clipping outliers at three standard deviations."""
    return load_cleaned_legacy_series(spark, data_dir).rows.select(
        *PLANT_KEY, "ts", *LEGACY_MEASUREMENTS
    )


def infer_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each plant's sampling interval from the legacy records, and the step count of each standard horizon."""
    timestamps_df = read_table(spark, data_dir, "legacy_records").select(
        "seq", *PLANT_KEY, "ts_text"
    )
    series = cleaning.with_interval(
        cleaning.deduplicate_timestamps(
            cleaning.parse_records(timestamps_df, ()), PLANT_KEY, "seq"
        )
    )
    step_exprs = (
        f"{hours_to_steps(hours, 'interval_min')} AS steps_{format_hours(hours)}h"
        for hours in (0.05, 0.5, 4.5, 8, 24)
    )
    return series.last_rows().selectExpr(
        *PLANT_KEY, f"{LENGTH} AS n_times", "interval_min", *step_exprs
    )


def resample_records(
    spark: SparkSession, data_dir: str, *, seconds: int = 420
) -> DataFrame:
    """Resample each plant's records to fixed-interval means. The interval need not divide a day evenly."""
    records_df = cleaning.parse_records(
        read_table(spark, data_dir, "sensor_records"), MEASUREMENTS
    )
    return resample(records_df, PLANT_KEY, MEASUREMENTS, seconds)
