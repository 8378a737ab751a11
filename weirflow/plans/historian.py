"""Jobs that process long-format historian points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.models.requests import ASKS_HISTORIAN, with_defaults
from weirflow.operators import historian
from weirflow.operators.features import DEFAULT_INTERVAL_SECONDS
from weirflow.schemas import HISTORIAN_TAGS
from weirflow.sources.stores import VersionedTable, resolve_output_folder
from weirflow.sources.tables import read_table

__all__ = [
    "historian_buckets",
    "pivot_tags",
    "align_tags_filled",
    "historian_wide_table",
    "historian_query",
    "approx_clip_bounds",
]


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "historian_points")


def historian_buckets(
    spark: SparkSession, data_dir: str, *, seconds: int = DEFAULT_INTERVAL_SECONDS
) -> DataFrame:
    """Average valid points by plant, tag and time bucket, keeping only the latest correction of each point."""
    return historian.bucket_means(
        historian.corrected_points(historian.good_points(_points(spark, data_dir))),
        seconds,
    )


def pivot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the standard tags into columns, one row per plant and observed timestamp. Nulls are not filled."""
    return historian.pivot_tags(
        historian.good_points(_points(spark, data_dir), HISTORIAN_TAGS), HISTORIAN_TAGS
    )


def align_tags_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standard tag's last known reading as of every observed timestamp."""
    return historian.fill_tags(pivot_tags(spark, data_dir), HISTORIAN_TAGS).to_frame()


def historian_wide_table(
    spark: SparkSession,
    data_dir: str,
    *,
    seconds: int = DEFAULT_INTERVAL_SECONDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all historian data as a wide table of means per plant and time bucket, with missing values filled."""
    wide_df = historian.wide_table(
        _points(spark, data_dir), HISTORIAN_TAGS, seconds
    ).to_frame()
    return VersionedTable(
        resolve_output_folder(spark, out_dir, "historian_wide_table")
    ).write(wide_df)


def historian_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resampled, aligned and filled historian readings for each training request."""
    requests = with_defaults(read_table(spark, data_dir, "train_requests")).where(
        ASKS_HISTORIAN
    )
    results = historian.answer_requests(_points(spark, data_dir), requests)
    return results.rows.select("request_id", "ts", "tag", "tag_no", "reading")


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier bounds per plant and tag using fixed-size quantile sketches."""
    return historian.approximate_fences(
        historian.corrected_points(historian.good_points(_points(spark, data_dir)))
    )
