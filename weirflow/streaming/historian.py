"""Incrementally update the historian's bucket means as late, duplicate or corrected points arrive.

Lateness is unbounded, so a watermark could never evict state. The points are stored in a table instead, and each
micro-batch recomputes the affected buckets and upserts them into the table of means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.functions.expressions import summarize
from weirflow.functions.times import SECONDS_PER_DAY, bucket_start
from weirflow.operators import historian
from weirflow.operators.features import DEFAULT_INTERVAL_SECONDS
from weirflow.sources.folders import Folder
from weirflow.sources.stores import KeyedTable
from weirflow.streaming.batches import start
from weirflow.workspace import checkpoint

_SIGNAL_KEY = ("plant_id", "tag")
_POINT_KEY = (*_SIGNAL_KEY, "ts")


def _daily_signal_table(folder: Folder, value_schema: str) -> KeyedTable:
    schema = f"plant_id BIGINT, tag STRING, ts TIMESTAMP, {value_schema}"
    return KeyedTable(folder, schema, _POINT_KEY, bucket_by=_SIGNAL_KEY, daily=True)


def bucket_table(out: Folder) -> KeyedTable:
    return _daily_signal_table(out / "buckets", "n_points BIGINT, reading DOUBLE")


def _merge_latest_points(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return summarize(
        existing_df.unionByName(incoming_df),
        _POINT_KEY,
        seq="max(seq)",
        reading="max_by(reading, seq)",
    )


def start_bucketing(
    points_df: DataFrame,
    out: Folder,
    seconds: int = DEFAULT_INTERVAL_SECONDS,
    period_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that aggregates points into bucket means. The merge is idempotent, so batch retries are safe."""
    if SECONDS_PER_DAY % seconds:
        raise ValueError(
            "The bucket width must divide a day, so that a bucket's points lie in one partition."
        )
    points_table = _daily_signal_table(out / "points", "seq BIGINT, reading DOUBLE")
    means_table = bucket_table(out)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        points_table.merge(batch_df, _merge_latest_points)
        affected_df = batch_df.selectExpr(
            *_SIGNAL_KEY, f"{bucket_start('ts', seconds)} AS ts"
        ).distinct()
        # Both sides are already partitioned by bucket, so the join adds no shuffle and raw points are never shuffled.
        means_df = historian.bucket_means(
            points_table.read_near(batch_df), seconds
        ).join(affected_df, list(_POINT_KEY), "left_semi")
        means_table.upsert(checkpoint(means_df))

    return start(historian.good_points(points_df), out, process_batch, period_seconds)
