"""Tests for partitioned reads of Feather exports, pruned to the requested tags and days."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.sql import functions as F

from tests.helpers import arrow_table, timestamp_at, collect_sorted_rows
from weirflow.functions.times import SECONDS_PER_DAY as DAY
from weirflow.sources.feather import FeatherExport, day_partition_path, feather_source


def make_point(seq, tag, seconds, reading, status="ONLINE"):
    return {
        "seq": seq,
        "plant_id": 7,
        "tag": tag,
        "ts": timestamp_at(seconds),
        "reading": reading,
        "status": status,
    }


def make_file_path(folder, tag, seconds, file_name):
    path = (
        Path(day_partition_path(folder.path, tag, timestamp_at(seconds).date()))
        / file_name
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    return path


def export_points(folder, *points):
    """Write each point to a separate Feather file."""
    for point in points:
        seconds = (point["ts"] - timestamp_at(0)).total_seconds()
        path = make_file_path(folder, point["tag"], seconds, f"{point['seq']}.feather")
        feather.write_feather(arrow_table("historian_points", [point]), path)


@pytest.mark.parametrize(
    ("task_bytes", "stretch", "tasks"),
    [(1, DAY, 6), (1 << 20, DAY, 2), (1 << 20, DAY // 2, 4)],
)
def test_reads_each_point_once_regardless_of_partitioning(
    spark, folder, task_bytes, stretch, tasks
):
    export_points(
        folder, *(make_point(seq, "a", 60 + seq * DAY // 3, 1.0) for seq in range(6))
    )
    feather_source(folder)
    options = {
        "uri": folder.uri(),
        "task_bytes": task_bytes,
        "stretch_seconds": stretch,
    }
    points_df = spark.read.format("FeatherExport").load(**options).where("tag = 'a'")
    result_df = points_df.where(
        F.col("ts").between(timestamp_at(30), timestamp_at(2 * DAY - 1))
    ).withColumn("task", F.spark_partition_id())
    seqs, partition_ids = zip(*collect_sorted_rows(result_df, "seq", "task"))
    assert seqs == tuple(range(6)) and len(set(partition_ids)) == tasks


def test_resolves_columns_by_name_and_reads_naive_timestamps_as_utc(folder):
    timestamps_ns = pa.array(
        [int(timestamp_at(5).timestamp()) * 10**9 + 1, None], pa.timestamp("ns")
    )
    columns = {
        "note": ["x", "y"],
        "ts": timestamps_ns,
        "tag": ["a", "a"],
        "status": ["ONLINE", None],
    }
    path = make_file_path(folder, "a", 0, "0.feather")
    feather.write_feather(
        pa.table(columns | {"reading": [2, 3], "plant_id": [7, 7], "seq": [1, 2]}),
        path,
        chunksize=1,
    )
    batches = FeatherExport({"uri": folder.uri()}).fetch(
        "a", timestamp_at(0), timestamp_at(DAY), str(path)
    )
    assert [row for batch in batches for row in batch.to_pylist()] == [
        make_point(1, "a", 5, 2.0)
    ]


def test_missing_export_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError):
        feather_source(folder)
