"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirflow.schemas import TABLE_SCHEMAS

Rows = DataFrame | pa.Table | pd.DataFrame

NAN, INFINITY = float("nan"), float("inf")
START = datetime(2025, 3, 10, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def timestamp_text_at(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def csv_body(interval_min: float, columns: Mapping[str, Iterable]) -> str:
    """Build the CSV content of a dataset file with one row every ``interval_min`` minutes."""
    lines = [
        [
            timestamp_text_at(60 * interval_min * index),
            *("N/A" if value is None else str(value) for value in values),
        ]
        for index, values in enumerate(zip(*columns.values()))
    ]
    return "".join(
        ";".join(fields) + "\n" for fields in [["timestamp", *columns], *lines]
    )


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named fleet table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Tables that are not given are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row)
        for row in df.select(*columns).orderBy(*range(1, len(columns) + 1)).collect()
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            ).fetchall()
        return conn.sql(sql).to_arrow_table()


def fail(*args: object, **options: object) -> None:
    raise OSError("made-up outage")


def wait_for(condition: Callable[[], object], timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def stage_metric_totals(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Return the total of a metric, such as ``shuffleWriteRecords``, for each stage that ``action`` runs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        getattr(store.lastStageAttempt(stage), metric)()
        for stage in sorted(stages)
        if tracker.getStageInfo(stage)
    ]


def _to_sorted_table(rows: Rows) -> pa.Table:
    """Convert rows to an Arrow table with naive UTC timestamps, sorted by its non-float, non-nested columns."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    target_types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in rows.schema.types
    ]
    rows = pa.table(
        [column.cast(dtype) for column, dtype in zip(rows.columns, target_types)],
        rows.column_names,
    )
    sort_keys = [
        field.name
        for field in rows.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    return rows.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order. NaN in a pandas DataFrame is treated as null."""
    actual_table = _to_sorted_table(actual)
    expected_table = _to_sorted_table(expected)
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        left = actual_table[name]
        right = expected_table[name]
        while pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_array_equal(
                left.is_null(), right.is_null(), err_msg=f"nulls of {name}"
            )
            np.testing.assert_allclose(
                left,
                right.cast(pa.float64()),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name
