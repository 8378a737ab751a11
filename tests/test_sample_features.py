"""Tests that data jobs with no SQL equivalent match brute-force results on the sample tables."""

import math

import pandas as pd

from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from weirflow.plans.features import dataset_features
from weirflow.plans.historian import approx_clip_bounds
from weirflow.plans.historian_sql import VALID_POINTS
from weirflow.plans.ingest_sql import COLUMN_ROLES, DATASET_READINGS


def test_dataset_features(spark, sample_dir):
    datasets_sql = f"""
        WITH cells AS (
            SELECT * FROM ({DATASET_READINGS}) JOIN ({COLUMN_ROLES}) USING (dataset_name, tag)
            WHERE is_numeric AND ts IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY dataset_name, ts)),
        tags AS (
            SELECT dataset_name, column_no, tag, list(ts ORDER BY ts) AS times, list(reading ORDER BY ts) AS readings
            FROM cells GROUP BY ALL HAVING count(*) > 1)
        SELECT dataset_name, any_value(times) AS times,
               list({{'name': tag, 'readings': readings}} ORDER BY column_no) AS tags
        FROM tags GROUP BY dataset_name"""
    expected = []
    for dataset in run_sql(datasets_sql, sample_dir).to_pylist():
        cleaned = {
            tag["name"]: brute_force.fill_missing(brute_force.fenced(tag["readings"]))
            for tag in dataset["tags"]
        }
        interval_minutes = (
            pd.Series(dataset["times"]).diff().median().total_seconds() / 60
        )
        for feature, values in brute_force.role_features(
            cleaned, interval_minutes
        ).items():
            expected += [
                (dataset["dataset_name"], ts, feature, value)
                for ts, value in zip(dataset["times"], values)
            ]
    columns = ["dataset_name", "ts", "feature", "feature_value"]
    assert_same_rows(
        dataset_features(spark, sample_dir), pd.DataFrame(expected, columns=columns)
    )


def test_approximate_quartiles(spark, sample_dir):
    sorted_readings_sql = f"SELECT plant_id, tag, list(reading ORDER BY reading) FROM ({VALID_POINTS}) GROUP BY ALL"
    readings_by_signal = {
        (plant, tag): values
        for plant, tag, values in run_sql(sorted_readings_sql, sample_dir)
        .to_pandas()
        .values
    }
    approx_bounds = approx_clip_bounds(spark, sample_dir).collect()
    assert len(approx_bounds) == len(readings_by_signal)
    for row in approx_bounds:
        readings = readings_by_signal[row.plant_id, row.tag]
        count = len(readings)
        assert row.n_points == count
        for quantile, value in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count) + 1
            assert (
                readings[max(min_rank, 1) - 1]
                <= value
                <= readings[min(max_rank, count) - 1]
            )
