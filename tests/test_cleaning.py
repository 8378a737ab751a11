import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import (
    INFINITY,
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    table,
    timestamp_text_at,
    write_tables,
)
from weirflow.operators import cleaning
from weirflow.operators.series import number_rows
from weirflow.plans.historian import historian_query
from weirflow.plans.historian_sql import REQUESTED_READINGS
from weirflow.sources.tables import create_small_dataframe


@pytest.mark.parametrize(
    ("clipper", "brute_clipper"),
    [
        (cleaning.clip_iqr, brute_force.fenced),
        (cleaning.clip_sigma, brute_force.within_three_sigma),
    ],
    ids=["iqr", "sigma"],
)
def test_cleaning_matches_brute_force(spark, any_block_size, clipper, brute_clipper):
    rng = np.random.default_rng(4)
    values_by_plant = [brute_force.random_values(rng, count) for count in (150, 40, 7)]
    values_by_plant += [
        [None] * 20,
        [5.0],
        [None] * 18 + [2.0] + [None] * 18,
        [1.0] * 30 + [9.0],
    ]
    rows = [
        (plant, time, value)
        for plant, values in enumerate(values_by_plant)
        for time, value in enumerate(values)
    ]
    series = number_rows(
        create_small_dataframe(spark, rows, "plant INT, time INT, `a.b` DOUBLE"),
        ["plant"],
        ["time"],
    )
    expected = [
        (plant, time, value)
        for plant, values in enumerate(values_by_plant)
        for time, value in enumerate(brute_force.fill_missing(brute_clipper(values)))
    ]
    cleaned_df = cleaning.clean(series, ["a.b"], clipper).to_frame()
    assert_same_rows(
        cleaned_df, pd.DataFrame(expected, columns=["plant", "time", "a.b"])
    )


def test_long_gap_is_interpolated_for_ten_rows_then_forward_filled(spark):
    values = [None, 0.0, *[None] * 12, 13.0, None]
    series = number_rows(
        create_small_dataframe(spark, enumerate(values), "time INT, x DOUBLE"),
        [],
        ["time"],
    )
    filled = [
        value
        for _, value in collect_sorted_rows(
            cleaning.fill_gaps(series, ["x"]).rows, "time", "x"
        )
    ]
    assert filled == [0, *range(11), 10, 10, 13, 13]


def test_deduplication_keeps_entire_first_record_per_timestamp(spark):
    records = [
        {
            "id": 2,
            "plant_id": 1,
            "ts_text": "2025-03-10 00:00:00",
            "inflow_cod": 5.0,
            "inflow_nh3": 5.0,
        },
        {
            "id": 1,
            "plant_id": 1,
            "ts_text": "2025-03-10T00:00:00.000",
            "inflow_cod": NAN,
            "inflow_nh3": INFINITY,
        },
        {"id": 3, "plant_id": 1, "ts_text": "clock unset", "inflow_cod": 6.0},
        {"id": 4, "plant_id": 2, "ts_text": "2025-03-10 00:00:00", "inflow_cod": 7.0},
    ]
    parsed_df = cleaning.parse_records(
        table(spark, "sensor_records", records), ["inflow_cod", "inflow_nh3"]
    )
    deduplicated_df = cleaning.deduplicate_timestamps(
        parsed_df, ["plant_id"], "id"
    ).rows
    assert collect_sorted_rows(deduplicated_df, "id", "inflow_cod", "inflow_nh3") == [
        (1, None, None),
        (4, 7.0, None),
    ]


def test_sampling_interval_is_median_timestamp_gap(spark, any_block_size):
    seconds_by_plant = {
        "even": [0, 60, 180, 480, 1080],
        "single": [0],
        "long": [*range(0, 600, 6), 9000],
    }
    rows = [
        (plant, timestamp_at(second))
        for plant, seconds in seconds_by_plant.items()
        for second in seconds
    ]
    series = cleaning.with_interval(
        number_rows(
            create_small_dataframe(spark, rows, "plant STRING, ts TIMESTAMP"),
            ["plant"],
            ["ts"],
        )
    )
    assert collect_sorted_rows(series.last_rows(), "plant", "interval_min") == [
        ("even", 3.5),
        ("long", 0.1),
        ("single", None),
    ]


def test_buckets_are_clipped_to_each_request_time_range(spark, tmp_path):
    points = [
        {
            "seq": seq,
            "plant_id": 1,
            "tag": tag,
            "ts": timestamp_at(second),
            "reading": float(second % 97),
            "status": "ONLINE",
        }
        for seq, (tag, second) in enumerate(
            [*(("a", s) for s in range(0, 9000, 7)), ("b", 4000), ("a", 700)]
        )
    ]
    points += [
        {**points[3], "seq": 10**6, "reading": NAN},
        {**points[4], "seq": 10**6 + 1, "status": "online"},
        points[5],
    ]
    ranges = [
        (timestamp_text_at(100), timestamp_text_at(8000), 90),
        (timestamp_text_at(10), timestamp_text_at(20), 0),
        (timestamp_text_at(50), timestamp_text_at(40), 60),
    ]
    ranges += [
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59", 1),
        (timestamp_text_at(130), timestamp_text_at(7000), 60),
    ]
    request_defaults = {
        "plant_id": 1,
        "received_at": timestamp_at(0),
        "model_type": "",
        "model_name": "",
        "dataset_name": "",
    }
    requests = [
        request_defaults
        | {
            "request_id": request_id,
            "data_tags": ["a , unknown", "a"],
            "target_variable": "b",
        }
        | {"start_time": start, "end_time": end, "sampling_interval": interval_seconds}
        for request_id, (start, end, interval_seconds) in enumerate(ranges)
    ]
    data_dir = write_tables(tmp_path, historian_points=points, train_requests=requests)
    assert_same_rows(
        historian_query(spark, data_dir), run_sql(REQUESTED_READINGS, data_dir)
    )
