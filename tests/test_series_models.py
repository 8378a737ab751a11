"""Tests for per-request, per-plant and per-controller models on synthetic series with a known response."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.fleet import (
    make_binding,
    make_bundle,
    config,
    delayed_response,
    sensor_records,
    make_snapshot,
)
from tests.helpers import timestamp_at, csv_body, table, timestamp_text_at, write_tables
from weirflow.control import plant_models
from weirflow.control.live import decide_on_arrival
from weirflow.functions.expressions import derive
from weirflow.operators.series import number_rows
from weirflow.operators.splits import with_split
from weirflow.plans import trial_runs
from weirflow.plans.controllers import Stores
from weirflow.schemas import LEGACY_MEASUREMENTS
from weirflow.sources.payloads import parse_messages
from weirflow.sources.tables import read_table
from weirflow.workspace import checkpoint


def make_request(request_id, **overrides):
    empty_fields = dict.fromkeys(
        (
            "model_type",
            "model_name",
            "target_variable",
            "start_time",
            "end_time",
            "dataset_name",
        ),
        "",
    )
    defaults = {
        "request_id": request_id,
        "plant_id": 1,
        "received_at": timestamp_at(request_id),
        "data_tags": [],
        "train_steps": 0,
    }
    return (
        empty_fields
        | defaults
        | {"predict_steps": 2, "sampling_interval": 3600}
        | overrides
    )


INFLOW, OUTFLOW = delayed_response(np.random.default_rng(14), 426, 2)
AIR, OXYGEN = delayed_response(np.random.default_rng(15), 400, 1)
# The first plant reports every half hour, so its features look back 48 rows.
RECORDS = [
    record | {"ts_text": timestamp_text_at(1800 * record["id"])}
    for record in sensor_records([456, 30])
]


def dataset_tables():
    inflow, outflow = delayed_response(np.random.default_rng(13), 326, 2)
    files = {
        "datasets/long.csv": csv_body(
            60, {"inflow": inflow, "OUTFLOW": outflow, "outflow note": ["ok"] * 326}
        ),
        "short.csv": csv_body(60, {"outflow": outflow[:16]}),
        "commas.csv": "timestamp,outflow\n",
    }
    requests = [
        make_request(1, dataset_name="long.csv", model_name="shared"),
        make_request(
            2, dataset_name="long.csv", model_name="shared", model_type="AUTO"
        ),
        make_request(3, dataset_name="long.csv", target_variable="outflow"),
        make_request(4, dataset_name="short.csv"),
        make_request(5, dataset_name="commas.csv"),
        make_request(6, dataset_name="absent.csv"),
    ]
    uploads = [{"file_path": path, "body": body} for path, body in files.items()]
    return {"dataset_files": uploads, "train_requests": requests}


def historian_tables():
    points = [
        {
            "seq": 2 * row + tag_index,
            "plant_id": 1,
            "tag": tag,
            "ts": timestamp_at(3600 * row),
            "reading": value,
            "status": "ONLINE",
        }
        for tag_index, (tag, values) in enumerate(
            [("inflow", INFLOW), ("outflow", OUTFLOW)]
        )
        for row, value in enumerate(values)
    ]
    # The last ten points fall after the training range.
    training_range = {
        "start_time": timestamp_text_at(0),
        "end_time": timestamp_text_at(3600 * 415),
        "sampling_interval": 5400,
    }
    requests = [
        make_request(
            1,
            data_tags=["inflow"],
            target_variable="outflow",
            model_type="xgboost",
            **training_range
        ),
        make_request(2, data_tags=["inflow, outflow, absent"], **training_range),
    ]
    return {"historian_points": points, "train_requests": requests}


def legacy_tables():
    rng = np.random.default_rng(18)
    columns = {name: rng.normal(10, 1, len(AIR)) for name in LEGACY_MEASUREMENTS}
    pdf = pd.DataFrame(
        columns | {"bio3_end_aeration_flow_meas": AIR, "bio3_end_do_meas": OXYGEN}
    )
    pdf = pdf.assign(
        seq=pdf.index,
        plant_id=1,
        ts_text=[timestamp_text_at(1800 * row) for row in pdf.index],
    )
    short_series_record = {"seq": -1, "plant_id": 2, "ts_text": timestamp_text_at(0)}
    return {"legacy_records": [*pdf.to_dict("records"), short_series_record]}


def plant_tables():
    bundles = [
        make_bundle("models/plant_0", 0, {}),
        make_bundle("linear", 1, {"inflow_cod": 2}, "outflow_cod", given_rmse=3.0),
    ]
    return {"sensor_records": RECORDS, "model_bundles": bundles}


@pytest.fixture
def basins(tmp_path):
    """Write tables for controllers whose CV is 30 + 0.4 * MV + load, with a delay of eight snapshots."""
    rng = np.random.default_rng(17)
    shared_config = {
        "feature_bindings": [make_binding("CV", "cv"), make_binding("DV", "load")],
        "auto_retrain": {
            "metric_type": "mae",
            "comparator": ">=",
            "threshold": 1.0,
            "consecutive_count": 1,
        },
        "mv_max_change": 100.0,
        "auto_switch_to_formal": True,
    }
    snapshot_counts = {
        "drifted": 208,
        "accurate": 208,
        "calm": 108,
        "new": 12,
        "manual": 108,
    }
    configs = [
        config(
            name,
            formal_model_path="true" if name == "accurate" else "wrong",
            **shared_config
        )
        for name in snapshot_counts
    ]
    configs[-1]["auto_switch_to_formal"] = None
    snapshots = []
    for name, count in snapshot_counts.items():
        mv = rng.uniform(30, 70, count + 8)
        load = rng.normal(0, 1, count + 8)
        for row in range(count):
            snapshots.append(
                make_snapshot(
                    len(snapshots),
                    name,
                    cv=30 + 0.4 * mv[row] + load[row],
                    mv=mv[row + 8],
                    load=load[row + 8],
                )
            )
    log = [
        {
            "id": log_id,
            "instance_id": name,
            "ts": timestamp_at(0),
            "model_type": "FORMAL",
            "mae": float(name != "calm"),
        }
        for log_id, name in enumerate(snapshot_counts)
    ]
    return write_tables(
        tmp_path,
        controller_configs=[*configs, config("silent")],
        control_snapshots=[*snapshots, make_snapshot(-1, "unconfigured", cv=1)],
        performance_log=log,
        model_bundles=[
            make_bundle("true", 30, {"cv": 0, "load": 1, "mv": 0.4}),
            make_bundle("wrong", 50, {"cv": 0, "load": 0, "mv": 0}),
        ],
    )


def test_learned_control_replay_uses_only_held_out_snapshots(spark, basins):
    replayed = trial_runs.learned_control_replay(spark, basins).toPandas()
    assert replayed.groupby("instance_id").size().to_dict() == {
        "accurate": 38,
        "calm": 23,
        "drifted": 38,
        "manual": 23,
    }
    assert replayed[replayed.instance_id == "drifted"].seq.min() == 170
    learned_decisions = replayed[replayed.model_used == "LEARNED"]
    assert (
        len(learned_decisions) > 50 and learned_decisions.mv_value.between(40, 60).all()
    )


def test_lookback_contains_only_complete_preceding_snapshots(spark, any_block_size):
    snapshots = spark.range(40).selectExpr(
        "'a' AS instance_id",
        "id AS seq",
        "30 AS n_rows",
        "id != 15 AS is_fully_bound",
        "nullif(id, 31) AS setting",
        "array(double(id)) AS features",
    )
    result = plant_models.with_lookback(
        number_rows(snapshots, ["instance_id"], ["seq"])
    )
    # With 21 training rows, the sequence length is four.
    expected = [
        [[step] for step in range(max(seq - 3, 0), seq) if step not in (15, 31)]
        for seq in range(40)
    ]
    assert [row.lead_up for row in result.rows.orderBy("seq").collect()] == expected
