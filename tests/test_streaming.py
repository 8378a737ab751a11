"""Tests that streaming results are unaffected by batch boundaries, duplicates, restarts and failures."""

import json

import pytest

from tests.fleet import make_bundle, config, make_snapshot
from tests.helpers import (
    timestamp_at,
    fail,
    collect_sorted_rows,
    table,
    timestamp_text_at,
)
from weirflow.control.configs import controllers
from weirflow.control.logs import DecisionLog
from weirflow.session import BROADCAST_BYTES
from weirflow.sources.stores import ChangeLog
from weirflow.streaming import control, historian, monitor


def test_control_recovers_from_failure_between_log_and_state_writes(
    spark, deliver, folder, monkeypatch
):
    configs = table(
        spark, "controller_configs", [config("on"), config("off", mpc_enabled=False)]
    )
    controllers_df = controllers(configs, table(spark, "model_bundles", []))
    first_batch = [
        make_snapshot(1, "on", cv=48),
        make_snapshot(2, "off", cv=48),
        make_snapshot(3, "on", cv=44),
    ]
    control.start_control(
        deliver("control_snapshots", first_batch), controllers_df, folder
    ).awaitTermination()

    stream = deliver(
        "control_snapshots",
        [first_batch[0], make_snapshot(4, "on", cv=47) | {"ts": timestamp_at(-999)}],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(ChangeLog, "append", fail)
        control.start_control(stream, controllers_df, folder).awaitTermination()
    control.start_control(stream, controllers_df, folder).awaitTermination()

    decisions = collect_sorted_rows(
        control.decision_table(folder).read(), "seq", "last_mv", "mv_value"
    )
    assert decisions == [(1, 50, 54), (2, 50, 54), (3, 54, 64), (4, 54, 60)]
    assert collect_sorted_rows(DecisionLog(folder, "control_log").read(), "seq") == [
        (1,),
        (4,),
    ]
    assert collect_sorted_rows(
        DecisionLog(folder, "performance_log").read(), "seq"
    ) == [(1,), (2,), (4,)]


def test_consecutive_breaches_span_batches_and_alert_once(spark, deliver, folder):
    rule = {
        "metric_type": "R2",
        "comparator": "<",
        "threshold": 0.5,
        "consecutive_count": 3,
    }
    configs = table(spark, "controller_configs", [config("a", auto_retrain=rule)])
    scores = [0, 0, 0, 0, None, 0, 0, 0]
    log = [
        {
            "id": i,
            "instance_id": "a",
            "ts": timestamp_at(-i),
            "model_type": "x",
            "r2": r2,
        }
        for i, r2 in enumerate(scores)
    ]
    for batch in (log[:2], log[1:6], log[6:]):
        control.start_retrain_alerts(
            deliver("performance_log", batch), configs, folder
        ).awaitTermination()
    assert collect_sorted_rows(
        control.alert_table(folder).read(), "id", "metric_type"
    ) == [(2, "r2"), (7, "r2")]


def test_late_points_and_corrections_update_their_bucket(deliver, folder):
    def make_point(seq, offset_seconds, reading, status="ONLINE"):
        return {
            "seq": seq,
            "plant_id": 1,
            "tag": "a",
            "ts": timestamp_at(offset_seconds),
            "reading": reading,
            "status": status,
        }

    batches = [
        [make_point(5, 0, 10.0), make_point(6, 10, 20.0), make_point(7, 10**6, 1.0)],
        [
            make_point(4, 0, 99.0),
            make_point(8, 10, 30.0),
            make_point(9, 299, 50.0),
            make_point(5, 0, 10.0),
        ],
        [make_point(10, 0, 99.0, "FAULT")],
    ]
    for batch in batches:
        historian.start_bucketing(
            deliver("historian_points", batch), folder
        ).awaitTermination()
    assert collect_sorted_rows(
        historian.bucket_table(folder).read(), "n_points", "reading"
    ) == [(1, 1.0), (3, 30.0)]


def test_joining_means_to_buckets_adds_no_extra_shuffle(
    deliver, folder, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(historian, "checkpoint", capture_plan)
    point = {
        "seq": 1,
        "plant_id": 1,
        "tag": "a",
        "ts": timestamp_at(0),
        "reading": 1.0,
        "status": "ONLINE",
    }
    historian.start_bucketing(
        deliver("historian_points", [point]), folder
    ).awaitTermination()
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2]


def test_monitor_shows_latest_row_per_monitored_instance(spark, deliver, folder):
    configs = table(
        spark,
        "controller_configs",
        [config("a"), config("silent"), config("unwatched")],
    )
    latest_row = {
        "id": 1,
        "instance_id": "a",
        "ts": timestamp_at(10),
        "mv_value": None,
        "cv_target": 50.0,
        "health_score": 0.8,
    }
    late_arrival = latest_row | {
        "id": 2,
        "ts": timestamp_at(5),
        "mv_value": 1.0,
        "health_score": 1.0,
    }
    for decisions, metrics in [
        ([latest_row], []),
        (
            [late_arrival],
            [{"id": 1, "instance_id": "a", "ts": timestamp_at(0), "rmse": 0.25}],
        ),
    ]:
        logs = deliver("control_log", decisions), deliver("performance_log", metrics)
        monitor.start_monitor(
            *logs, configs, folder, instances=["a", "silent", "unknown"]
        ).awaitTermination()
    actual = collect_sorted_rows(
        monitor.monitor_table(folder).read(),
        "instance_id",
        "health_level",
        "rmse",
        "mv_value",
        "cv_value",
    )
    assert actual == [
        ("a", "NORMAL", 0.25, None, 50.0),
        ("silent", "NONE", None, None, None),
    ]


@pytest.fixture
def bundles(spark):
    return table(
        spark,
        "model_bundles",
        [make_bundle("m", 1, {"inflow_cod": 2}, target="outflow_cod", plant_id=1)],
    )


def make_message(request_id, readings, **overrides):
    records = [
        {"timestamp": timestamp_text_at(i), "inflow_cod": value}
        for i, value in enumerate(readings)
    ]
    defaults = {
        "request_id": request_id,
        "plant_id": 1,
        "received_at": timestamp_at(request_id),
        "model_path": "m",
    }
    return defaults | {"payload": json.dumps(records)} | overrides


# Synthetic messages. The payload of request 5 is deliberately truncated.
MESSAGES = [
    [
        make_message(2, [1, 2, 3, 4, 100, None]),
        make_message(3, []),
        make_message(4, [1], model_path="unknown"),
    ],
    [
        make_message(1, [7]),
        make_message(2, [1, 2, 3, 4, 100, None]),
        make_message(5, [], payload='[{"timestamp":'),
    ],
]
