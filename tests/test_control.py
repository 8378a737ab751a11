import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fleet import make_binding, make_bundle, config, make_snapshot
from tests.helpers import (
    INFINITY,
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
    timestamp_text_at,
    write_tables,
)
from weirflow.control.logs import DecisionLog
from weirflow.plans import (
    control,
    control_sql,
    controllers,
    controllers_sql,
    monitoring,
)
from weirflow.session import BLOCK_ROWS
from weirflow.sources.stores import VersionedTable
from weirflow.sources.tables import create_small_dataframe


def test_proportional_replay_carries_forward_only_accepted_mv_values(spark, tmp_path):
    readings = [50, 48, 45, 44, 53, 45, 45, 45, 45, 45]
    snapshots = [make_snapshot(seq, "a", cv=cv) for seq, cv in enumerate(readings)]
    data_dir = write_tables(
        tmp_path, controller_configs=[config("a")], control_snapshots=snapshots
    )
    replay_pdf = control.proportional_replay(spark, data_dir).orderBy("seq").toPandas()
    assert list(replay_pdf.mv_value) == [50, 54, 64, 74, 58, 68, 78, 88, 98, 100]
    assert list(replay_pdf.control_status) == [
        "DEADBAND",
        "NORMAL",
        "NORMAL",
        "ERROR",
        *["NORMAL"] * 4,
        *["SATURATED"] * 2,
    ]
    assert list(replay_pdf.health_score) == pytest.approx(
        [1, 0.8, 0.5, 1, 0.7, *[0.5] * 5]
    )


@pytest.fixture
def one_model(tmp_path):
    return write_tables(
        tmp_path,
        controller_configs=[config("a", formal_model_path="m")],
        control_snapshots=[make_snapshot(1, "a", cv=47), make_snapshot(2, "a")],
        model_bundles=[make_bundle("m", 38, {"cv": 0, "mv": 0.2})],
    )


def test_mpc_minimizes_tracking_error_plus_move_penalty(spark, one_model):
    result_df = control.mpc_optimize(spark, one_model)
    valid_row, missing_inputs_row = collect_sorted_rows(
        result_df, "seq", "n_valid", "candidate_no", "proposal", "predicted_cv", "cost"
    )
    assert valid_row == pytest.approx((1, 20, 10, 52.631579, 48.526316, 2.864266))
    assert missing_inputs_row == (2, 0, None, 50.0, 50.0, None)


def test_mpc_accepts_pandas_udf_as_plant_model(spark, one_model):
    @F.pandas_udf("array<double>")
    def predict_steady_state(
        cv: pd.Series, settled_cv: pd.Series, horizon: pd.Series
    ) -> pd.Series:
        return pd.Series([[value] * steps for value, steps in zip(settled_cv, horizon)])

    best_candidate = (
        control.mpc_optimize_horizon(spark, one_model, plant_model=predict_steady_state)
        .where("seq = 1")
        .first()
    )
    mv_candidates = np.linspace(0, 100, 20)
    costs = 10 * (38 + 0.2 * mv_candidates - 50) ** 2 + 0.1 * (mv_candidates - 50) ** 2
    assert (best_candidate.candidate_no, best_candidate.cost) == (
        costs.argmin(),
        pytest.approx(costs.min()),
    )


@pytest.fixture
def odd_controllers(tmp_path):
    rng = np.random.default_rng(8)
    duplicate_bindings = [
        make_binding("CV", "absent"),
        make_binding("DV", "load", "x"),
        make_binding("CV", "cv", ""),
        make_binding("dv", "load", "y"),
    ]
    configs = [
        config("responsive", formal_model_path="steep", mv_max_change=3.0),
        config("sticky", shadow_model_path="flat", use_shadow_model=True),
        config(
            "rebound",
            formal_model_path="two inputs",
            feature_bindings=duplicate_bindings,
        ),
        config(
            "mismatched",
            formal_model_path="two inputs",
            target_sp=120.0,
            safety_upper=130.0,
        ),
        config(
            "no fallback",
            formal_model_path="steep",
            shadow_model_path="broken",
            use_shadow_model=True,
        ),
        config(
            "no safety width",
            safety_lower=48.0,
            safety_upper=48.0,
            target_sp=NAN,
            mv_max_change=INFINITY,
        ),
        config("no bindings", feature_bindings=None, deadband_lower=60.0),
    ]
    bundles = [
        make_bundle("steep", -20, {"cv": 0.9, "mv": 0.5}),
        make_bundle("flat", 5, {"cv": 0.9, "mv": 0.001}),
        make_bundle("two inputs", 10, {"load": 0.1, "cv": 0.5, "mv": 0.3}),
        make_bundle("broken", 0, {"cv": 1, "mv": 1}, is_complete=False),
    ]
    snapshots = []
    for instance_id in [entry["instance_id"] for entry in configs] + ["unconfigured"]:
        for step in range(80):
            cv = (
                50.0
                if 30 <= step < 55
                else round(50 + 5 * np.sin(step / 9) + rng.normal(0, 1), 1)
            )
            snapshots.append(
                make_snapshot(
                    len(snapshots),
                    instance_id,
                    cv=NAN if step % 17 == 3 else cv,
                    x=1.0,
                    y=2.0,
                )
            )
    snapshots[5]["ts"], snapshots[7]["ts"], snapshots[9]["tag_values"] = (
        None,
        snapshots[6]["ts"],
        None,
    )
    return write_tables(
        tmp_path,
        controller_configs=configs,
        model_bundles=bundles,
        control_snapshots=snapshots + snapshots[:9],
    )


@pytest.mark.parametrize("block_rows", [1000, 20], ids=["whole", "in_blocks"])
def test_replay_exactly_matches_row_by_row_reference(
    spark, odd_controllers, configure, block_rows
):
    configure(BLOCK_ROWS, block_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = run_sql(control_sql.REPLAYED_DECISIONS, odd_controllers)
    assert_same_rows(
        control.control_replay(spark, odd_controllers), expected, tolerance=0
    )


def test_duplicate_binding_keeps_first_position_and_last_value(spark, odd_controllers):
    features_df = controllers.control_features(spark, odd_controllers)
    assert collect_sorted_rows(
        features_df.where("seq = 190"), "feature_no", "feature_name", "feature_value"
    ) == [(1, "load", 2), (2, "cv", 50)]
    assert_same_rows(
        features_df, run_sql(controllers_sql.MODEL_INPUTS, odd_controllers)
    )


def test_log_append_is_idempotent_and_preserves_existing_rows(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        controller_configs=[config("on"), config("off", mpc_enabled=False)],
        control_snapshots=[
            make_snapshot(1, "on", cv=48),
            make_snapshot(2, "on", cv=50),
            make_snapshot(3, "off", cv=48),
        ],
        control_log=[
            {"id": 1, "instance_id": "on", "ts": timestamp_at(0), "mv_value": 12.0}
        ],
    )
    for _ in range(2):
        appended_df = control.control_log_append(spark, data_dir, out_dir=folder.path)
        assert collect_sorted_rows(
            appended_df, "seq", "controller_name", "prediction_horizon"
        ) == [(1, "mpc-on", 10)]
    assert collect_sorted_rows(
        DecisionLog(folder, "control_log").read(), "id", "mv_value"
    ) == [(1, 12.0), (3, 54.0)]


def make_commands(verb, *instance_payloads):
    return [
        {
            "command_id": command_id,
            "instance_id": instance_id,
            "received_at": timestamp_at(command_id),
            "verb": verb,
            "config_json": payload,
        }
        for command_id, (instance_id, payload) in enumerate(instance_payloads)
    ]


def test_upsert_replaces_entire_config_and_preserves_raw_json(spark, tmp_path, folder):
    bindings = [{"type": "DV", "featureName": "load", "physicalTag": "inflow"}]
    config_json = json.dumps(
        {
            "targetSP": "high",
            "featureBindings": bindings,
            "autoRetrainCondition": {"operator": ">"},
        }
    )
    # The last command's JSON is deliberately truncated.
    commands = make_commands(
        "SAVE", ("a", '{"targetSP": 1}'), ("a", config_json), ("a", '{"targetSP": 2')
    )
    stored_configs = [
        config("a", controller_name="old"),
        config("b", controller_name="kept"),
    ]
    data_dir = write_tables(
        tmp_path, controller_configs=stored_configs, controller_commands=commands * 2
    )
    for _ in range(2):
        result_df = controllers.config_upsert(spark, data_dir, out_dir=folder.path)
        assert collect_sorted_rows(
            result_df, "instance_id", "command_id", "controller_name"
        ) == [("a", 1, None), ("b", None, "kept")]
    row = VersionedTable(folder / "configs").read().where("instance_id = 'a'").first()
    assert (row.config_json, row.target_sp, row.auto_retrain.comparator) == (
        config_json,
        None,
        ">",
    )
    assert row.feature_bindings == [("DV", "load", "inflow")]
    assert collect_sorted_rows(
        VersionedTable(folder / "quarantine").read(), "command_id"
    ) == [(2,)]


def test_patch_replaces_only_specified_keys(spark, tmp_path):
    commands = make_commands(
        "PATCH",
        (
            "a",
            '{"targetSP": 1, "mvMaxChange": 2, "healthThresholdConfig": {"goodThreshold": 0.5}}',
        ),
        ("a", '{"mvMaxChange": null, "targetsp": 9}'),
        ("a", "[]"),
        ("new", "{}"),
    )
    stored_config = config(
        "a",
        controller_name="kept",
        health_threshold={"good_threshold": 0.8, "normal_threshold": 0.6},
    )
    merged_df = controllers.config_patch_merge(
        spark,
        write_tables(
            tmp_path,
            controller_configs=[stored_config],
            controller_commands=commands * 2,
        ),
    )
    columns = (
        "n_patches",
        "controller_name",
        "target_sp",
        "mv_max_change",
        "good_threshold",
        "normal_threshold",
    )
    assert collect_sorted_rows(merged_df, *columns) == [
        (1, None, None, None, None, None),
        (2, "kept", 1.0, None, 0.5, None),
    ]


def test_shadow_promotion_is_idempotent(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        controller_configs=[
            config("a", formal_model_path="f", shadow_model_path="s"),
            config("b", formal_model_path="f"),
        ],
        model_bundles=[make_bundle("f", 0, {}), make_bundle("s", 0, {})],
        controller_commands=make_commands("PROMOTE", ("a", None), ("b", None)),
    )
    for _ in range(2):
        assert collect_sorted_rows(
            controllers.promote_shadow(spark, data_dir, out_dir=folder.path), "outcome"
        ) == [("NO_SHADOW",), ("PROMOTED",)]
        model_slots = collect_sorted_rows(
            VersionedTable(folder).read(), "instance_id", "role", "model_path"
        )
        assert model_slots == [
            ("a", "FORMAL", "s"),
            ("a", "SHADOW", "s"),
            ("b", "FORMAL", "f"),
        ]


def test_save_patch_and_promote_commands_apply_to_subsequent_decisions(
    spark, tmp_path, folder
):
    new_config = {
        "featureBindings": [{"type": "CV", "featureName": "cv"}],
        "targetSP": 52,
        "shadowModelPath": "m",
    }
    # The first PROMOTE has no shadow model to promote, and the last SAVE is deliberately malformed.
    steps = [
        ("PROMOTE", None),
        ("SAVE", json.dumps(new_config)),
        ("PATCH", '{"mvMaxChange": 1}'),
        ("PROMOTE", None),
    ]
    steps += [("SAVE", '{"targetSP":7},"controllerName":"x"'), ("save", "{}")]
    commands = [
        {
            "command_id": -i,
            "instance_id": "a",
            "received_at": timestamp_at(10 * i + 1),
            "verb": verb,
            "config_json": payload,
        }
        for i, (verb, payload) in enumerate(steps)
    ]
    data_dir = write_tables(
        tmp_path,
        controller_configs=[config("a", controller_name="old")],
        controller_commands=commands * 2,
        control_snapshots=[
            make_snapshot(0, "a", cv=50),
            *(make_snapshot(seq, "a", cv=48) for seq in (10, 20, 30)),
        ],
        model_bundles=[make_bundle("m", 38, {"cv": 0, "mv": 0.2})],
    )
    decisions_df = control.control_with_commands(spark, data_dir, out_dir=folder.path)
    result_df = decisions_df.withColumn(
        "keeps_load_time", F.col("formal_loaded_at") == timestamp_at(11)
    )
    assert collect_sorted_rows(
        result_df, "version_no", "last_mv", "mv_value", "model_used", "keeps_load_time"
    ) == [
        (0, 50, 50, "NONE", None),
        (1, 52, 60, "SIMPLIFIED", None),
        (2, 60, 61, "SIMPLIFIED", None),
        (3, 61, 62, "FORMAL", True),
    ]
    assert collect_sorted_rows(
        VersionedTable(folder / "status").read(), "last_mv", "formal_path"
    ) == [(62, "m")]
    rejected_commands = collect_sorted_rows(
        VersionedTable(folder / "refused_commands").read(), "command_id", "reason"
    )
    assert rejected_commands == [
        (-5, "UNKNOWN_VERB"),
        (-4, "UNREADABLE"),
        (0, "NO_SHADOW"),
    ]

    assert collect_sorted_rows(
        control.control_step(spark, data_dir), "mv_value", "model_used"
    ) == [(54, "SIMPLIFIED")]
    from_store_df = control.control_step(
        spark, data_dir, stores=controllers.Stores(folder.path)
    )
    assert collect_sorted_rows(from_store_df, "mv_value", "model_used") == [
        (53, "FORMAL")
    ]


def test_control_request_uses_latest_bucket_of_its_query(spark, tmp_path):
    readings = {-90_000: 1.0, 0: 45.0, 400: 46.0, 430: 47.0, 500: 49.0}
    data_dir = write_tables(
        tmp_path,
        controller_configs=[
            config(
                "a", plant_id=1, feature_bindings=[make_binding("CV", "outflow_cod")]
            )
        ],
        sensor_records=[
            {"id": t, "plant_id": 1, "ts_text": timestamp_text_at(t), "outflow_cod": x}
            for t, x in readings.items()
        ],
    )
    queries = [
        (["outflow_cod"], "", timestamp_text_at(0), timestamp_text_at(430), 0),
        (
            ["inflow_cod, inflow_nh3"],
            "outflow_cod",
            timestamp_text_at(0),
            timestamp_text_at(999),
            420,
        ),
        (["outflow_cod"], "", timestamp_text_at(-(10**6)), timestamp_text_at(999), 420),
        (["inflow_cod"], "", timestamp_text_at(0), timestamp_text_at(999), 60),
        (["outflow_cod"], "", timestamp_text_at(1), timestamp_text_at(399), 60),
        (["OUTFLOW_COD"], "", timestamp_text_at(0), timestamp_text_at(999), 60),
        (["outflow_cod"], "", "soon", timestamp_text_at(999), 60),
    ]
    schema = """request_id INT, instance_id STRING, data_tags ARRAY<STRING>, target_variable STRING,
                start_time STRING, end_time STRING, sampling_interval INT"""
    requests_df = create_small_dataframe(
        spark,
        [(request_id, "a", *query) for request_id, query in enumerate(queries)],
        schema,
    )
    responses_df = control.answer_control_requests(spark, data_dir, calls=requests_df)
    assert collect_sorted_rows(
        responses_df, "request_id", "outcome", "n_records", "cv", "control_status"
    ) == [
        (0, "OK", 1, 47, "NORMAL"),
        (1, "OK", 2, 48, "NORMAL"),
        (2, "OK", 3, pytest.approx(142 / 3), "NORMAL"),
        (3, "OK", 1, 50, "DEADBAND"),
        (4, "NO_DATA", 0, None, "ERROR"),
        (5, "BAD_QUERY", 0, None, "ERROR"),
        (6, "BAD_QUERY", 0, None, "ERROR"),
    ]


def test_missing_or_failing_period_resets_auto_switch_streak(
    spark, tmp_path, any_block_size
):
    rule = {
        "observation_period": 100,
        "min_valid_samples": 1,
        "rmse_improvement_threshold": 0.3,
        "consecutive_satisfy_count": 20,
    }
    shadow_rmse_by_period = {
        period: 0.71 if period == 25 else 0.7 for period in range(40) if period != 30
    }
    log_rows = [
        {
            "id": 2 * period + i,
            "instance_id": "a",
            "ts": timestamp_at(100 * period),
            "model_type": role,
            "rmse": rmse,
        }
        for period, shadow_rmse in shadow_rmse_by_period.items()
        for i, (role, rmse) in enumerate([("FORMAL", 1.0), ("SHADOW", shadow_rmse)])
    ]
    stored_config = config("a", auto_switch_to_formal=True, auto_switch=rule)
    periods_df = monitoring.auto_switch_decision(
        spark,
        write_tables(
            tmp_path, controller_configs=[stored_config], performance_log=log_rows
        ),
    )
    periods_pdf = periods_df.orderBy("period_start").toPandas()
    assert list(periods_pdf.streak) == [*range(1, 26), 0, *range(1, 5), *range(1, 10)]
    assert periods_pdf.promote.sum() == 6


def test_non_finite_metric_resets_consecutive_breach_count(
    spark, tmp_path, any_block_size
):
    rule = {
        "metric_type": "RMSE",
        "comparator": ">",
        "threshold": 1.0,
        "consecutive_count": 25,
    }
    rmse_values = [2.0] * 24 + [NAN] + [2.0] * 30 + [1.0]
    log_rows = [
        {
            "id": -i,
            "instance_id": "a",
            "ts": timestamp_at(i),
            "model_type": "x",
            "rmse": rmse,
        }
        for i, rmse in enumerate(rmse_values)
    ]
    stored_configs = [
        config("a", auto_retrain=rule),
        config("silent", auto_retrain=rule),
        config("unusable", auto_retrain=rule | {"comparator": "="}),
    ]
    triggers_df = monitoring.retrain_trigger(
        spark,
        write_tables(
            tmp_path, controller_configs=stored_configs, performance_log=log_rows
        ),
    )
    result_df = triggers_df.withColumn(
        "on_time", F.col("first_trigger_ts") == timestamp_at(49)
    )
    assert collect_sorted_rows(
        result_df, "instance_id", "n_breaches", "longest_run", "triggered", "on_time"
    ) == [
        ("a", 54, 30, True, True),
        ("silent", 0, 0, False, None),
    ]
