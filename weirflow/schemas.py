"""Schemas of the tables that the jobs read."""

# Measurement columns of the wide sensor record, in schema order.
MEASUREMENTS = (
    "inflow_rate2",
    "inflow_cod",
    "inflow_nh3",
    "outflow_cod",
    "outflow_nh3",
    "bio2_front_aeration_flow_meas",
    "bio2_front_valve_opening_meas",
    "bio2_end_aeration_flow_meas",
    "bio2_end_valve_opening_meas",
    "bio2_front_do_meas",
    "bio2_end_do_meas",
    "bio2_mlss_meas",
    "bio2_aeration_pipe_pressure_meas",
    "bio2_1_blower_opening_meas",
    "bio2_1_blower_is_running",
    "bio2_1_blower_pressure_meas",
    "bio2_2_blower_opening_meas",
    "bio2_2_blower_is_running",
    "bio2_2_blower_pressure_meas",
)
RUN_FLAGS = tuple(name for name in MEASUREMENTS if name.endswith("_is_running"))

# Measurement columns of the legacy record, in schema order.
LEGACY_MEASUREMENTS = (
    "inflow_cod",
    "inflow_nh3",
    "inflow_rate3",
    "bio3_mlss_meas",
    "bio3_front_aeration_flow_meas",
    "bio3_end_aeration_flow_meas",
    "bio3_end_do_meas",
    "outflow_cod",
    "outflow_nh3",
)

# Tags that every plant is expected to send to the historian.
HISTORIAN_TAGS = (
    "inflow_rate2",
    "inflow_cod",
    "inflow_nh3",
    "outflow_cod",
    "outflow_nh3",
    "bio2_end_aeration_flow_meas",
    "bio2_end_do_meas",
    "bio2_mlss_meas",
)

# Forecast targets returned in response to a prediction message.
MESSAGE_TARGETS = ("bio2_end_do_meas", "outflow_cod", "outflow_nh3")

_MEASUREMENT_FIELDS = ", ".join(
    f"{name} {'INT' if name in RUN_FLAGS else 'DOUBLE'}" for name in MEASUREMENTS
)
_LEGACY_FIELDS = ", ".join(f"{name} DOUBLE" for name in LEGACY_MEASUREMENTS)

TABLE_SCHEMAS = {
    "historian_points": """
        seq BIGINT, plant_id BIGINT, tag STRING, ts TIMESTAMP, reading DOUBLE, status STRING""",
    "sensor_records": f"id BIGINT, plant_id BIGINT, ts_text STRING, {_MEASUREMENT_FIELDS}",
    "legacy_records": f"seq BIGINT, plant_id BIGINT, ts_text STRING, {_LEGACY_FIELDS}",
    "dataset_files": "file_path STRING, body STRING",
    "train_requests": """
        request_id BIGINT, plant_id BIGINT, received_at TIMESTAMP, train_steps INT, predict_steps INT,
        model_type STRING, model_name STRING, data_tags ARRAY<STRING>, target_variable STRING,
        start_time STRING, end_time STRING, sampling_interval INT, dataset_name STRING""",
    "predict_requests": """
        request_id BIGINT, plant_id BIGINT, received_at TIMESTAMP, model_path STRING, payload STRING""",
    "model_bundles": """
        model_path STRING, plant_id BIGINT, saved_at TIMESTAMP, is_complete BOOLEAN, predict_steps INT,
        targets ARRAY<STRUCT<
            target: STRING, intercept: DOUBLE,
            terms: ARRAY<STRUCT<feature: STRING, center: DOUBLE, spread: DOUBLE, weight: DOUBLE>>,
            metrics: STRUCT<rmse: DOUBLE, mae: DOUBLE, r2: DOUBLE>>>,
        given_rmse DOUBLE, given_mae DOUBLE, given_r2 DOUBLE""",
    "controller_configs": """
        instance_id STRING, plant_id BIGINT, controller_name STRING, instance_name STRING, status STRING,
        predict_duration DOUBLE,
        feature_bindings ARRAY<STRUCT<kind: STRING, feature_name: STRING, tag_name: STRING>>,
        mpc_enabled BOOLEAN, cv_tag STRING, mv_tag STRING,
        sampling_time DOUBLE, prediction_horizon INT, control_horizon INT,
        target_sp DOUBLE, deadband_lower DOUBLE, deadband_upper DOUBLE,
        safety_lower DOUBLE, safety_upper DOUBLE,
        mv_physical_lower DOUBLE, mv_physical_upper DOUBLE, mv_min_change DOUBLE, mv_max_change DOUBLE,
        formal_model_path STRING, shadow_model_path STRING,
        use_shadow_model BOOLEAN, auto_switch_to_formal BOOLEAN,
        auto_retrain STRUCT<
            metric_type: STRING, comparator: STRING, threshold: DOUBLE, consecutive_count: INT>,
        auto_switch STRUCT<
            observation_period: INT, min_valid_samples: INT,
            rmse_improvement_threshold: DOUBLE, consecutive_satisfy_count: INT>,
        health_threshold STRUCT<good_threshold: DOUBLE, normal_threshold: DOUBLE>,
        is_active BOOLEAN, created_at TIMESTAMP, updated_at TIMESTAMP""",
    "controller_commands": """
        command_id BIGINT, instance_id STRING, received_at TIMESTAMP, verb STRING, config_json STRING""",
    "control_snapshots": """
        seq BIGINT, instance_id STRING, ts TIMESTAMP, received_at TIMESTAMP,
        tag_values MAP<STRING, DOUBLE>""",
    "control_log": """
        id BIGINT, instance_id STRING, controller_name STRING, ts TIMESTAMP, mv_value DOUBLE,
        cv_target DOUBLE, cv_actual DOUBLE, predicted_cv DOUBLE, control_status STRING, health_score DOUBLE,
        model_used STRING, mpc_enabled BOOLEAN, extra_info STRING""",
    "performance_log": """
        id BIGINT, instance_id STRING, ts TIMESTAMP, model_type STRING, model_path STRING,
        rmse DOUBLE, mae DOUBLE, r2 DOUBLE, predicted_value DOUBLE, actual_value DOUBLE,
        prediction_error DOUBLE, predict_time TIMESTAMP, sample_count INT, extra_info STRING""",
}
