"""DuckDB reference queries for the contents of the streaming jobs' tables after a backfill."""

from weirflow.plans.cleaning_sql import DISTINCT_RECORDS
from weirflow.plans.features_sql import with_features
from weirflow.plans.inputs_sql import (
    clip_outliers_sql,
    expand_template,
    interpolate_sql,
    utc_sql,
)
from weirflow.plans.monitoring_sql import HEALTH_LEVEL, breach_runs_sql
from weirflow.plans.prediction_sql import (
    TIMESTAMPED_MESSAGE_RESPONSES,
    latest_forecasts_sql,
)
from weirflow.schemas import MEASUREMENTS, MESSAGE_TARGETS

SUCCESSFUL_RESPONSES = f"SELECT * EXCLUDE (received_at, outcome) FROM ({TIMESTAMPED_MESSAGE_RESPONSES}) WHERE outcome = 'OK'"

LATEST_RESPONSES = f"""
    SELECT plant_id, request_id, received_at, ts, {expand_template("$", MESSAGE_TARGETS)}
    FROM ({TIMESTAMPED_MESSAGE_RESPONSES}) WHERE outcome = 'OK'
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY received_at DESC, request_id DESC) = 1"""

_HISTORIES = f"""
    SELECT * FROM ({DISTINCT_RECORDS}) QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY ts DESC) <= 576"""

POLLED_FORECASTS = latest_forecasts_sql(
    with_features(
        interpolate_sql(
            clip_outliers_sql(_HISTORIES, "plant_id", MEASUREMENTS),
            "plant_id",
            MEASUREMENTS,
        ),
        MEASUREMENTS,
    )
)

RETRAIN_ALERTS = f"""
    SELECT id, instance_id, {utc_sql("ts")} AS ts, metric_type, metric_value
    FROM ({breach_runs_sql("id")}) WHERE run = consecutive_count"""

_QUALIFY_LATEST = (
    "QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY ts DESC, id DESC) = 1"
)

MONITOR_ROWS = f"""
    SELECT instance_id, instance_name, {HEALTH_LEVEL} AS health_level, rmse, predicted_value,
           {utc_sql("predict_time")} AS predict_time, mv_value, cv_target AS cv_value
    FROM controller_configs
    LEFT JOIN (SELECT * FROM control_log {_QUALIFY_LATEST}) USING (instance_id)
    LEFT JOIN (SELECT * FROM performance_log {_QUALIFY_LATEST}) USING (instance_id)"""
