"""DuckDB reference queries for the monitoring jobs."""

from weirflow.plans.inputs_sql import (
    JSON_INTEGER,
    JSON_STRING,
    time_bucket_sql,
    expand_template,
    error_metrics_sql,
    finite_or_null_sql,
    json_field,
    json_of_type,
    utc_sql,
    parse_timestamp_sql,
)

ERROR_SUMMARY = f"""
    SELECT instance_id, model_type, {expand_template(f"avg({finite_or_null_sql('$')}) AS avg_$", ("rmse", "mae", "r2"))}, count(*) AS n_rows,
           {utc_sql("min(ts)")} AS first_ts, {utc_sql("max(ts)")} AS last_ts
    FROM performance_log WHERE {utc_sql("ts")} >= TIMESTAMP '2025-03-06' GROUP BY instance_id, model_type"""

LOGGED_PREDICTION_ERRORS = f"""
    SELECT instance_id, model_type, count(*) AS n_rows,
           {error_metrics_sql("(predicted_value - actual_value)", "actual_value")}
    FROM performance_log WHERE isfinite(predicted_value) AND isfinite(actual_value) GROUP BY instance_id, model_type"""

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY instance_id ORDER BY ts DESC, id DESC)::INTEGER"
)

RECENT_CONTROL_RECORDS = f"""
    SELECT id, instance_id, recency, {utc_sql("ts")} AS ts, controller_name, mv_value, cv_target, cv_actual, predicted_cv,
           control_status, health_score, model_used, mpc_enabled,
           {json_field("extra", "$.prediction_horizon", *JSON_INTEGER)} AS prediction_horizon,
           {json_field("extra", "$.control_horizon", *JSON_INTEGER)} AS control_horizon,
           {parse_timestamp_sql(json_field("extra", "$.predict_time", *JSON_STRING))} AS predict_time
    FROM (SELECT *, {_RECENCY_RANK} AS recency, {json_of_type("extra_info", "OBJECT")} AS extra FROM control_log)
    WHERE recency <= 100"""

DECISION_HISTORY = f"""
    SELECT id, instance_id, row_number() OVER (PARTITION BY instance_id ORDER BY recency DESC)::INTEGER AS history_no,
           recency = 1 AS is_last, {utc_sql("ts")} AS ts, cv_actual, mv_value, predicted_cv, model_used
    FROM (SELECT *, {_RECENCY_RANK} AS recency FROM control_log WHERE isfinite(mv_value)) WHERE recency <= 1000"""

HEALTH_LEVEL = f"""
    CASE WHEN {finite_or_null_sql("health_score")} IS NULL THEN 'NONE'
         WHEN health_score >= coalesce({finite_or_null_sql("health_threshold.good_threshold")}, 0.9) THEN 'GOOD'
         WHEN health_score >= coalesce({finite_or_null_sql("health_threshold.normal_threshold")}, 0.7) THEN 'NORMAL'
         ELSE 'POOR' END"""

DAILY_HEALTH_LEVELS = f"""
    SELECT instance_id, {utc_sql("ts")}::DATE AS log_date, {HEALTH_LEVEL} AS health_level, count(*) AS n_decisions
    FROM control_log LEFT JOIN controller_configs USING (instance_id) GROUP BY ALL"""

SWITCH_DECISIONS = f"""
    WITH periods AS (
        SELECT instance_id, auto_switch.*, {time_bucket_sql("ts", "auto_switch.observation_period")} AS period_start,
               count(*) FILTER (model_type = 'FORMAL') AS n_formal, count(*) FILTER (model_type = 'SHADOW') AS n_shadow,
               avg(rmse) FILTER (model_type = 'FORMAL') AS formal_rmse,
               avg(rmse) FILTER (model_type = 'SHADOW') AS shadow_rmse
        FROM performance_log JOIN controller_configs USING (instance_id)
        WHERE auto_switch_to_formal AND auto_switch.observation_period > 0
          AND isfinite(auto_switch.min_valid_samples + auto_switch.rmse_improvement_threshold
                       + auto_switch.consecutive_satisfy_count)
          AND model_type IN ('FORMAL', 'SHADOW') AND isfinite(rmse)
        GROUP BY ALL),
    judged AS (
        SELECT *, coalesce(n_formal >= min_valid_samples AND n_shadow >= min_valid_samples AND formal_rmse > 0
                           AND (formal_rmse - shadow_rmse) / formal_rmse >= rmse_improvement_threshold - 1e-9,
                           false) AS passed
        FROM periods),
    islands AS (
        SELECT *, epoch(period_start) / observation_period
                  - row_number() OVER (PARTITION BY instance_id, passed ORDER BY period_start) AS island
        FROM judged)
    SELECT instance_id, period_start, n_formal, n_shadow, formal_rmse, shadow_rmse, passed,
           if(passed, row_number() OVER (PARTITION BY instance_id, passed, island ORDER BY period_start), 0) AS streak,
           passed AND streak >= consecutive_satisfy_count AS promote
    FROM islands"""

_RETRAIN_RULES = """
    SELECT * REPLACE (lower(metric_type) AS metric_type)
    FROM (SELECT instance_id, auto_retrain.* FROM controller_configs)
    WHERE lower(metric_type) IN ('rmse', 'mae', 'r2') AND comparator IN ('>', '>=', '<', '<=')
      AND isfinite(threshold) AND consecutive_count >= 1"""


def breach_runs_sql(order: str) -> str:
    return f"""
        WITH judged AS (
            SELECT *, CASE metric_type WHEN 'rmse' THEN rmse WHEN 'mae' THEN mae ELSE r2 END AS metric_value,
                   coalesce(isfinite(metric_value) AND CASE comparator
                       WHEN '>' THEN metric_value > threshold WHEN '>=' THEN metric_value >= threshold
                       WHEN '<' THEN metric_value < threshold ELSE metric_value <= threshold END, false) AS breach
            FROM performance_log JOIN ({_RETRAIN_RULES}) USING (instance_id)),
        grouped AS (
            SELECT *, count(*) FILTER (NOT breach) OVER (PARTITION BY instance_id ORDER BY {order}) AS calm FROM judged)
        SELECT *, count(*) FILTER (breach) OVER (PARTITION BY instance_id, calm ORDER BY {order}) AS run FROM grouped"""


RETRAIN_FLAGS = f"""
    SELECT instance_id, count(id) AS n_rows, count(*) FILTER (breach) AS n_breaches,
           coalesce(max(run), 0) AS longest_run, longest_run >= rules.consecutive_count AS triggered,
           {utc_sql("min(ts) FILTER (run = rules.consecutive_count)")} AS first_trigger_ts
    FROM ({_RETRAIN_RULES}) rules LEFT JOIN ({breach_runs_sql("ts, id")}) USING (instance_id)
    GROUP BY instance_id, rules.consecutive_count"""
