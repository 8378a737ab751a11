"""DuckDB reference queries for the jobs that use uploaded model bundles."""

from collections.abc import Sequence

from weirflow.plans.features_sql import DERIVED_FEATURE_NAMES, FLAT_FEATURES
from weirflow.plans.ingest_sql import PAYLOAD_RECORDS
from weirflow.plans.inputs_sql import (
    clip_outliers_sql,
    expand_template,
    error_metrics_sql,
    finite_or_null_sql,
    deduplicate_sql,
    interpolate_sql,
    utc_sql,
    parse_timestamp_sql,
)
from weirflow.schemas import MEASUREMENTS, MESSAGE_TARGETS

_MEAN_METRIC = """
    if(n_scored > 0, list_avg([if(isnan(scores.$) IS FALSE, scores.$, 0) FOR scores IN scored]),
       if(isnan(given_$) IS FALSE, given_$, 0)) AS $"""

BUNDLE_CATALOGUE = f"""
    SELECT model_path, string_split(model_path, '/')[-1] AS model_name, coalesce(len(scored), 0)::INTEGER AS n_scored,
           if(n_scored > 0, 'STORED', 'GIVEN') AS origin, {expand_template(_MEAN_METRIC, ("rmse", "mae", "r2"))}
    FROM (SELECT *, [model.metrics FOR model IN targets IF model.metrics IS NOT NULL] AS scored FROM model_bundles)"""

_MODELS = """
    SELECT model_path, plant_id, predict_steps, unnest(targets, max_depth := 2) FROM model_bundles WHERE is_complete"""


def _value_by_name_sql(name_expr: str, columns: Sequence[str]) -> str:
    return f"""[{expand_template("$", columns)}][list_position([{expand_template("'$'", columns)}], {name_expr})]"""


def _prediction_sql(columns: Sequence[str]) -> str:
    feature_value = _value_by_name_sql("term.feature", columns)
    weighted_term = f"term.weight * ({feature_value} - term.center) / if(term.spread = 0, 1, term.spread)"
    return f"intercept + list_reduce([{weighted_term} FOR term IN terms], lambda total, part: total + part, 0::DOUBLE)"


_PREDICTION_FROM_FEATURES = _prediction_sql([*MEASUREMENTS, *DERIVED_FEATURE_NAMES])


def latest_forecasts_sql(features_query: str) -> str:
    return f"""
        SELECT model_path, target, plant_id, ts, n_history, {_PREDICTION_FROM_FEATURES} AS prediction
        FROM (SELECT *, (count(*) OVER (PARTITION BY plant_id))::INTEGER AS n_history FROM ({features_query})
              QUALIFY ts = max(ts) OVER (PARTITION BY plant_id))
        JOIN ({_MODELS}) USING (plant_id)"""


LATEST_FORECASTS = (
    f"SELECT * EXCLUDE (n_history) FROM ({latest_forecasts_sql(FLAT_FEATURES)})"
)

BACKTEST_ERRORS = f"""
    WITH scored AS (
        SELECT model_path, target, plant_id, {_PREDICTION_FROM_FEATURES} AS prediction,
               lead({_value_by_name_sql("target", MEASUREMENTS)}, if(predict_steps > 0, predict_steps, 8))
                   OVER (PARTITION BY model_path, target ORDER BY ts) AS label
        FROM ({FLAT_FEATURES}) JOIN ({_MODELS}) USING (plant_id))
    SELECT model_path, target, plant_id, count(prediction - label) AS n_scored,
           {error_metrics_sql("(prediction - label)", "label")}
    FROM scored GROUP BY model_path, target, plant_id"""

_TIMESTAMPED_PAYLOAD_RECORDS = f"""
    SELECT request_id, record_no, {parse_timestamp_sql("ts_text")} AS ts, {expand_template(finite_or_null_sql("$") + " AS $", MEASUREMENTS)}
    FROM ({PAYLOAD_RECORDS}) WHERE ts IS NOT NULL"""
_CLIPPED_PAYLOAD_RECORDS = clip_outliers_sql(
    deduplicate_sql(_TIMESTAMPED_PAYLOAD_RECORDS, "request_id", "record_no"),
    "request_id",
    MEASUREMENTS,
)

TIMESTAMPED_MESSAGE_RESPONSES = f"""
    WITH messages AS (SELECT DISTINCT request_id, plant_id, received_at, model_path FROM predict_requests),
    newest AS MATERIALIZED (
        SELECT * FROM ({interpolate_sql(_CLIPPED_PAYLOAD_RECORDS, "request_id", MEASUREMENTS)})
        QUALIFY ts = max(ts) OVER (PARTITION BY request_id)),
    forecasts AS (
        SELECT request_id, {expand_template("max(prediction) FILTER (target = '$') AS $", MESSAGE_TARGETS)}
        FROM (SELECT request_id, target, {_prediction_sql(MEASUREMENTS)} AS prediction
              FROM messages JOIN newest USING (request_id) JOIN ({_MODELS}) USING (model_path))
        GROUP BY request_id)
    SELECT request_id, plant_id, {utc_sql("received_at")} AS received_at,
           CASE WHEN newest.ts IS NULL THEN 'NO_DATA' WHEN is_complete THEN 'OK' ELSE 'NO_MODEL' END AS outcome,
           if(outcome = 'OK', newest.ts, NULL) AS ts, {expand_template("forecasts.$", MESSAGE_TARGETS)}
    FROM messages LEFT JOIN newest USING (request_id) LEFT JOIN forecasts USING (request_id)
    LEFT JOIN (SELECT model_path, is_complete FROM model_bundles) USING (model_path)"""

MESSAGE_RESPONSES = (
    f"SELECT * EXCLUDE (received_at) FROM ({TIMESTAMPED_MESSAGE_RESPONSES})"
)
