"""DuckDB reference queries for the control jobs."""

from weirflow.plans.cleaning_sql import TIMESTAMPED_RECORDS
from weirflow.plans.controllers_sql import (
    BOUND_SNAPSHOTS,
    MEASURED_ENTRIES,
    ROUTED_VERSIONS,
    SNAPSHOTS,
    bind_snapshots_sql,
)
from weirflow.plans.inputs_sql import REPORT_RANGE, expand_template, parse_timestamp_sql
from weirflow.schemas import MEASUREMENTS

_DECISION_COLUMNS = (
    "cv, mv_value, predicted_cv, control_status, health_score, model_used, success"
)
_IS_ACCEPTED = "control_status IN ('NORMAL', 'SATURATED')"

_CANDIDATES = """
    [if(i = 19, mv_physical_upper, mv_physical_lower + i * ((mv_physical_upper - mv_physical_lower) / 19))
     FOR i IN range(20)]"""


def _prediction_sql(model: str, mv: str) -> str:
    term = f"term.weight * (coalesce(inputs[place].value, {mv}) - term.center) / if(term.spread = 0, 1, term.spread)"
    weighted_sum = f"list_reduce([{term} FOR term, place IN {model}.terms], lambda total, part: total + part, 0::DOUBLE)"
    return f"CASE WHEN len({model}.terms) = len(inputs) + 1 THEN {model}.intercept + {weighted_sum} END"


CANDIDATE_PREDICTIONS = f"""
    SELECT seq, candidate_no, instance_id, candidate_mv, {_prediction_sql("formal_model", "candidate_mv")} AS formal_cv,
           {_prediction_sql("shadow_model", "candidate_mv")} AS shadow_cv
    FROM (SELECT *, unnest(range(20))::INTEGER AS candidate_no, unnest({_CANDIDATES}) AS candidate_mv
          FROM ({BOUND_SNAPSHOTS}) WHERE coalesce(formal_path, shadow_path) IS NOT NULL)"""


def _with_valid_candidates(source_sql: str) -> str:
    """Build a query that adds ``options``, the candidates with a non-null prediction from the routed model."""
    scored_candidates = f"[{{'no': (i - 1)::INTEGER, 'mv': mv, 'y': {_prediction_sql('routed_model', 'mv')}}} FOR mv, i IN candidates]"
    return f"""
        SELECT * EXCLUDE (inputs, feature_bindings, formal_model, shadow_model, routed_model, candidates),
               [option FOR option IN {scored_candidates} IF option.y IS NOT NULL] AS options
        FROM (SELECT *, {_CANDIDATES} AS candidates FROM ({source_sql}))"""


def _min_cost_candidate_sql(last_mv: str, trajectory: str = "[option.y]") -> str:
    tracking_cost = (
        f"list_sum([(step - target_sp) * (step - target_sp) FOR step IN {trajectory}])"
    )
    cost = f"{tracking_cost} + 0.1::DOUBLE * ((option.mv - {last_mv}) * (option.mv - {last_mv}))"
    candidate_struct = (
        f"{{'cost': {cost}, 'no': option.no, 'mv': option.mv, 'y': {trajectory}[-1]}}"
    )
    return f"list_sort([{candidate_struct} FOR option IN options])[1]"


def _select_best_candidates(trajectory: str, is_feasible: str) -> str:
    return f"""
        SELECT seq, instance_id, len(options)::INTEGER AS n_valid, best.no AS candidate_no,
               coalesce(best.mv, logged_mv) AS proposal, coalesce(best.y, target_sp) AS predicted_cv, best.cost AS cost
        FROM (SELECT *, {_min_cost_candidate_sql("logged_mv", trajectory)} AS best
              FROM (SELECT * REPLACE (if({is_feasible}, options, []) AS options)
                    FROM ({_with_valid_candidates(BOUND_SNAPSHOTS)}) WHERE slot != 'SIMPLIFIED'))"""


MIN_COST_CANDIDATES = _select_best_candidates("[option.y]", "true")
MIN_COST_TRAJECTORIES = _select_best_candidates(
    "[cv + (option.y - cv) * (1 - pow(0.8, k)) FOR k IN range(1, prediction_horizon + 1)]",
    "prediction_horizon > 0",
)


def _decisions_sql(source_sql: str) -> str:
    """Build the control decision query. ``source_sql`` must provide ``options`` and ``last_mv``."""

    def clamp_change(change: str) -> str:
        return f"least(greatest({change}, -mv_max_change), mv_max_change)"

    return f"""
        SELECT * EXCLUDE (best),
               if(in_deadband OR slot = 'SIMPLIFIED', cv, coalesce(best.y, target_sp)) AS predicted_cv,
               if(slot = 'SIMPLIFIED', last_mv + {clamp_change("2 * (target_sp - cv)")}, coalesce(best.mv, last_mv))
                   AS proposal,
               if(in_deadband, last_mv,
                  last_mv + {clamp_change("least(greatest(proposal, mv_physical_lower), mv_physical_upper) - last_mv")})
                   AS mv_value,
               CASE WHEN in_deadband THEN 'DEADBAND'
                    WHEN predicted_cv NOT BETWEEN safety_lower AND safety_upper THEN 'ERROR'
                    WHEN mv_value >= 0.95 * mv_physical_upper OR mv_value <= 1.05 * mv_physical_lower THEN 'SATURATED'
                    ELSE 'NORMAL' END AS control_status,
               if({_IS_ACCEPTED} AND safety_upper != safety_lower,
                  greatest(0, 1 - abs(predicted_cv - target_sp) / (safety_upper - safety_lower)), 1) AS health_score,
               if(in_deadband, 'NONE', slot) AS model_used, control_status != 'ERROR' AS success
        FROM (SELECT *, {_min_cost_candidate_sql("last_mv")} AS best FROM ({source_sql}))"""


def _decisions_from_log_sql(source_sql: str) -> str:
    return _decisions_sql(
        f"SELECT *, logged_mv AS last_mv FROM ({_with_valid_candidates(source_sql)})"
    )


NEXT_DECISIONS = f"""
    SELECT instance_id, seq, {_DECISION_COLUMNS}
    FROM ({_decisions_from_log_sql(f"SELECT * FROM ({BOUND_SNAPSHOTS}) QUALIFY seq = max(seq) OVER (PARTITION BY instance_id)")})"""

_SENSOR_SNAPSHOTS = f"""
    SELECT instance_id, ts, {MEASURED_ENTRIES} AS entries
    FROM controller_configs
    JOIN (SELECT * FROM (SELECT plant_id, date_trunc('minute', ts) AS ts, {expand_template("avg($) AS $", MEASUREMENTS)}
                         FROM (SELECT * FROM ({TIMESTAMPED_RECORDS}) WHERE {REPORT_RANGE}) GROUP BY 1, 2)
          QUALIFY ts = max(ts) OVER (PARTITION BY plant_id)) USING (plant_id)"""

SENSOR_DECISIONS = f"""
    WITH served AS (SELECT instance_id, ts, {_DECISION_COLUMNS} FROM ({_decisions_from_log_sql(bind_snapshots_sql(_SENSOR_SNAPSHOTS))}))
    SELECT * FROM served
    UNION ALL
    SELECT instance_id, NULL, NULL, 0, 0, 'ERROR', 0, 'ERROR', false
    FROM controller_configs ANTI JOIN served USING (instance_id)"""


def call_decisions_sql(calls_sql: str) -> str:
    """Build a query that returns the decision for each control call in ``calls_sql``."""
    snapshots_sql = f"""
        SELECT request_id, instance_id, ts, n_records,
               [entry FOR entry IN {MEASURED_ENTRIES} IF list_contains(tags, entry.key)] AS entries
        FROM buckets QUALIFY ts = max(ts) OVER (PARTITION BY request_id, instance_id)"""
    return f"""
        WITH calls AS (
            SELECT request_id, instance_id, plant_id, {parse_timestamp_sql("start_time")} AS start_ts,
                   {parse_timestamp_sql("end_time")} AS end_ts,
                   if(sampling_interval > 0, sampling_interval, 60) * 1000000::BIGINT AS micros,
                   flatten([if(contains(entry, ','), [trim(piece) FOR piece IN string_split(entry, ',')], [entry])
                            FOR entry IN data_tags]) || if(target_variable = '', [], [target_variable]) AS tags,
                   end_ts - start_ts IS NOT NULL AND list_has_all({list(MEASUREMENTS)}, tags) AS is_valid
            FROM ({calls_sql}) JOIN controller_configs USING (instance_id)),
        members AS (
            SELECT *, epoch_us(date_trunc('day', min(ts) OVER (PARTITION BY request_id, instance_id))) AS midnight
            FROM calls JOIN ({TIMESTAMPED_RECORDS}) USING (plant_id) WHERE is_valid AND ts BETWEEN start_ts AND end_ts),
        buckets AS (
            SELECT request_id, instance_id, tags,
                   make_timestamp(epoch_us(ts) - (epoch_us(ts) - midnight) % micros) AS ts,
                   count(*) AS n_records, {expand_template("avg($) AS $", MEASUREMENTS)}
            FROM members GROUP BY 1, 2, 3, 4),
        served AS (
            SELECT request_id, instance_id, 'OK' AS outcome, ts, n_records, {_DECISION_COLUMNS}
            FROM ({_decisions_from_log_sql(bind_snapshots_sql(snapshots_sql))}))
        SELECT * FROM served
        UNION ALL
        SELECT request_id, instance_id, if(is_valid, 'NO_DATA', 'BAD_QUERY'), NULL, 0,
               NULL, 0, 0, 'ERROR', 0, 'ERROR', false
        FROM calls ANTI JOIN served USING (request_id, instance_id)"""


def _replay_decisions_sql(source_sql: str, order: str) -> str:
    next_step_sql = f"""
        SELECT steps.*, if(earlier.{_IS_ACCEPTED}, earlier.mv_value, earlier.last_mv) AS last_mv
        FROM replayed earlier JOIN steps ON steps.instance_id = earlier.instance_id
             AND steps.slot = earlier.slot AND steps.step_no = earlier.step_no + 1"""
    return f"""
        WITH RECURSIVE steps AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY instance_id, slot ORDER BY {order}) AS step_no
            FROM ({_with_valid_candidates(source_sql)})),
        replayed AS (
            {_decisions_sql("SELECT *, target_sp AS last_mv FROM steps WHERE step_no = 1")} UNION ALL {_decisions_sql(next_step_sql)})
        SELECT * FROM replayed"""


def _force_slot_sql(slot: str, model: str) -> str:
    return f"SELECT * REPLACE ('{slot}' AS slot, {model} AS routed_model) FROM ({BOUND_SNAPSHOTS})"


REPLAYED_DECISIONS = f"SELECT seq, instance_id, ts, last_mv, {_DECISION_COLUMNS} FROM ({_replay_decisions_sql(BOUND_SNAPSHOTS, 'ts, seq')})"

PROPORTIONAL_DECISIONS = f"""
    SELECT seq, instance_id, ts, last_mv, cv, mv_value, control_status, health_score
    FROM ({_replay_decisions_sql(_force_slot_sql("SIMPLIFIED", "routed_model"), "ts, seq")})"""

_BOTH_SLOTS = f"""
    SELECT * FROM ({_force_slot_sql("FORMAL", "formal_model")} UNION ALL {_force_slot_sql("SHADOW", "shadow_model")})
    WHERE formal_path IS NOT NULL AND shadow_path IS NOT NULL"""

SLOT_COMPARISON = f"""
    SELECT instance_id, slot AS model_role,
           {expand_template("count(*) FILTER (lower(control_status) = '$') AS n_$", ("deadband", "error", "normal", "saturated"))},
           avg(health_score) FILTER ({_IS_ACCEPTED}) AS mean_health,
           coalesce(sum(abs(mv_value - last_mv)) FILTER ({_IS_ACCEPTED}), 0) AS mv_travel,
           coalesce(arg_max(mv_value, step_no) FILTER ({_IS_ACCEPTED}), any_value(target_sp)) AS final_mv
    FROM ({_replay_decisions_sql(_BOTH_SLOTS, "ts, seq")}) GROUP BY instance_id, slot"""

_REPLAYED_IN_ARRIVAL_ORDER = f"SELECT * REPLACE (received_at AS ts) FROM ({_replay_decisions_sql(BOUND_SNAPSHOTS, 'seq')})"

DECISIONS_ON_ARRIVAL = f"SELECT seq, instance_id, ts, last_mv, {_DECISION_COLUMNS} FROM ({_REPLAYED_IN_ARRIVAL_ORDER})"

APPENDED_CONTROL_ROWS = f"""
    SELECT seq, instance_id, controller_name, ts, mv_value, target_sp AS cv_target, cv AS cv_actual, predicted_cv,
           control_status, health_score, model_used, mpc_enabled, prediction_horizon, control_horizon,
           ts AS predict_time
    FROM ({_REPLAYED_IN_ARRIVAL_ORDER}) WHERE {_IS_ACCEPTED} AND mpc_enabled"""

APPENDED_PERFORMANCE_ROWS = f"""
    SELECT seq, instance_id, ts, model_used AS model_type, routed_path AS model_path, abs(predicted_cv - cv) AS rmse,
           rmse AS mae, greatest(0, 1 - rmse / (safety_upper - safety_lower + 0.001)) AS r2,
           predicted_cv AS predicted_value, cv AS actual_value, rmse AS prediction_error, ts AS predict_time,
           1 AS sample_count, control_status, health_score
    FROM ({_REPLAYED_IN_ARRIVAL_ORDER}) WHERE {_IS_ACCEPTED}"""

_VERSIONED_SNAPSHOTS = f"""
    SELECT seq, instance_id, received_at AS ts, entries, max(version_no) AS version_no
    FROM ({SNAPSHOTS}) JOIN versions USING (instance_id) WHERE valid_from IS NULL OR valid_from <= received_at
    GROUP BY 1, 2, 3, 4"""

_STEPS_WITH_LAST_ACCEPTED = f"""
    SELECT steps.*, if(earlier.{_IS_ACCEPTED}, earlier.mv_value, earlier.accepted_mv) AS accepted_mv,
           coalesce(if(earlier.{_IS_ACCEPTED}, earlier.mv_value, earlier.accepted_mv), steps.target_sp) AS last_mv
    FROM decided earlier
    JOIN steps ON steps.instance_id = earlier.instance_id AND steps.step_no = earlier.step_no + 1"""

_LOADED_AT = """
    $_path, (SELECT min(ts) FROM steps
             WHERE steps.instance_id = decided.instance_id AND decided.$_path IN (steps.formal_path, steps.shadow_path))
    AS $_loaded_at"""


def _commanded_decisions_sql(order: str, extra_columns: str) -> str:
    return f"""
        WITH RECURSIVE versions AS MATERIALIZED ({ROUTED_VERSIONS}),
        steps AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY {order}) AS step_no
            FROM ({_with_valid_candidates(bind_snapshots_sql(_VERSIONED_SNAPSHOTS, "FROM versions", "instance_id, version_no"))})),
        decided AS (
            {_decisions_sql("SELECT *, NULL::DOUBLE AS accepted_mv, target_sp AS last_mv FROM steps WHERE step_no = 1")}
            UNION ALL {_decisions_sql(_STEPS_WITH_LAST_ACCEPTED)})
        SELECT seq, instance_id, ts, nullif(version_no, -1) AS version_no, target_sp, last_mv, {_DECISION_COLUMNS},
               {extra_columns}
        FROM decided"""


COMMANDED_DECISIONS = _commanded_decisions_sql(
    "seq", expand_template(_LOADED_AT, ("formal", "shadow"))
)

LIVE_COMMANDED_DECISIONS = _commanded_decisions_sql(
    "ts, seq",
    f"""formal_path, shadow_path, ({_IS_ACCEPTED})::INT AS n_performance_rows,
        ({_IS_ACCEPTED} AND mpc_enabled)::INT AS n_control_rows""",
)
