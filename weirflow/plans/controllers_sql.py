"""DuckDB reference queries for the config, model slot and snapshot jobs."""

from weirflow.plans.inputs_sql import (
    JSON_BOOLEAN,
    JSON_NUMBER,
    JSON_STRING,
    expand_template,
    finite_or_null_sql,
    json_field,
    json_of_type,
    utc_sql,
)
from weirflow.schemas import MEASUREMENTS


def _coalesce_defaults(**defaults: float) -> str:
    return ", ".join(
        f"coalesce({finite_or_null_sql(name)}, {value}) AS {name}"
        for name, value in defaults.items()
    )


_LIMITS = f"""
    {_coalesce_defaults(target_sp=50, deadband_lower=49.5, deadband_upper=50.5, safety_lower=45, safety_upper=55)},
    {_coalesce_defaults(mv_physical_lower=0, mv_physical_upper=100)}"""

INSTANCES = f"""
    SELECT instance_id, created_at IS NOT NULL AS is_configured,
           coalesce(controller_name, 'mpc-' || instance_id) AS controller_name,
           coalesce(mpc_enabled, true) AS mpc_enabled, coalesce(use_shadow_model, false) AS use_shadow_model,
           coalesce(auto_switch_to_formal, false) AS auto_switch_to_formal, {_coalesce_defaults(sampling_time=300)},
           coalesce(prediction_horizon, 10) AS prediction_horizon, coalesce(control_horizon, 5) AS control_horizon,
           {_LIMITS}, {_coalesce_defaults(mv_min_change=1, mv_max_change=10)},
           {_coalesce_defaults(good_threshold=0.9, normal_threshold=0.7)},
           coalesce(len(feature_bindings), 0)::INTEGER AS n_bindings,
           plant_id, feature_bindings, formal_model_path, shadow_model_path
    FROM (SELECT *, health_threshold.* FROM controller_configs)
    FULL JOIN (SELECT DISTINCT instance_id FROM control_snapshots) USING (instance_id)"""

EFFECTIVE_CONFIGS = f"""
    SELECT * EXCLUDE (plant_id, feature_bindings, formal_model_path, shadow_model_path) FROM ({INSTANCES})"""


def _route_models_sql(instances: str) -> str:
    return f"""
    WITH loadable AS (SELECT model_path, targets[1] AS model FROM model_bundles WHERE is_complete AND model_path != ''),
    logged AS (
        SELECT instance_id, count(*) AS n, last(mv_value ORDER BY ts, id) FILTER (isfinite(mv_value)) AS mv
        FROM control_log GROUP BY instance_id)
    SELECT instances.*, formal.model_path AS formal_path, shadow.model_path AS shadow_path,
           formal.model AS formal_model, shadow.model AS shadow_model,
           if(use_shadow_model, shadow_path, formal_path) AS routed_path,
           if(use_shadow_model, shadow_model, formal_model) AS routed_model,
           if(routed_path IS NULL, 'SIMPLIFIED', if(use_shadow_model, 'SHADOW', 'FORMAL')) AS slot,
           coalesce(mv, target_sp) AS logged_mv, least(coalesce(n, 0), 1000)::INTEGER AS history_count
    FROM ({instances}) instances LEFT JOIN logged USING (instance_id)
    LEFT JOIN loadable formal ON formal.model_path = formal_model_path
    LEFT JOIN loadable shadow ON shadow.model_path = shadow_model_path"""


ROUTED_INSTANCES = _route_models_sql(INSTANCES)

MODEL_ROUTES = f"""
    SELECT instance_id, formal_path, shadow_path, slot AS model_used, routed_path AS model_path
    FROM ({ROUTED_INSTANCES})"""

CONTROLLER_STATUS = f"""
    SELECT instance_id, controller_name, 'RUNNING' AS status, logged_mv AS last_mv, history_count,
           formal_path IS NOT NULL AS has_formal, formal_path, shadow_path IS NOT NULL AS has_shadow, shadow_path
    FROM ({ROUTED_INSTANCES})"""

PROMOTIONS = f"""
    SELECT instance_id, coalesce(n, 0) AS n_commands,
           if(n IS NULL, 'NOT_ASKED', if(shadow_path IS NULL, 'NO_SHADOW', 'PROMOTED')) AS outcome,
           if(outcome = 'PROMOTED', shadow_path, formal_path) AS formal_path, shadow_path
    FROM ({ROUTED_INSTANCES})
    LEFT JOIN (SELECT instance_id, count(DISTINCT command_id) AS n FROM controller_commands
               WHERE verb = 'PROMOTE' GROUP BY instance_id) USING (instance_id)
    WHERE is_configured"""

_COMMANDS = f"""
    SELECT DISTINCT command_id, instance_id, received_at, verb, {json_of_type("config_json", "OBJECT")} AS config
    FROM controller_commands WHERE config IS NOT NULL"""

SAVED_CONFIGS = f"""
    WITH winners AS (
        SELECT * FROM ({_COMMANDS}) WHERE verb = 'SAVE'
        QUALIFY command_id = max(command_id) OVER (PARTITION BY instance_id))
    SELECT instance_id, command_id, {json_field("config", "$.controllerName", *JSON_STRING)} AS controller_name,
           {json_field("config", "$.targetSP", *JSON_NUMBER)} AS target_sp,
           {utc_sql("received_at")} AS created_at, {utc_sql("received_at")} AS updated_at, true AS is_active
    FROM winners
    UNION ALL
    SELECT instance_id, NULL, controller_name, target_sp, {utc_sql("created_at")}, {utc_sql("updated_at")}, is_active
    FROM controller_configs ANTI JOIN winners USING (instance_id)"""


def _patch_column_sql(
    column: str, key: str, json_type: tuple[str, str], subpath: str = ""
) -> str:
    last_patch = f"[patch FOR patch IN patches IF json_exists(patch, '$.{key}')][-1]"
    patched = json_field(f"({last_patch})", f"$.{key}{subpath}", *json_type)
    return f"if({last_patch} IS NULL, {column}, {patched}) AS {column}"


PATCHED_CONFIGS = f"""
    SELECT instance_id, coalesce(len(patches), 0) AS n_patches,
           {_patch_column_sql("controller_name", "controllerName", JSON_STRING)},
           {_patch_column_sql("target_sp", "targetSP", JSON_NUMBER)},
           {_patch_column_sql("deadband_lower", "deadbandLower", JSON_NUMBER)},
           {_patch_column_sql("deadband_upper", "deadbandUpper", JSON_NUMBER)},
           {_patch_column_sql("mpc_enabled", "mpcEnabled", JSON_BOOLEAN)},
           {_patch_column_sql("mv_max_change", "mvMaxChange", JSON_NUMBER)},
           {_patch_column_sql("shadow_model_path", "shadowModelPath", JSON_STRING)},
           {_patch_column_sql("good_threshold", "healthThresholdConfig", JSON_NUMBER, ".goodThreshold")},
           {_patch_column_sql("normal_threshold", "healthThresholdConfig", JSON_NUMBER, ".normalThreshold")}
    FROM (SELECT *, health_threshold.* FROM controller_configs)
    FULL JOIN (SELECT instance_id, list(config ORDER BY command_id) AS patches FROM ({_COMMANDS})
               WHERE verb = 'PATCH' GROUP BY instance_id) USING (instance_id)"""

# Maps each versioned config column to its JSON path and type in the command payload.
_VERSIONED_FIELDS = {
    "controller_name": ("controllerName", JSON_STRING),
    "mpc_enabled": ("mpcEnabled", JSON_BOOLEAN),
    "target_sp": ("targetSP", JSON_NUMBER),
    "deadband_lower": ("deadbandLower", JSON_NUMBER),
    "deadband_upper": ("deadbandUpper", JSON_NUMBER),
    "safety_lower": ("safetyLower", JSON_NUMBER),
    "safety_upper": ("safetyUpper", JSON_NUMBER),
    "mv_physical_lower": ("mvPhysicalLower", JSON_NUMBER),
    "mv_physical_upper": ("mvPhysicalUpper", JSON_NUMBER),
    "mv_max_change": ("mvMaxChange", JSON_NUMBER),
    "use_shadow_model": ("useShadowModel", JSON_BOOLEAN),
    "formal_model_path": ("formalModelPath", JSON_STRING),
    "shadow_model_path": ("shadowModelPath", JSON_STRING),
    "good_threshold": ("healthThresholdConfig.goodThreshold", JSON_NUMBER),
    "normal_threshold": ("healthThresholdConfig.normalThreshold", JSON_NUMBER),
}

_COMMAND_BINDINGS = f"""
    [binding FOR binding IN [{{'kind': {json_field("item", "$.type", *JSON_STRING)},
                              'feature_name': {json_field("item", "$.featureName", *JSON_STRING)},
                              'tag_name': {json_field("item", "$.physicalTag", *JSON_STRING)}}}
                             FOR item IN json_extract(config, '$.featureBindings[*]')]
     IF binding.kind IS NOT NULL AND binding.feature_name IS NOT NULL]"""


def _apply_command_sql(column: str, path: str, new_value: str) -> str:
    promoted = "shadow_model_path" if column == "formal_model_path" else column
    return f"""CASE WHEN sent.verb = 'PROMOTE' THEN if(model_path IS NULL, {column}, {promoted})
                    WHEN sent.verb = 'SAVE' OR json_exists(config, '$.{path.partition(".")[0]}') THEN {new_value}
                    ELSE {column} END"""


_COMMANDED_COLUMNS = ", ".join(
    _apply_command_sql(column, path, json_field("config", f"$.{path}", *json_type))
    for column, (path, json_type) in _VERSIONED_FIELDS.items()
)

_VERSIONS = f"""
    WITH RECURSIVE sent AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY received_at, command_id) AS step
        FROM (SELECT DISTINCT command_id, instance_id, {utc_sql("received_at")} AS received_at, verb,
                     {json_of_type("config_json", "OBJECT")} AS config
              FROM controller_commands)
        WHERE verb = 'PROMOTE' OR verb IN ('SAVE', 'PATCH') AND config IS NOT NULL),
    states AS (
        SELECT instance_id, 0::BIGINT AS step, created_at IS NOT NULL AS counts, NULL::BIGINT AS command_id,
               NULL::VARCHAR AS verb, NULL::TIMESTAMP AS valid_from, {", ".join(_VERSIONED_FIELDS)}, feature_bindings
        FROM (SELECT *, health_threshold.* FROM controller_configs)
        FULL JOIN (SELECT DISTINCT instance_id FROM sent) USING (instance_id)
        UNION ALL
        SELECT sent.instance_id, sent.step, sent.verb != 'PROMOTE' OR model_path IS NOT NULL, sent.command_id,
               sent.verb, received_at, {_COMMANDED_COLUMNS},
               {_apply_command_sql("feature_bindings", "featureBindings", _COMMAND_BINDINGS)}
        FROM states JOIN sent ON sent.instance_id = states.instance_id AND sent.step = states.step + 1
        LEFT JOIN (SELECT model_path FROM model_bundles WHERE is_complete AND model_path != '')
             ON model_path = shadow_model_path)
    SELECT instance_id, count(command_id) OVER in_order AS version_no, command_id, verb, valid_from,
           lead(valid_from) OVER in_order AS valid_to, {", ".join(_VERSIONED_FIELDS)}, feature_bindings
    FROM states WHERE counts WINDOW in_order AS (PARTITION BY instance_id ORDER BY step)"""

CONFIG_VERSIONS = f"""
    SELECT * EXCLUDE (feature_bindings), coalesce(len(feature_bindings), 0)::INTEGER AS n_bindings FROM ({_VERSIONS})"""

# Version -1 is a sentinel for "no config".
ROUTED_VERSIONS = _route_models_sql(
    f"""
    SELECT instance_id, version_no, valid_from, {_LIMITS}, {_coalesce_defaults(mv_max_change=10)}, use_shadow_model,
           coalesce(mpc_enabled, true) AS mpc_enabled, feature_bindings, formal_model_path, shadow_model_path
    FROM (FROM ({_VERSIONS}) UNION ALL BY NAME SELECT DISTINCT instance_id, -1 AS version_no FROM control_snapshots)"""
)

SNAPSHOTS = f"""
    SELECT DISTINCT ON (seq) seq, instance_id, {utc_sql("coalesce(ts, received_at)")} AS ts, ts IS NULL AS ts_defaulted,
           {utc_sql("received_at")} AS received_at,
           coalesce(list_sort([entry FOR entry IN map_entries(tag_values) IF isfinite(entry.value)]), []) AS entries
    FROM control_snapshots"""

_AS_LISTS = "[entry.key FOR entry IN entries] AS tags, [entry.value FOR entry IN entries] AS readings"

NORMALIZED_SNAPSHOTS = (
    f"SELECT seq, instance_id, ts, ts_defaulted, {_AS_LISTS} FROM ({SNAPSHOTS})"
)

MEASURED_ENTRIES = f"""
    list_sort([entry FOR entry IN [{expand_template("{'key': '$', 'value': $::DOUBLE}", MEASUREMENTS)}]
               IF isfinite(entry.value)])"""

RECORD_SNAPSHOTS = f"""
    SELECT id, plant_id, ts_text, {_AS_LISTS} FROM (SELECT *, {MEASURED_ENTRIES} AS entries FROM sensor_records)"""

_BOUND_TAG = "coalesce(nullif(binding.tag_name, ''), binding.feature_name)"

LATEST_SNAPSHOT_CHECKS = f"""
    SELECT instance_id, seq,
           CASE WHEN seq IS NULL THEN false WHEN tag_values IS NULL OR feature_bindings IS NULL THEN true
                ELSE list_has_all(map_keys(tag_values), [{_BOUND_TAG} FOR binding IN feature_bindings]) END AS is_valid,
           coalesce({finite_or_null_sql("tag_values[cv_tag]")}, 0) AS latest_value
    FROM controller_configs
    LEFT JOIN (SELECT DISTINCT ON (instance_id) * FROM control_snapshots ORDER BY seq DESC) USING (instance_id)"""


def bind_snapshots_sql(
    snapshots: str, instances: str = ROUTED_INSTANCES, keys: str = "instance_id"
) -> str:
    """Build a query that joins snapshots to instance settings and models and derives ``cv`` and ``inputs``."""
    return f"""
        WITH mapped AS (
            SELECT *, map_from_entries(entries) AS readings
            FROM ({snapshots}) JOIN ({instances}) USING ({keys})),
        found AS (
            SELECT *,
                   [readings[binding.feature_name] FOR binding IN feature_bindings
                    IF binding.kind = 'CV' AND map_contains(readings, binding.feature_name)][1] AS measured,
                   [{{'key': binding.feature_name, 'value': readings[{_BOUND_TAG}]}} FOR binding IN feature_bindings
                    IF map_contains(readings, {_BOUND_TAG})] AS yielded
            FROM mapped),
        named AS (SELECT *, [input.key FOR input IN yielded] AS names FROM found)
        SELECT * EXCLUDE (entries, readings, measured, yielded, names),
               coalesce(measured, target_sp) AS cv, measured IS NULL AS cv_missing,
               cv BETWEEN deadband_lower AND deadband_upper AS in_deadband,
               if(len(yielded) > 0,
                  [list_reverse(yielded)[list_position(list_reverse(names), name)]
                   FOR name, place IN names IF list_position(names, name) = place],
                  entries) AS inputs
        FROM named"""


BOUND_SNAPSHOTS = bind_snapshots_sql(SNAPSHOTS)

CURRENT_CVS = (
    f"SELECT seq, instance_id, cv, cv_missing, in_deadband FROM ({BOUND_SNAPSHOTS})"
)

MODEL_INPUTS = f"""
    SELECT seq, generate_subscripts(inputs, 1)::INTEGER AS feature_no, instance_id,
           unnest(inputs).key AS feature_name, unnest(inputs).value AS feature_value
    FROM ({BOUND_SNAPSHOTS})"""
