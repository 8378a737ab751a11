"""Commands that change controller configs: ``SAVE`` replaces a whole config and ``PATCH`` updates selected keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from weirflow.control.configs import INSTANCE_KEYS
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.json_values import (
    as_boolean,
    as_integer,
    as_number,
    as_string,
    get_member,
    object_schema,
    parse_document,
)
from weirflow.operators.ranking import deduplicate, latest_row

_FieldParser = Callable[[str], str]


def _struct_parser(field_specs: Mapping[str, tuple[str, _FieldParser]]) -> _FieldParser:
    def parse(value: str) -> str:
        fields = ", ".join(
            f"{parser(get_member(value, key))} AS {name}"
            for key, (name, parser) in field_specs.items()
        )
        return f"IF(startswith(schema_of_variant({value}), 'OBJECT'), struct({fields}), NULL)"

    return parse


def _parse_bindings(value: str) -> str:
    kind, feature, tag, physical_tag = (
        as_string(get_member("item", key))
        for key in ("type", "featureName", "tagName", "physicalTag")
    )
    binding = f"struct({kind} AS kind, {feature} AS feature_name, nvl({physical_tag}, {tag}) AS tag_name)"
    bindings = f"transform(try_cast({value} AS ARRAY<VARIANT>), item -> {binding})"
    return f"filter({bindings}, binding -> binding.kind IS NOT NULL AND binding.feature_name IS NOT NULL)"


# Map each JSON key to its column name and parser, for the nested rules and the top-level config.
_RETRAIN_KEYS = {
    "metricType": ("metric_type", as_string),
    "operator": ("comparator", as_string),
    "threshold": ("threshold", as_number),
    "consecutiveCount": ("consecutive_count", as_integer),
}
_SWITCH_KEYS = {
    "observationPeriod": ("observation_period", as_integer),
    "minValidSamples": ("min_valid_samples", as_integer),
    "rmseImprovementThreshold": ("rmse_improvement_threshold", as_number),
    "consecutiveSatisfyCount": ("consecutive_satisfy_count", as_integer),
}
_HEALTH_KEYS = {
    "goodThreshold": ("good_threshold", as_number),
    "normalThreshold": ("normal_threshold", as_number),
}
CONFIG_KEYS = {
    "controllerName": ("controller_name", as_string),
    "plantId": ("plant_id", lambda value: as_integer(value, "BIGINT")),
    "instanceName": ("instance_name", as_string),
    "status": ("status", as_string),
    "predictDuration": ("predict_duration", as_number),
    "featureBindings": ("feature_bindings", _parse_bindings),
    "mpcEnabled": ("mpc_enabled", as_boolean),
    "cvTag": ("cv_tag", as_string),
    "mvTag": ("mv_tag", as_string),
    "samplingTime": ("sampling_time", as_number),
    "predictionHorizon": ("prediction_horizon", as_integer),
    "controlHorizon": ("control_horizon", as_integer),
    "targetSP": ("target_sp", as_number),
    "deadbandLower": ("deadband_lower", as_number),
    "deadbandUpper": ("deadband_upper", as_number),
    "safetyLower": ("safety_lower", as_number),
    "safetyUpper": ("safety_upper", as_number),
    "mvPhysicalLower": ("mv_physical_lower", as_number),
    "mvPhysicalUpper": ("mv_physical_upper", as_number),
    "mvMinChange": ("mv_min_change", as_number),
    "mvMaxChange": ("mv_max_change", as_number),
    "formalModelPath": ("formal_model_path", as_string),
    "shadowModelPath": ("shadow_model_path", as_string),
    "useShadowModel": ("use_shadow_model", as_boolean),
    "autoRetrainCondition": ("auto_retrain", _struct_parser(_RETRAIN_KEYS)),
    "autoSwitchToFormal": ("auto_switch_to_formal", as_boolean),
    "autoSwitchConfig": ("auto_switch", _struct_parser(_SWITCH_KEYS)),
    "healthThresholdConfig": ("health_threshold", _struct_parser(_HEALTH_KEYS)),
}
CONFIG_FIELDS = [name for name, _ in CONFIG_KEYS.values()]

_PARSED_CONFIG = parse_document("config_json", object_schema(CONFIG_KEYS))
IS_WELL_FORMED = (
    f"{parse_document('config_json', object_schema(['instanceId']))} IS NOT NULL"
)


def to_store_rows(configs: DataFrame) -> DataFrame:
    """Convert configs to the store schema by adding null columns for the last applied command and last saved JSON."""
    return derive(configs, command_id="bigint(NULL)", config_json="string(NULL)")


def malformed_commands(commands: DataFrame, verb: str) -> DataFrame:
    """Return the commands with the given verb whose config is not a well-formed JSON object."""
    return deduplicate(
        commands.where(commands.verb == verb).where(f"NOT ({IS_WELL_FORMED})"),
        "command_id",
    )


def saved_configs(commands: DataFrame) -> DataFrame:
    """Build a store row from each instance's latest well-formed ``SAVE``, fully replacing any earlier config."""
    latest_saves = latest_row(
        commands.where(f"verb = 'SAVE' AND {IS_WELL_FORMED}"),
        INSTANCE_KEYS,
        ["command_id"],
    )
    field_exprs = {
        name: parser(f"_config.{key}") for key, (name, parser) in CONFIG_KEYS.items()
    }
    configs = derive(
        derive(latest_saves, _config=_PARSED_CONFIG),
        field_exprs,
        is_active="true",
        created_at="received_at",
        updated_at="received_at",
    )
    return configs.drop("_config", "verb", "received_at")


def with_field_updates(commands: DataFrame) -> DataFrame:
    """Add ``_<field>`` for each field: a struct holding the new ``value``, or null if the command does not set it."""
    update_exprs = {
        f"_{name}": f"""IF(verb = 'SAVE' OR verb = 'PATCH' AND _config.{key} IS NOT NULL,
                           struct({parser(f'_config.{key}')} AS value), NULL)"""
        for key, (name, parser) in CONFIG_KEYS.items()
    }
    return derive(derive(commands, _config=_PARSED_CONFIG), update_exprs).drop(
        "_config"
    )


def apply_patches(configs: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply all well-formed ``PATCH`` commands to the configs and count them in ``n_patches``.

    A key present in a patch overwrites the whole field, even with null. Each field therefore takes its value from
    the latest patch that sets it, so an instance's patches are merged in one aggregation rather than sequentially.
    """
    patches = deduplicate(
        commands.where(f"verb = 'PATCH' AND {IS_WELL_FORMED}"), "command_id"
    )
    updates = summarize(
        with_field_updates(patches),
        INSTANCE_KEYS,
        {
            f"_{name}": f"max_by(_{name}, IF(_{name} IS NULL, NULL, command_id))"
            for name in CONFIG_FIELDS
        },
        n_patches="count(*)",
        _first_at="min_by(received_at, command_id)",
        _last_at="max_by(received_at, command_id)",
    )
    merged_df = derive(
        configs.join(updates, "instance_id", "full"),
        {name: f"IF(_{name} IS NULL, {name}, _{name}.value)" for name in CONFIG_FIELDS},
        n_patches="nvl(n_patches, 0)",
        is_active="IF(created_at IS NULL, true, is_active)",
        created_at="nvl(created_at, _first_at)",
        updated_at="nvl(_last_at, updated_at)",
    )
    return merged_df.select(*configs.columns, "n_patches")
