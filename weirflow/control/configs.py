"""Controller settings, their defaults, and model routing for each instance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, double, summarize
from weirflow.functions.numeric import finite_or_null, is_finite
from weirflow.operators.joins import lookup_join

INSTANCE_KEYS = ("instance_id",)

# The production model and its challenger.
ROLES = ("formal", "shadow")

# A plant model's input feature names, derived from a config's bindings. The manipulated variable (MV) comes last.
INPUT_LAYOUT = "array_append(array_distinct(feature_bindings.feature_name), 'mv')"

# Maximum number of decisions retained in a controller's history.
HISTORY_SIZE = 1_000

# Default values for settings that a config omits.
DEFAULTS = {
    "mpc_enabled": True,
    "use_shadow_model": False,
    "auto_switch_to_formal": False,
    "sampling_time": 300.0,
    "prediction_horizon": 10,
    "control_horizon": 5,
    "target_sp": 50.0,
    "deadband_lower": 49.5,
    "deadband_upper": 50.5,
    "safety_lower": 45.0,
    "safety_upper": 55.0,
    "mv_physical_lower": 0.0,
    "mv_physical_upper": 100.0,
    "mv_min_change": 1.0,
    "mv_max_change": 10.0,
    "good_threshold": 0.9,
    "normal_threshold": 0.7,
}

# The settings that a decision and its log rows depend on.
DECISION_SETTINGS = (
    "controller_name",
    "feature_bindings",
    "mpc_enabled",
    "prediction_horizon",
    "control_horizon",
    "target_sp",
    "deadband_lower",
    "deadband_upper",
    "safety_lower",
    "safety_upper",
    "mv_physical_lower",
    "mv_physical_upper",
    "mv_max_change",
)


def with_defaults(df: DataFrame) -> DataFrame:
    """Replace null or non-finite values with defaults in the setting columns present in ``df``."""
    if "health_threshold" in df.columns:
        df = df.selectExpr("*", "health_threshold.*").drop("health_threshold")
    fill_exprs = {
        name: (
            f"nvl({finite_or_null(name)}, {double(value)})"
            if isinstance(value, float)
            else f"nvl({name}, {value})"
        )
        for name, value in DEFAULTS.items()
    }
    fill_exprs["controller_name"] = "nvl(controller_name, concat('mpc-', instance_id))"
    fill_exprs["feature_bindings"] = "nvl(feature_bindings, array())"
    fill_exprs["model_used"] = "nvl(model_used, 'SIMPLIFIED')"
    return derive(
        df, {name: sql for name, sql in fill_exprs.items() if name in df.columns}
    )


def with_settings(
    rows: DataFrame, configs: DataFrame, settings: Sequence[str] | None = None
) -> DataFrame:
    """Join each row with some or all of its instance's settings. Instances without a config get the defaults."""
    settings_df = (
        configs if settings is None else configs.select(*INSTANCE_KEYS, *settings)
    )
    return with_defaults(lookup_join(rows, settings_df, INSTANCE_KEYS, "left"))


def all_instances(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the settings of every instance that has a config or a snapshot, with an ``is_configured`` flag."""
    instances = derive(configs, is_configured="true").join(
        snapshots.select(*INSTANCE_KEYS).distinct(), "instance_id", "full"
    )
    return with_defaults(derive(instances, is_configured="is_configured IS NOT NULL"))


def with_model_slots(configs: DataFrame, bundles: DataFrame) -> DataFrame:
    """Add ``<role>_path`` and ``<role>_model`` for both roles; null unless the config references a complete bundle.

    A bundle that records its training inputs is loaded only if the config's bindings still match those inputs.
    """
    layout_columns = [
        name
        for name in ("layout", "trained.feature_names")
        if name.partition(".")[0] in bundles.columns
    ]
    required_inputs = f"coalesce({', '.join([*layout_columns, 'NULL'])})"
    loadable_bundles = derive(
        bundles.where("is_complete AND model_path != ''"), _needs=required_inputs
    )
    for role in ROLES:
        slots = loadable_bundles.selectExpr(
            f"model_path AS {role}_path", f"get(targets, 0) AS {role}_model", "_needs"
        )
        join_condition = F.expr(
            f"{role}_model_path = {role}_path AND (_needs IS NULL OR _needs <=> {INPUT_LAYOUT})"
        )
        configs = configs.join(slots, join_condition, "left").drop("_needs")
    return configs


def route_to_model(slots: DataFrame, use_shadow: str = "use_shadow_model") -> DataFrame:
    """Add ``model``, ``model_path`` and ``model_used`` from the selected slot, never falling back to the other slot."""
    routed_df = derive(
        slots,
        model_path=f"IF({use_shadow}, shadow_path, formal_path)",
        model=f"IF({use_shadow}, shadow_model, formal_model)",
    )
    return derive(
        routed_df,
        model_used=f"IF(model_path IS NULL, 'SIMPLIFIED', IF({use_shadow}, 'SHADOW', 'FORMAL'))",
    )


def controllers(
    configs: DataFrame, bundles: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the decision settings and active model for each configured instance."""
    routed_df = route_to_model(with_model_slots(configs, bundles))
    return routed_df.select(
        *INSTANCE_KEYS, *DECISION_SETTINGS, "model_used", "model_path", "model", *also
    )


def latest_logged_state(control_log: DataFrame) -> DataFrame:
    """Return the latest finite MV value as ``last_mv``, and the ``history_count``, for each instance in the log."""
    return summarize(
        control_log,
        INSTANCE_KEYS,
        last_mv=f"max_by(mv_value, IF({is_finite('mv_value')}, struct(ts, id), NULL))",
        history_count=f"int(least(count(*), {HISTORY_SIZE}))",
    )


def with_last_setting(instances: DataFrame, control_log: DataFrame) -> DataFrame:
    """Add the logged ``last_mv`` to ``instances`` (one row each), defaulting to the set point if none is logged."""
    joined_df = instances.join(latest_logged_state(control_log), "instance_id", "left")
    return derive(
        joined_df,
        last_mv="nvl(last_mv, target_sp)",
        history_count="nvl(history_count, 0)",
    )
