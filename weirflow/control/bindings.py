"""Extract a controller's inputs from a snapshot using its feature bindings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirflow.control.configs import INSTANCE_KEYS
from weirflow.functions.control import in_deadband
from weirflow.functions.expressions import derive
from weirflow.functions.numeric import finite_or_null
from weirflow.operators.ranking import latest_row

_BOUND_TAG = "IF(binding.tag_name != '', binding.tag_name, binding.feature_name)"


def with_cv(rows: DataFrame) -> DataFrame:
    """Add ``cv``, ``cv_missing`` and ``in_deadband`` to normalized snapshots joined with their settings.

    The value comes from the first CV binding whose feature name is in the snapshot. If there is none, the CV
    defaults to its set point.
    """
    readings_expr = "transform(feature_bindings, binding -> IF(binding.kind = 'CV', tag_values[binding.feature_name], NULL))"
    measured_df = derive(rows, _measured=f"get(array_compact({readings_expr}), 0)")
    filled_df = derive(
        measured_df, cv="nvl(_measured, target_sp)", cv_missing="_measured IS NULL"
    )
    return derive(filled_df, in_deadband=in_deadband("cv")).drop("_measured")


def with_inputs(rows: DataFrame) -> DataFrame:
    """Add the model ``inputs`` (an array of ``feature_name``/``feature_value`` structs) and ``is_fully_bound``.

    Inputs follow binding order and skip missing tags. A duplicate feature name keeps its first position and
    its last value. If no binding matches, all snapshot values are used, sorted by tag.
    """
    input_struct = f"struct(binding.feature_name AS feature_name, tag_values[{_BOUND_TAG}] AS feature_value)"
    bound_inputs = f"filter(transform(feature_bindings, binding -> {input_struct}), input -> input.feature_value IS NOT NULL)"
    last_input_for_name = (
        "element_at(filter(_bound, input -> input.feature_name = name), -1)"
    )
    distinct_names = "array_distinct(_bound.feature_name)"
    deduplicated_inputs = f"IF(size({distinct_names}) = size(_bound), _bound, transform({distinct_names}, name -> {last_input_for_name}))"
    fallback_inputs = """transform(sort_array(map_entries(tag_values)),
                          entry -> struct(entry.key AS feature_name, entry.value AS feature_value))"""
    unbound_names = "array_except(feature_bindings.feature_name, _bound.feature_name)"
    return derive(
        derive(rows, _bound=bound_inputs),
        inputs=f"IF(size(_bound) > 0, {deduplicated_inputs}, {fallback_inputs})",
        is_fully_bound=f"size(_bound) > 0 AND size({unbound_names}) = 0",
    ).drop("_bound")


def check_latest_snapshots(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each config, return whether the instance's latest raw snapshot has every bound tag, and its CV tag value."""
    latest_snapshots = latest_row(
        snapshots.select(*INSTANCE_KEYS, "seq", "tag_values"), INSTANCE_KEYS, ["seq"]
    )
    has_all_tags = f"forall(feature_bindings, binding -> map_contains_key(tag_values, {_BOUND_TAG}))"
    return configs.join(latest_snapshots, "instance_id", "left").selectExpr(
        "instance_id",
        "seq",
        f"seq IS NOT NULL AND nvl({has_all_tags}, true) AS is_valid",
        f"nvl({finite_or_null('tag_values[cv_tag]')}, 0D) AS latest_value",
    )
