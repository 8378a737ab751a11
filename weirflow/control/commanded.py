"""Incrementally update controller state from a batch of commands and snapshots.

An instance's *state* holds its config and version number, its populated model slots, its last accepted ``setting``,
and a high-water mark for each stream. Rows at or before that mark are treated as duplicates and skipped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weirflow.control.commands import CONFIG_FIELDS
from weirflow.control.configs import INSTANCE_KEYS, with_model_slots
from weirflow.control.history import PATH_COLUMNS, apply_commands, replay_by_version
from weirflow.functions.control import IS_ACCEPTED
from weirflow.functions.expressions import derive, summarize
from weirflow.operators.joins import lookup_join
from weirflow.schemas import TABLE_SCHEMAS
from weirflow.workspace import checkpoint

_CONFIG_COLUMNS = (*INSTANCE_KEYS, "version_no", *CONFIG_FIELDS)
_WATERMARK_TYPE = "STRUCT<received_at: TIMESTAMP, id: BIGINT>"
_PROGRESS_COLUMN_TYPES = {
    "setting": "DOUBLE",
    "last_snapshot": _WATERMARK_TYPE,
    "last_command": _WATERMARK_TYPE,
}


class StepResult(NamedTuple):
    decisions: DataFrame
    # Rejected commands that created no config version, each with a ``reason``.
    refused: DataFrame
    # Updated state for the input instances and any new ones.
    state: DataFrame


def state_schema() -> str:
    config_schema = StructType.fromDDL(TABLE_SCHEMAS["controller_configs"])
    column_types = {
        name: config_schema[name].dataType.simpleString()
        for name in (*INSTANCE_KEYS, *CONFIG_FIELDS)
    }
    column_types |= (
        {"version_no": "BIGINT"}
        | dict.fromkeys(PATH_COLUMNS, "STRING")
        | _PROGRESS_COLUMN_TYPES
    )
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def initial_state(configs: DataFrame, bundles: DataFrame) -> DataFrame:
    slots = with_model_slots(derive(configs, version_no="0L"), bundles).select(
        *_CONFIG_COLUMNS, *PATH_COLUMNS
    )
    return derive(
        slots,
        {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in _PROGRESS_COLUMN_TYPES.items()
        },
    )


def advance_state(
    state: DataFrame, snapshots: DataFrame, commands: DataFrame, bundles: DataFrame
) -> StepResult:
    """Apply commands and compute snapshot decisions in ``received_at`` order, with commands first on a tie.

    ``state`` must include every known instance that the commands or snapshots reference. It is read more than once.
    """
    snapshots = _filter_after_watermark(
        snapshots,
        "seq",
        state.select(*INSTANCE_KEYS, "last_snapshot", "setting"),
        "last_snapshot",
    )
    commands = checkpoint(
        _filter_after_watermark(
            commands,
            "command_id",
            state.select(*INSTANCE_KEYS, "last_command"),
            "last_command",
        )
    )
    versions, rejected_commands = _build_config_versions(
        state.where("version_no IS NOT NULL").select(*_CONFIG_COLUMNS),
        commands,
        bundles,
    )
    decisions = replay_by_version(
        snapshots, versions, bundles, ["ts", "seq"], start_mv="setting"
    )

    last_accepted_mv = f"max_by(mv_value, IF({IS_ACCEPTED}, last_snapshot, NULL))"
    snapshot_progress = summarize(
        decisions,
        INSTANCE_KEYS,
        _setting=last_accepted_mv,
        _last_snapshot="max(last_snapshot)",
    )
    command_progress = summarize(
        commands, INSTANCE_KEYS, _last_command="max(last_command)"
    )
    joined_df = with_model_slots(versions.where("valid_to IS NULL"), bundles).select(
        *_CONFIG_COLUMNS, *PATH_COLUMNS
    )
    for progress_df in (
        state.select(*INSTANCE_KEYS, *_PROGRESS_COLUMN_TYPES),
        snapshot_progress,
        command_progress,
    ):
        joined_df = joined_df.join(progress_df, "instance_id", "full")
    progress_exprs = (
        f"nvl(_{name}, {name}) AS {name}" for name in _PROGRESS_COLUMN_TYPES
    )
    return StepResult(
        decisions,
        rejected_commands,
        joined_df.selectExpr(*_CONFIG_COLUMNS, *PATH_COLUMNS, *progress_exprs),
    )


def _filter_after_watermark(
    df: DataFrame, id_column: str, watermarks: DataFrame, watermark_column: str
) -> DataFrame:
    """Keep rows after their instance's watermark, and set ``watermark_column`` to each row's own stream position."""
    row_position = f"struct(received_at, {id_column} AS id)"
    return derive(
        lookup_join(df, watermarks, INSTANCE_KEYS, "left").where(
            f"{watermark_column} IS NULL OR {row_position} > {watermark_column}"
        ),
        {watermark_column: row_position},
    )


def _build_config_versions(
    configs: DataFrame, commands: DataFrame, bundles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run ``apply_commands``, continuing the version numbers from those in ``configs``."""
    if commands.isEmpty():
        unchanged_configs = derive(
            configs, valid_from="timestamp(NULL)", valid_to="timestamp(NULL)"
        )
        return unchanged_configs, derive(commands, reason="string(NULL)")
    versions, rejected_commands = apply_commands(configs, commands, bundles)
    versions_with_offset = lookup_join(
        versions,
        configs.selectExpr(*INSTANCE_KEYS, "version_no AS _earlier"),
        INSTANCE_KEYS,
        "left",
    )
    return (
        checkpoint(
            derive(versions_with_offset, version_no="version_no + nvl(_earlier, 0)")
        ),
        rejected_commands,
    )
