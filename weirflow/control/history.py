"""Build controller config history from commands, and replay snapshots against the version in effect at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.control.commands import CONFIG_FIELDS, IS_WELL_FORMED, with_field_updates
from weirflow.control.configs import (
    INSTANCE_KEYS,
    ROLES,
    controllers,
    with_defaults,
    with_model_slots,
)
from weirflow.control.optimizer import with_predictions
from weirflow.control.replay import replay
from weirflow.functions.control import IS_ACCEPTED
from weirflow.functions.expressions import derive, summarize
from weirflow.operators.as_of import as_of_join
from weirflow.operators.joins import lookup_join
from weirflow.operators.ranking import deduplicate, latest_row
from weirflow.operators.series import Series, number_rows
from weirflow.operators.snapshots import snapshot_series
from weirflow.operators.window_functions import PreviousNonNull, Lead, SumBefore
from weirflow.operators.windows import add_windows
from weirflow.workspace import checkpoint

PATH_COLUMNS = tuple(f"{role}_path" for role in ROLES)
SLOT_COLUMNS = tuple(
    f"{role}_{suffix}" for role in ROLES for suffix in ("path", "loaded_at")
)

_COMMAND_COLUMNS = (*INSTANCE_KEYS, "command_id", "verb", "received_at")
# Both columns are null for the stored config, so it sorts first.
_ORDER_COLUMNS = ("received_at", "command_id")


def apply_commands(
    configs: DataFrame, commands: DataFrame, bundles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply commands to configs, returning all config versions and the rejected commands with their ``reason``.

    Version 0 is the stored config. Each field is forward-filled from the last command that set it, so the versions
    come from one scan rather than a loop over commands. A promotion never changes the shadow slot, so the same scan
    can validate it. Only the formal slot needs a second scan.
    """
    reason = f"""CASE WHEN verb = 'PROMOTE' THEN NULL
                      WHEN verb NOT IN ('SAVE', 'PATCH') THEN 'UNKNOWN_VERB'
                      WHEN NOT ({IS_WELL_FORMED}) THEN 'UNREADABLE' END"""
    validated = checkpoint(derive(deduplicate(commands, "command_id"), reason=reason))
    changes = with_field_updates(validated.where("reason IS NULL")).select(
        *_COMMAND_COLUMNS, *(f"_{name}" for name in CONFIG_FIELDS)
    )
    stored = configs.selectExpr(
        *INSTANCE_KEYS,
        *(f"struct({name} AS value) AS _{name}" for name in CONFIG_FIELDS),
    )
    events = number_rows(
        checkpoint(changes.unionByName(stored, allowMissingColumns=True)),
        INSTANCE_KEYS,
        _ORDER_COLUMNS,
    )

    slots = with_model_slots(
        _forward_fill_fields(events, CONFIG_FIELDS).rows.select(
            *_COMMAND_COLUMNS, *CONFIG_FIELDS, "_formal_model_path"
        ),
        bundles,
    )
    slots = checkpoint(
        derive(
            slots,
            reason="IF(verb = 'PROMOTE' AND shadow_path IS NULL, 'NO_SHADOW', NULL)",
        )
    )
    promoted = derive(
        slots.where("reason IS NULL"),
        _formal_model_path="IF(verb = 'PROMOTE', struct(shadow_model_path AS value), _formal_model_path)",
    )
    accepted = _forward_fill_fields(
        number_rows(promoted, INSTANCE_KEYS, _ORDER_COLUMNS), ["formal_model_path"]
    )
    is_command = "int(command_id IS NOT NULL)"
    version_windows = {
        "_earlier_commands": SumBefore(is_command),
        "valid_to": Lead("received_at", 1),
    }
    versions = add_windows(accepted, version_windows).rows.selectExpr(
        *INSTANCE_KEYS,
        f"_earlier_commands + {is_command} AS version_no",
        "command_id",
        "verb",
        "received_at AS valid_from",
        "valid_to",
        *CONFIG_FIELDS,
    )
    validation_results = validated.unionByName(
        slots.select(*_COMMAND_COLUMNS, "reason"), allowMissingColumns=True
    )
    return versions, validation_results.where("reason IS NOT NULL")


def _forward_fill_fields(events: Series, fields: list[str]) -> Series:
    """Fill each field from its latest update at or before each event."""
    previous_updates = {
        f"_earlier_{name}": PreviousNonNull(f"_{name}") for name in fields
    }
    fill_exprs = {name: f"nvl(_{name}, _earlier_{name}).value" for name in fields}
    return (
        add_windows(events, previous_updates).derive(fill_exprs).drop(*previous_updates)
    )


def current_configs(versions: DataFrame) -> DataFrame:
    return versions.where("valid_to IS NULL").select(*INSTANCE_KEYS, *CONFIG_FIELDS)


def replay_by_version(
    snapshots: DataFrame,
    versions: DataFrame,
    bundles: DataFrame,
    order: Sequence[str],
    start_mv: str = "NULL",
) -> DataFrame:
    """Replay raw snapshots in ``order``, using the config and models in effect at each one's arrival time ``ts``."""
    version_starts = versions.selectExpr(
        *INSTANCE_KEYS, "valid_from AS ts", "version_no"
    )
    versioned = checkpoint(
        as_of_join(
            derive(snapshots, ts="received_at"),
            "ts",
            version_starts,
            INSTANCE_KEYS,
            "version_no",
        )
    )
    controller_versions = controllers(
        versions, bundles, also=["version_no", *PATH_COLUMNS]
    )
    series = snapshot_series(versioned, order).transform(
        lookup_join, controller_versions, [*INSTANCE_KEYS, "version_no"], "left"
    )
    replayed = replay(
        series.transform(with_defaults).transform(with_predictions, bundles), start_mv
    )
    return checkpoint(replayed.drop("candidates", "predictions").to_frame())


def decide_by_version(
    snapshots: DataFrame, versions: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Run ``replay_by_version`` in ``seq`` order with no initial state, and add model load times.

    A slot's ``<role>_loaded_at`` is the time of the first decision at which either slot held its bundle.
    """
    decisions = replay_by_version(snapshots, versions, bundles, ["seq"])
    loaded_paths = decisions.selectExpr(
        *INSTANCE_KEYS,
        "ts",
        f"explode(array_compact(array({', '.join(PATH_COLUMNS)}))) AS path",
    )
    load_times = checkpoint(
        summarize(loaded_paths, [*INSTANCE_KEYS, "path"], loaded_at="min(ts)")
    )
    for role, path_column in zip(ROLES, PATH_COLUMNS):
        decisions = lookup_join(
            decisions,
            load_times.toDF(*INSTANCE_KEYS, path_column, f"{role}_loaded_at"),
            [*INSTANCE_KEYS, path_column],
            "left",
        )
    return decisions


def latest_status(decisions: DataFrame) -> DataFrame:
    """Return each instance's setting, model slots and load times after its latest decision."""
    setting_expr = f"IF({IS_ACCEPTED}, mv_value, last_mv) AS last_mv"
    return latest_row(
        decisions.selectExpr(
            *INSTANCE_KEYS, "seq", "version_no", setting_expr, *SLOT_COLUMNS
        ),
        INSTANCE_KEYS,
        ["seq"],
    )
