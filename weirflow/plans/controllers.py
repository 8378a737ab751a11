"""Jobs for controller configs, model slots and model inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirflow.control import commands, configs, governance, history, plant_models
from weirflow.control.bindings import check_latest_snapshots, with_cv, with_inputs
from weirflow.control.configs import INSTANCE_KEYS
from weirflow.functions.expressions import summarize
from weirflow.operators.snapshots import (
    snapshots_to_arrays,
    deduplicate_snapshots,
    pack_snapshots,
)
from weirflow.schemas import MEASUREMENTS
from weirflow.sources.folders import Folder
from weirflow.sources.stores import VersionedTable, resolve_output_folder
from weirflow.sources.tables import read_table

__all__ = [
    "effective_configs",
    "model_routing",
    "controller_status",
    "config_upsert",
    "config_patch_merge",
    "promote_shadow",
    "config_history",
    "normalize_snapshots",
    "wide_to_snapshots",
    "validate_latest_snapshot",
    "current_cv",
    "control_features",
]


@dataclass(frozen=True)
class Stores:
    """Config and model locations for the control jobs. By default, only the input tables are read."""

    # The ``out_dir`` of ``config_history``. Its latest versions are used instead of the input config table.
    configs_dir: str | None = None
    # The ``out_dir`` of ``train_control_models`` or ``learned_control_replay``.
    # Model slots reference its bundles the same way as uploaded bundles.
    models_dir: str | None = None
    # The slot (``formal`` or ``shadow``) that each instance's trained bundle is loaded into automatically.
    trained_slot: str | None = None
    # A model slot table written by ``promote_shadow`` or ``retrain_and_promote``. Overrides the configured paths.
    slots_dir: str | None = None

    def versions(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(
            Folder(spark, self.configs_dir) / "config_versions"
        ).read()

    def bundles(self, spark: SparkSession, data_dir: str) -> DataFrame:
        uploads = read_table(spark, data_dir, "model_bundles")
        if self.models_dir is None:
            return uploads
        trained = self._trained(spark)
        return uploads.join(trained, "model_path", "left_anti").unionByName(
            trained, allowMissingColumns=True
        )

    def controllers(self, spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
        """Return the settings and active model of each configured instance."""
        if self.configs_dir is None:
            configs_df = read_table(spark, data_dir, "controller_configs")
        else:
            configs_df = history.current_configs(self.versions(spark))
        if self.slots_dir:
            configs_df = governance.update_model_paths(
                configs_df, VersionedTable(Folder(spark, self.slots_dir)).read()
            )
        if self.trained_slot:
            configs_df = plant_models.load_into_slot(
                configs_df, self._trained(spark), self.trained_slot
            )
        return configs.controllers(configs_df, self.bundles(spark, data_dir), also)

    def _trained(self, spark: SparkSession) -> DataFrame:
        return VersionedTable(Folder(spark, self.models_dir) / "bundles").read()


def _load_all_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    configs_df = read_table(spark, data_dir, "controller_configs")
    return configs.all_instances(
        configs_df, read_table(spark, data_dir, "control_snapshots")
    )


def _load_snapshots_with_settings(
    spark: SparkSession, data_dir: str, *settings: str
) -> DataFrame:
    snapshots = deduplicate_snapshots(read_table(spark, data_dir, "control_snapshots"))
    return configs.with_settings(
        snapshots, read_table(spark, data_dir, "controller_configs"), settings
    )


def effective_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective settings, with defaults applied, of every instance that has a config or snapshots."""
    return _load_all_instances(spark, data_dir).selectExpr(
        *INSTANCE_KEYS,
        "is_configured",
        "controller_name",
        *configs.DEFAULTS,
        "size(feature_bindings) AS n_bindings",
    )


def model_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's formal and shadow models and which one is active, if any."""
    slots = configs.with_model_slots(
        _load_all_instances(spark, data_dir),
        read_table(spark, data_dir, "model_bundles"),
    )
    return configs.route_to_model(slots).select(
        *INSTANCE_KEYS, "formal_path", "shadow_path", "model_used", "model_path"
    )


def controller_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each controller's last manipulated variable (MV) value, history size and loaded models."""
    slots = configs.with_model_slots(
        _load_all_instances(spark, data_dir),
        read_table(spark, data_dir, "model_bundles"),
    )
    return configs.with_last_setting(
        slots, read_table(spark, data_dir, "control_log")
    ).selectExpr(
        *INSTANCE_KEYS,
        "controller_name",
        "'RUNNING' AS status",
        "last_mv",
        "history_count",
        "formal_path IS NOT NULL AS has_formal",
        "formal_path",
        "shadow_path IS NOT NULL AS has_shadow",
        "shadow_path",
    )


def config_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert configs from ``SAVE`` commands into the config store and return the persisted table."""
    commands_df = read_table(spark, data_dir, "controller_commands")
    output_folder = resolve_output_folder(spark, out_dir, "config_store")
    VersionedTable(output_folder / "quarantine").write(
        commands.malformed_commands(commands_df, "SAVE")
    )
    initial = commands.to_store_rows(read_table(spark, data_dir, "controller_configs"))
    store = VersionedTable(output_folder / "configs").upsert(
        commands.saved_configs(commands_df), INSTANCE_KEYS, initial
    )
    return store.select(
        *INSTANCE_KEYS,
        "command_id",
        "controller_name",
        "target_sp",
        "created_at",
        "updated_at",
        "is_active",
    )


def config_patch_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply ``PATCH`` commands and write the merged configs, creating any missing controllers."""
    commands_df = read_table(spark, data_dir, "controller_commands")
    output_folder = resolve_output_folder(spark, out_dir, "patched_configs")
    VersionedTable(output_folder / "quarantine").write(
        commands.malformed_commands(commands_df, "PATCH")
    )
    merged = commands.apply_patches(
        read_table(spark, data_dir, "controller_configs"), commands_df
    )
    written = VersionedTable(output_folder / "configs").write(merged)
    return written.select(
        *INSTANCE_KEYS,
        "n_patches",
        "controller_name",
        "target_sp",
        "deadband_lower",
        "deadband_upper",
        "mpc_enabled",
        "mv_max_change",
        "shadow_model_path",
        "health_threshold.*",
    )


def promote_shadow(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply ``PROMOTE`` commands to the model slot table and report each instance's outcome."""
    configs_df = read_table(spark, data_dir, "controller_configs")
    slots = configs.with_model_slots(
        configs_df, read_table(spark, data_dir, "model_bundles")
    )
    commands_df = read_table(spark, data_dir, "controller_commands").where(
        "verb = 'PROMOTE'"
    )
    command_counts = summarize(
        commands_df, INSTANCE_KEYS, n_commands="count(DISTINCT command_id)"
    )
    promoted = governance.promote(
        slots.join(command_counts, "instance_id", "left").fillna({"n_commands": 0}),
        "n_commands > 0",
    )

    slot_updates = governance.unpivot_slots(promoted.where("outcome = 'PROMOTED'"))
    table = VersionedTable(resolve_output_folder(spark, out_dir, "model_slots"))
    table.upsert(
        slot_updates, [*INSTANCE_KEYS, "role"], initial=governance.unpivot_slots(slots)
    )
    return promoted.select(
        *INSTANCE_KEYS, "n_commands", "outcome", "formal_path", "shadow_path"
    )


def config_history(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay saves, patches and promotions in time order, recording each version's validity period (SCD Type 2).

    Full configs are written to ``config_versions`` under ``out_dir``, and commands that produced no version to
    ``refused_commands``. A shadow slot may also reference a plant model saved in ``models_dir``.
    """
    configs_df, commands_df = (
        read_table(spark, data_dir, name)
        for name in ("controller_configs", "controller_commands")
    )
    versions, rejected = history.apply_commands(
        configs_df, commands_df, Stores(models_dir=models_dir).bundles(spark, data_dir)
    )
    output_folder = resolve_output_folder(spark, out_dir, "config_history")
    VersionedTable(output_folder / "refused_commands").write(rejected)
    version_columns = ("version_no", "command_id", "verb", "valid_from", "valid_to")
    limit_columns = (
        f"{name}_{bound}"
        for name in ("deadband", "safety", "mv_physical")
        for bound in ("lower", "upper")
    )
    setting_columns = (
        "controller_name",
        "mpc_enabled",
        "target_sp",
        *limit_columns,
        "mv_max_change",
        "use_shadow_model",
    )
    model_columns = ("formal_model_path", "shadow_model_path", "health_threshold.*")
    n_bindings = "nvl(array_size(feature_bindings), 0) AS n_bindings"
    written = VersionedTable(output_folder / "config_versions").write(versions)
    return written.selectExpr(
        *INSTANCE_KEYS, *version_columns, *setting_columns, *model_columns, n_bindings
    )


def normalize_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate control snapshots, fill missing timestamps and return finite values as arrays sorted by tag."""
    snapshots = snapshots_to_arrays(
        deduplicate_snapshots(read_table(spark, data_dir, "control_snapshots"))
    )
    return snapshots.select(
        "seq", *INSTANCE_KEYS, "ts", "ts_defaulted", "tags", "readings"
    )


def wide_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert wide sensor records to the tag and reading arrays that controllers expect."""
    return snapshots_to_arrays(
        pack_snapshots(read_table(spark, data_dir, "sensor_records"), MEASUREMENTS)
    )


def validate_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each controller's latest snapshot for required tags and return its latest CV reading."""
    configs_df = read_table(spark, data_dir, "controller_configs")
    return check_latest_snapshots(
        configs_df, read_table(spark, data_dir, "control_snapshots")
    )


def current_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's controlled variable (CV) and whether it is within the deadband."""
    snapshots = _load_snapshots_with_settings(
        spark,
        data_dir,
        "feature_bindings",
        "target_sp",
        "deadband_lower",
        "deadband_upper",
    )
    return with_cv(snapshots).select(
        "seq", *INSTANCE_KEYS, "cv", "cv_missing", "in_deadband"
    )


def control_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's model inputs, numbered in the order of its controller's feature bindings."""
    snapshots = with_inputs(
        _load_snapshots_with_settings(spark, data_dir, "feature_bindings")
    )
    exploded = snapshots.selectExpr(
        "seq", *INSTANCE_KEYS, "posexplode_outer(inputs) AS (place, input)"
    ).dropna(subset="place")
    return exploded.selectExpr(
        "seq", "place + 1 AS feature_no", *INSTANCE_KEYS, "input.*"
    )
