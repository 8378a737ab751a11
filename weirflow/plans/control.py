"""Jobs that recommend actuator settings, replay controllers and log their decisions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirflow.control import configs, history, logs, optimizer
from weirflow.control.calls import DEFAULT_BUCKET_SECONDS, answer_calls
from weirflow.control.configs import DECISION_SETTINGS, INSTANCE_KEYS
from weirflow.control.decisions import DECISION, decide, fail_where
from weirflow.control.live import decide_on_arrival
from weirflow.control.replay import replay, summarize_replay
from weirflow.functions.expressions import derive
from weirflow.operators.joins import lookup_join
from weirflow.operators.ranking import latest_row
from weirflow.operators.resampling import last_bucket
from weirflow.operators.series import Series
from weirflow.operators.snapshots import (
    deduplicate_snapshots,
    normalize,
    pack_snapshots,
    snapshot_series,
)
from weirflow.plans.controllers import Stores, config_history
from weirflow.plans.ingest import REPORT_END, REPORT_START
from weirflow.plans.inputs import PLANT_KEY
from weirflow.schemas import MEASUREMENTS
from weirflow.sources.requests import TagRequest, select_range
from weirflow.sources.stores import VersionedTable, resolve_output_folder
from weirflow.sources.tables import read_table
from weirflow.workspace import checkpoint

__all__ = [
    "score_formal_shadow",
    "mpc_optimize",
    "mpc_optimize_horizon",
    "control_step",
    "control_from_sensor_query",
    "answer_control_requests",
    "control_replay",
    "control_with_commands",
    "proportional_replay",
    "shadow_what_if",
    "control_log_append",
    "performance_log_append",
]

_BEST_CANDIDATE_COLUMNS = (
    "seq",
    *INSTANCE_KEYS,
    "n_valid",
    "candidate_no",
    "proposal",
    "predicted_cv",
    "cost",
)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_snapshots(read_table(spark, data_dir, "control_snapshots"))


def _read_snapshot_series(spark: SparkSession, data_dir: str) -> Series:
    return snapshot_series(read_table(spark, data_dir, "control_snapshots"))


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    configs_df = configs.with_defaults(
        read_table(spark, data_dir, "controller_configs")
    )
    slots_df = configs.with_model_slots(
        configs_df, read_table(spark, data_dir, "model_bundles")
    )
    return slots_df.select(
        *INSTANCE_KEYS,
        *DECISION_SETTINGS,
        "formal_path",
        "formal_model",
        "shadow_path",
        "shadow_model",
    )


def _load_model_driven_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots of model-driven instances, with predictions and the last logged setting."""
    controllers_df = configs.with_defaults(
        Stores().controllers(spark, data_dir).where("model_path IS NOT NULL")
    )
    controllers_df = configs.with_last_setting(
        controllers_df, read_table(spark, data_dir, "control_log")
    )
    return optimizer.with_predictions(
        lookup_join(_read_snapshots(spark, data_dir), controllers_df, INSTANCE_KEYS)
    )


def score_formal_shadow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate setting of every snapshot with both the formal and the shadow model."""
    slots_df = _slots(spark, data_dir).where(
        "formal_path IS NOT NULL OR shadow_path IS NOT NULL"
    )
    candidates_df = optimizer.with_candidates(
        lookup_join(_read_snapshots(spark, data_dir), slots_df, INSTANCE_KEYS)
    )
    scored_df = derive(
        candidates_df,
        {role: optimizer.linear_predictions(f"{role}_model") for role in configs.ROLES},
    )
    return scored_df.selectExpr(
        "*", "posexplode_outer(candidates) AS (candidate_no, candidate_mv)"
    ).selectExpr(
        "seq",
        "candidate_no",
        *INSTANCE_KEYS,
        "candidate_mv",
        *(f"{role}[candidate_no] AS {role}_cv" for role in configs.ROLES),
    )


def mpc_optimize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-cost candidate setting for each snapshot of a model-driven controller, before limits apply."""
    return optimizer.with_best_candidate(
        _load_model_driven_snapshots(spark, data_dir)
    ).select(*_BEST_CANDIDATE_COLUMNS)


def mpc_optimize_horizon(
    spark: SparkSession,
    data_dir: str,
    *,
    plant_model: optimizer.PlantModel | None = None,
) -> DataFrame:
    """Run ``mpc_optimize`` over the trajectory predicted by a plant model, by default a first-order lag."""
    snapshots_df = _load_model_driven_snapshots(spark, data_dir)
    return optimizer.best_over_horizon(
        snapshots_df,
        ["seq", *INSTANCE_KEYS],
        plant_model or optimizer.first_order_lag(),
    )


def control_step(
    spark: SparkSession, data_dir: str, *, stores: Stores = Stores()
) -> DataFrame:
    """Compute each reporting instance's next actuator setting from its latest snapshot and its control log."""
    latest_df = normalize(
        latest_row(
            read_table(spark, data_dir, "control_snapshots"), INSTANCE_KEYS, ["seq"]
        )
    )
    joined_df = configs.with_defaults(
        latest_df.join(stores.controllers(spark, data_dir), "instance_id", "left")
    )
    joined_df = configs.with_last_setting(
        joined_df, read_table(spark, data_dir, "control_log")
    )
    return decide(
        optimizer.with_predictions(joined_df, stores.bundles(spark, data_dir))
    ).select(*INSTANCE_KEYS, "seq", *DECISION)


def _load_configured_controllers(
    spark: SparkSession, data_dir: str, stores: Stores
) -> DataFrame:
    """Load every configured instance with its plant, settings, model and last logged setting."""
    controllers_df = configs.with_defaults(
        stores.controllers(spark, data_dir, *PLANT_KEY)
    )
    return configs.with_last_setting(
        controllers_df, read_table(spark, data_dir, "control_log")
    )


def control_from_sensor_query(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = REPORT_START,
    end: datetime = REPORT_END,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    stores: Stores = Stores(),
) -> DataFrame:
    """Compute each configured controller's next setting from the last bucket of its plant's sensor records."""
    request = TagRequest(MEASUREMENTS, "", start, end)
    records_df = select_range(
        read_table(spark, data_dir, "sensor_records"), request, PLANT_KEY
    )
    snapshots_df = pack_snapshots(
        last_bucket(records_df, PLANT_KEY, MEASUREMENTS, bucket_seconds), MEASUREMENTS
    )
    joined_df = lookup_join(
        _load_configured_controllers(spark, data_dir, stores),
        snapshots_df,
        PLANT_KEY,
        "left",
    )
    decisions_df = decide(
        optimizer.with_predictions(joined_df, stores.bundles(spark, data_dir))
    )
    return fail_where(decisions_df, "ts IS NULL").select(
        *INSTANCE_KEYS, "ts", *DECISION
    )


def answer_control_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    calls: DataFrame | None = None,
    stores: Stores = Stores(),
) -> DataFrame:
    """Compute a decision for each control call from the last bucket of its requested tags, range and interval.

    ``calls`` defaults to the ``control_calls`` table. It needs a ``request_id`` and the columns listed in ``answer_calls``.
    """
    calls = (
        spark.read.parquet(f"{data_dir}/control_calls.parquet")
        if calls is None
        else calls
    )
    records_df = read_table(spark, data_dir, "sensor_records")
    bundles = stores.bundles(spark, data_dir)
    responses_df = answer_calls(
        calls,
        _load_configured_controllers(spark, data_dir, stores),
        records_df,
        bundles,
    )
    return responses_df.select(
        "request_id", *INSTANCE_KEYS, "outcome", "ts", "n_records", *DECISION
    )


def control_replay(
    spark: SparkSession, data_dir: str, *, stores: Stores = Stores()
) -> DataFrame:
    """Backtest every controller on its recorded snapshots. The plant's response is not simulated."""
    series = _read_snapshot_series(spark, data_dir).transform(
        configs.with_settings, stores.controllers(spark, data_dir)
    )
    replayed_series = replay(
        series.transform(optimizer.with_predictions, stores.bundles(spark, data_dir))
    )
    return replayed_series.rows.select(
        "seq", *INSTANCE_KEYS, "ts", "last_mv", *DECISION
    )


def control_with_commands(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute a decision for each snapshot using the config version and models in effect when it arrived.

    Commands are first applied to the store in ``out_dir`` by ``config_history``. Each instance's last setting and model
    slots are written to the ``status`` table there. Slots may also reference plant models saved in ``models_dir``.
    """
    output_folder = resolve_output_folder(spark, out_dir, "commanded_control")
    config_history(spark, data_dir, models_dir=models_dir, out_dir=output_folder.path)
    stores = Stores(output_folder.path, models_dir)
    snapshots_df = read_table(spark, data_dir, "control_snapshots")
    decisions_df = history.decide_by_version(
        snapshots_df, stores.versions(spark), stores.bundles(spark, data_dir)
    )
    VersionedTable(output_folder / "status").write(history.latest_status(decisions_df))
    return decisions_df.select(
        "seq",
        *INSTANCE_KEYS,
        "ts",
        "version_no",
        "target_sp",
        "last_mv",
        *DECISION,
        *history.SLOT_COLUMNS,
    )


def proportional_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``control_replay`` with proportional control only, as a baseline for the models."""
    configs_df = read_table(spark, data_dir, "controller_configs")
    series = _read_snapshot_series(spark, data_dir).transform(
        configs.with_settings, configs_df, DECISION_SETTINGS
    )
    no_model_exprs = {
        "model_used": "'SIMPLIFIED'",
        "predictions": "CAST(NULL AS ARRAY<DOUBLE>)",
    }
    replayed_series = replay(
        series.transform(optimizer.with_candidates).derive(no_model_exprs)
    )
    return replayed_series.rows.select(
        "seq",
        *INSTANCE_KEYS,
        "ts",
        "last_mv",
        "cv",
        "mv_value",
        "control_status",
        "health_score",
    )


def shadow_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest results under the formal and the shadow model for each controller that has both."""
    dual_model_df = _slots(spark, data_dir).where(
        "formal_path IS NOT NULL AND shadow_path IS NOT NULL"
    )
    routed_df = configs.route_to_model(
        derive(dual_model_df, _shadow="explode(array(false, true))"), "_shadow"
    )
    variants_df = routed_df.selectExpr(
        *INSTANCE_KEYS,
        "model_used AS model_role",
        *DECISION_SETTINGS,
        "model_used",
        "model",
    )
    per_role_series = replace(
        _read_snapshot_series(spark, data_dir), keys=(*INSTANCE_KEYS, "model_role")
    )
    scored_series = per_role_series.transform(
        lookup_join, variants_df, INSTANCE_KEYS
    ).transform(optimizer.with_predictions)
    return summarize_replay(replay(scored_series))


def _append_decisions(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None
) -> DataFrame:
    """Compute decisions for all snapshots in arrival order, append them to the log, and read them back."""
    log = logs.DecisionLog(resolve_output_folder(spark, out_dir, "logs"), name)
    log.import_rows(read_table(spark, data_dir, name))
    snapshots_df = read_table(spark, data_dir, "control_snapshots")
    log.append(
        checkpoint(
            decide_on_arrival(snapshots_df, Stores().controllers(spark, data_dir))
        )
    )
    return log.read().where("seq IS NOT NULL")


def control_log_append(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the accepted decisions of enabled controllers to the stored control log, and return them."""
    appended_df = logs.decode_control_extras(
        _append_decisions(spark, data_dir, "control_log", out_dir)
    )
    return appended_df.selectExpr("seq", "* EXCEPT (seq, id, extra_info, log_date)")


def performance_log_append(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append every accepted decision's prediction error to the stored performance log, and return the rows."""
    appended_df = logs.decode_performance_extras(
        _append_decisions(spark, data_dir, "performance_log", out_dir)
    )
    return appended_df.selectExpr("seq", "* EXCEPT (seq, id, extra_info, log_date)")
