"""Streaming jobs for live control, with static or command-driven controllers, and for retraining alerts.

All depend on row order within an instance. Spark's keyed state would send all of a hot instance's rows in a batch to
one task, so each micro-batch uses the batch operators instead, which split long series. State is stored in a change
log, to which each batch appends its updated instances, versioned by batch ID. State is committed last, so a retried
batch sees the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirflow.control import commanded, governance, live
from weirflow.control.configs import INSTANCE_KEYS
from weirflow.control.logs import DecisionLog
from weirflow.functions.expressions import derive, summarize
from weirflow.operators.joins import lookup_join
from weirflow.sources.folders import Folder
from weirflow.sources.stores import ChangeLog, DatePartitionedLog
from weirflow.streaming.batches import start
from weirflow.workspace import checkpoint, run_in_parallel

_DECISION_SCHEMA = """seq BIGINT, instance_id STRING, ts TIMESTAMP, last_mv DOUBLE, cv DOUBLE, mv_value DOUBLE,
               predicted_cv DOUBLE, control_status STRING, health_score DOUBLE, model_used STRING, success BOOLEAN"""


def decision_table(out: Folder) -> DatePartitionedLog:
    """Return the table of all decisions from the control stream, whether accepted or not."""
    return DatePartitionedLog(
        out / "decisions", _DECISION_SCHEMA, sort_by=(*INSTANCE_KEYS, "ts")
    )


def commanded_decision_table(out: Folder) -> DatePartitionedLog:
    """Return the table of command-driven decisions, each with the config version and model slots then in effect."""
    schema = f"{_DECISION_SCHEMA}, version_no BIGINT, target_sp DOUBLE, formal_path STRING, shadow_path STRING"
    return DatePartitionedLog(out / "decisions", schema, sort_by=(*INSTANCE_KEYS, "ts"))


def instance_table(out: Folder) -> ChangeLog:
    """Return the table of each command-driven instance's current config, model slots and setting.

    It can be read while the stream is running.
    """
    return ChangeLog(out / "instances", commanded.state_schema(), INSTANCE_KEYS)


def rejected_command_table(out: Folder) -> DatePartitionedLog:
    """Return the quarantine table of rejected commands, with their arrival times and rejection reasons."""
    schema = "command_id BIGINT, instance_id STRING, ts TIMESTAMP, verb STRING, config_json STRING, reason STRING"
    return DatePartitionedLog(out / "quarantine", schema)


def alert_table(out: Folder) -> DatePartitionedLog:
    return DatePartitionedLog(
        out / "alerts",
        "id BIGINT, instance_id STRING, ts TIMESTAMP, metric_type STRING, metric_value DOUBLE",
    )


def _write_decisions_and_logs(
    decisions_df: DataFrame, table: DatePartitionedLog, out: Folder
) -> None:
    sinks = (
        lambda df: table.append_once(df, "seq"),
        DecisionLog(out, "control_log").append,
        DecisionLog(out, "performance_log").append,
    )
    run_in_parallel(decisions_df.sparkSession, lambda write: write(decisions_df), sinks)


def start_control(
    snapshots_df: DataFrame,
    controllers_df: DataFrame,
    out: Folder,
    period_seconds: float | None = None,
    bundles_df: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that computes control decisions from snapshots and writes the decisions and both logs.

    Snapshots must arrive in ``seq`` order. ``bundles_df`` supplies the tree models for any controllers that use them.
    """
    state_table = ChangeLog(out / "state", live.STATE_SCHEMA, INSTANCE_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.version() == batch_id:
            return
        decisions_df = checkpoint(
            live.decide_on_arrival(
                batch_df, controllers_df, state_table.read(of=batch_df), bundles_df
            )
        )
        _write_decisions_and_logs(decisions_df, decision_table(out), out)
        state_table.append(live.latest_state(decisions_df), batch_id)

    return start(snapshots_df, out, process_batch, period_seconds)


def start_commanded_control(
    snapshots_df: DataFrame,
    commands_df: DataFrame,
    configs_df: DataFrame,
    bundles_df: DataFrame,
    out: Folder,
    period_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that computes control decisions from snapshots while applying save, patch and promote commands.

    Both streams must arrive in a single global order: by ``received_at``, then commands first, then by ID.
    ``configs_df`` provides the initial state of a new query; a restarted query resumes from its ``instance_table``.
    """
    state_table = instance_table(out)
    if state_table.version() is None:
        state_table.append(commanded.initial_state(configs_df, bundles_df), 0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.version() == batch_id + 1:
            return
        event_dfs = (
            batch_df.where(f"{kind} IS NOT NULL").select(f"{kind}.*")
            for kind in ("snapshot", "command")
        )
        result = commanded.advance_state(
            checkpoint(state_table.read(of=batch_df)), *event_dfs, bundles_df
        )
        _write_decisions_and_logs(result.decisions, commanded_decision_table(out), out)
        rejected_command_table(out).append_once(
            derive(result.refused, ts="received_at"), "command_id"
        )
        state_table.append(result.state, batch_id + 1)

    tagged_df = snapshots_df.selectExpr(*INSTANCE_KEYS, "struct(*) AS snapshot")
    events_df = tagged_df.unionByName(
        commands_df.selectExpr(*INSTANCE_KEYS, "struct(*) AS command"),
        allowMissingColumns=True,
    )
    return start(events_df, out, process_batch, period_seconds)


def start_retrain_alerts(
    performance_log_df: DataFrame,
    configs_df: DataFrame,
    out: Folder,
    period_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that alerts whenever consecutive breaches, in ``id`` order, reach the rule's required count."""
    state_table = ChangeLog(
        out / "state",
        "instance_id STRING, seen_id BIGINT, open_run BIGINT",
        INSTANCE_KEYS,
    )
    rules_df = governance.retrain_rules(configs_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.version() == batch_id:
            return
        rules_with_state_df = rules_df.join(
            state_table.read(of=batch_df), "instance_id", "left"
        )
        new_df = lookup_join(batch_df, rules_with_state_df, INSTANCE_KEYS).where(
            "seen_id IS NULL OR id > seen_id"
        )
        runs_df = checkpoint(
            governance.with_consecutive_breaches(
                new_df, ["id"], open_run="nvl(open_run, 0)"
            )
        )
        alert_table(out).append_once(runs_df.where("run = consecutive_count"), "id")
        state_table.append(
            summarize(
                runs_df, INSTANCE_KEYS, seen_id="max(id)", open_run="max_by(run, id)"
            ),
            batch_id,
        )

    return start(performance_log_df, out, process_batch, period_seconds)
