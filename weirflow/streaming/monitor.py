"""Maintain a live table of each instance's latest health, error, prediction and setting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirflow.control.configs import INSTANCE_KEYS, with_defaults
from weirflow.functions.control import health_level
from weirflow.functions.expressions import summarize
from weirflow.sources.folders import Folder
from weirflow.sources.stores import ChangeLog
from weirflow.streaming.batches import start
from weirflow.workspace import checkpoint


def monitor_table(out: Folder) -> ChangeLog:
    schema = """instance_id STRING, instance_name STRING, health_level STRING, rmse DOUBLE, predicted_value DOUBLE,
                predict_time TIMESTAMP, mv_value DOUBLE, cv_value DOUBLE"""
    return ChangeLog(out / "monitor", schema, INSTANCE_KEYS)


def start_monitor(
    control_log_df: DataFrame,
    performance_log_df: DataFrame,
    configs_df: DataFrame,
    out: Folder,
    instances: Sequence[str] | None = None,
    period_seconds: float | None = None,
) -> StreamingQuery:
    """Start a query that monitors both log streams for the given configured instances (default: all).

    The state holds each log's latest row per instance, so a late-arriving older row never overwrites a newer one.
    """
    decisions_df = control_log_df.selectExpr(
        *INSTANCE_KEYS, "struct(ts, id, health_score, mv_value, cv_target) AS decision"
    )
    errors_df = performance_log_df.selectExpr(
        *INSTANCE_KEYS, "struct(ts, id, rmse, predicted_value, predict_time) AS error"
    )
    is_monitored = (
        F.lit(True) if instances is None else F.col("instance_id").isin(*instances)
    )
    events_df = decisions_df.unionByName(errors_df, allowMissingColumns=True).where(
        is_monitored
    )
    latest_df = summarize(
        events_df, INSTANCE_KEYS, decision="max(decision)", error="max(error)"
    )
    monitored_df = with_defaults(
        configs_df.where(is_monitored).select(
            *INSTANCE_KEYS, "instance_name", "health_threshold"
        )
    )
    table = monitor_table(out)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Left join on the first batch so that instances with no log records also get a row.
        updates_df = monitored_df.join(
            checkpoint(batch_df),
            "instance_id",
            "left" if table.version() is None else "inner",
        )
        output_df = updates_df.selectExpr(
            *INSTANCE_KEYS,
            "instance_name",
            f"{health_level('decision.health_score')} AS health_level",
            "error.rmse",
            "error.predicted_value",
            "error.predict_time",
            "decision.mv_value",
            "decision.cv_target AS cv_value",
        )
        table.append(output_df)

    return start(latest_df, out, process_batch, period_seconds, output_mode="update")
