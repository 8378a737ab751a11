"""Jobs that report on the control and performance logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from weirflow.control import governance, logs
from weirflow.control.configs import INSTANCE_KEYS, with_settings
from weirflow.functions.control import health_level
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.times import utc_date
from weirflow.operators import metrics
from weirflow.sources.tables import read_table

__all__ = [
    "performance_stats",
    "regression_metrics",
    "recent_control_records",
    "control_history",
    "health_levels",
    "auto_switch_decision",
    "retrain_trigger",
]

# Default reference time for the error summary's lookback window.
REPORT_TIME = datetime(2025, 3, 13, tzinfo=UTC)


def performance_stats(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_TIME, days: int = 7
) -> DataFrame:
    """Average the logged error metrics over the lookback window, per instance and model role."""
    return logs.error_summary(
        read_table(spark, data_dir, "performance_log"), as_of, days
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 from the logged predicted and actual values, per instance and model role."""
    log_df = read_table(spark, data_dir, "performance_log")
    metrics_df = metrics.regression_metrics(
        log_df, [*INSTANCE_KEYS, "model_type"], "predicted_value", "actual_value"
    )
    return metrics_df.where("n_rows > 0")


def recent_control_records(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` control log rows per instance, with ``extra_info`` parsed into columns."""
    recent_df = logs.recent_records(read_table(spark, data_dir, "control_log"), count)
    return recent_df.selectExpr(
        "id",
        *INSTANCE_KEYS,
        "recency",
        "ts",
        "* EXCEPT (id, instance_id, recency, ts, extra_info)",
    )


def control_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each controller's bounded decision history from the log, as it would be after a restart."""
    history_df = logs.decision_history(read_table(spark, data_dir, "control_log"))
    return history_df.select(
        "id",
        *INSTANCE_KEYS,
        "history_no",
        "is_last",
        "ts",
        "cv_actual",
        "mv_value",
        "predicted_cv",
        "model_used",
    )


def health_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged decisions at each health level, per instance and day."""
    configs_df = read_table(spark, data_dir, "controller_configs")
    log_df = with_settings(
        read_table(spark, data_dir, "control_log"), configs_df, ["health_threshold"]
    )
    health_df = derive(
        log_df, log_date=utc_date("ts"), health_level=health_level("health_score")
    )
    return summarize(
        health_df, [*INSTANCE_KEYS, "log_date", "health_level"], n_decisions="count(*)"
    )


def auto_switch_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide per period whether each shadow model has outperformed the formal model long enough to be promoted."""
    rules_df = governance.switch_rules(
        read_table(spark, data_dir, "controller_configs")
    )
    return governance.switch_decisions(
        read_table(spark, data_dir, "performance_log"), rules_df
    )


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag instances whose logged error metric breached the retraining threshold on enough consecutive rows."""
    rules_df = governance.retrain_rules(
        read_table(spark, data_dir, "controller_configs")
    )
    return governance.retrain_flags(
        read_table(spark, data_dir, "performance_log"), rules_df
    )
