"""Build, store and query the control log and the performance log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.control.configs import HISTORY_SIZE, INSTANCE_KEYS
from weirflow.functions.control import IS_ACCEPTED, fit_score
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    object_schema,
    parse_document,
)
from weirflow.functions.numeric import finite_or_null, is_finite
from weirflow.functions.times import parse_time
from weirflow.operators.metrics import METRICS
from weirflow.operators.ranking import latest_rows_per_key
from weirflow.schemas import TABLE_SCHEMAS
from weirflow.sources.folders import Folder
from weirflow.sources.stores import DatePartitionedLog

_JSON_TIMESTAMP_OPTIONS = (
    """map('timeZone', 'UTC', 'timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""
)


def control_log_rows(decisions: DataFrame) -> DataFrame:
    """Build control log rows from the accepted decisions of enabled instances."""
    return derive(
        decisions.where(f"{IS_ACCEPTED} AND mpc_enabled"),
        cv_target="target_sp",
        cv_actual="cv",
        extra_info=f"to_json(struct(prediction_horizon, control_horizon, ts AS predict_time), {_JSON_TIMESTAMP_OPTIONS})",
    )


def performance_log_rows(decisions: DataFrame) -> DataFrame:
    """Build performance log rows from all accepted decisions. Errors are measured against the current CV."""
    return derive(
        derive(decisions.where(IS_ACCEPTED), prediction_error="abs(predicted_cv - cv)"),
        model_type="model_used",
        rmse="prediction_error",
        mae="prediction_error",
        r2=fit_score("prediction_error"),
        predicted_value="predicted_cv",
        actual_value="cv",
        predict_time="ts",
        sample_count="1",
        extra_info="to_json(struct(control_status, health_score))",
    )


_LOG_ROW_BUILDERS = {
    "control_log": control_log_rows,
    "performance_log": performance_log_rows,
}


@dataclass(frozen=True)
class DecisionLog:
    """The ``control_log`` or ``performance_log`` table stored under a folder.

    Appends are idempotent: decisions are deduplicated on their snapshot's ``seq``. Imported rows have a null ``seq``.
    """

    folder: Folder
    name: str

    @property
    def _table(self) -> DatePartitionedLog:
        return DatePartitionedLog(
            self.folder / self.name,
            f"{TABLE_SCHEMAS[self.name]}, seq BIGINT",
            sort_by=(*INSTANCE_KEYS, "ts"),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def import_rows(self, existing_log: DataFrame) -> None:
        """Import the rows of an existing log. Call this before appending any decisions."""
        self._table.append_once(derive(existing_log, seq="bigint(NULL)"), "id")

    @cached_property
    def _first_id(self) -> int:
        return (
            self.read()
            .where("seq IS NULL")
            .selectExpr("nvl(max(id) + 1, 0)")
            .first()[0]
        )

    def append(self, decisions: DataFrame) -> None:
        """Append decisions to the log. Their ids follow the imported ids, in snapshot arrival order."""
        rows = derive(
            _LOG_ROW_BUILDERS[self.name](decisions),
            id=f"try_add(seq, {self._first_id})",
        )
        self._table.append_once(rows, "seq")


def _with_extras(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    return derive(log, _extra=parse_document("extra_info", object_schema(keys)))


def decode_control_extras(log: DataFrame) -> DataFrame:
    """Parse the control log's ``extra_info`` JSON into columns. Missing or invalid values become null."""
    return derive(
        _with_extras(log, ["prediction_horizon", "control_horizon", "predict_time"]),
        prediction_horizon=as_integer("_extra.prediction_horizon"),
        control_horizon=as_integer("_extra.control_horizon"),
        predict_time=parse_time(as_string("_extra.predict_time")),
    ).drop("_extra")


def decode_performance_extras(log: DataFrame) -> DataFrame:
    """Parse the performance log's ``extra_info`` JSON into columns. Missing or invalid values become null."""
    return derive(
        _with_extras(log, ["control_status", "health_score"]),
        control_status=as_string("_extra.control_status"),
        health_score=as_number("_extra.health_score"),
    ).drop("_extra")


def recent_records(control_log: DataFrame, count: int) -> DataFrame:
    """Return each instance's latest ``count`` log rows, with their ``recency`` rank and parsed ``extra_info``."""
    return decode_control_extras(
        latest_rows_per_key(control_log, INSTANCE_KEYS, ["ts", "id"], count)
    )


def decision_history(control_log: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Return each controller's latest ``size`` decisions with a finite setting.

    ``history_no`` numbers them oldest first, and ``is_last`` flags the latest.
    """
    recent = latest_rows_per_key(
        control_log.where(is_finite("mv_value")), INSTANCE_KEYS, ["ts", "id"], size
    )
    return derive(
        recent,
        history_no="max(recency) OVER (PARTITION BY instance_id) - recency + 1",
        is_last="recency = 1",
    )


def error_summary(
    performance_log: DataFrame, as_of: datetime, lookback_days: int
) -> DataFrame:
    """Average the logged error metrics per instance and model role, starting ``lookback_days`` before ``as_of``."""
    recent = performance_log.where(F.col("ts") >= as_of - timedelta(days=lookback_days))
    mean_exprs = {f"avg_{name}": f"avg({finite_or_null(name)})" for name in METRICS}
    return summarize(
        recent,
        [*INSTANCE_KEYS, "model_type"],
        mean_exprs,
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
