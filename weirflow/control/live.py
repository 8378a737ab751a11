"""Compute control decisions for incoming snapshots and track controller state between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirflow.control.configs import INSTANCE_KEYS, with_settings
from weirflow.control.optimizer import with_predictions
from weirflow.control.replay import replay
from weirflow.functions.control import IS_ACCEPTED
from weirflow.functions.expressions import derive, summarize
from weirflow.operators.joins import lookup_join
from weirflow.operators.snapshots import snapshot_series

STATE_SCHEMA = "instance_id STRING, decided_seq BIGINT, setting DOUBLE"


def decide_on_arrival(
    snapshots: DataFrame,
    controllers: DataFrame,
    state: DataFrame | None = None,
    bundles: DataFrame | None = None,
) -> DataFrame:
    """Compute decisions for raw snapshots in ``seq`` order, using ``received_at`` as the decision time.

    If ``state`` is given, instances resume from their last setting and skip already processed snapshots.
    """
    incoming = derive(snapshots, ts="received_at")
    start_mv = "NULL"
    if state is not None:
        incoming = lookup_join(incoming, state, INSTANCE_KEYS, "left").where(
            "decided_seq IS NULL OR seq > decided_seq"
        )
        start_mv = "setting"
    series = snapshot_series(incoming, ["seq"]).transform(with_settings, controllers)
    return (
        replay(series.transform(with_predictions, bundles), start_mv)
        .drop("candidates", "predictions")
        .to_frame()
    )


def latest_state(decisions: DataFrame) -> DataFrame:
    """Return the last processed ``seq`` and resulting setting for each instance in ``decisions``."""
    setting_expr = f"max_by(IF({IS_ACCEPTED}, mv_value, last_mv), seq)"
    return summarize(
        decisions, INSTANCE_KEYS, decided_seq="max(seq)", setting=setting_expr
    )
