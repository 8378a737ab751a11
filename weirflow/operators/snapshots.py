"""Snapshots: point-in-time sensor values, stored as a tag-to-reading map in the ``tag_values`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import array, derive, quoted
from weirflow.functions.numeric import is_finite
from weirflow.operators.ranking import deduplicate
from weirflow.operators.series import Series, number_rows

_EVENT_TIME_EXPR = "coalesce(ts, received_at)"


def _keep_finite_entries(snapshots_df: DataFrame) -> DataFrame:
    finite_entries = f"map_filter(tag_values, (tag, reading) -> {is_finite('reading')})"
    return derive(snapshots_df, tag_values=f"coalesce({finite_entries}, map())")


def pack_snapshots(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the given columns with a ``tag_values`` map of their finite numeric values."""
    readings = F.expr(array(f"try_cast({quoted(name)} AS DOUBLE)" for name in columns))
    packed_df = wide_df.withColumn(
        "tag_values", F.map_from_arrays(F.lit(list(columns)), readings)
    )
    return _keep_finite_entries(packed_df.drop(*columns))


def normalize(snapshots_df: DataFrame) -> DataFrame:
    """Drop non-finite readings and default a missing event time to ``received_at``."""
    return derive(
        _keep_finite_entries(snapshots_df),
        ts=_EVENT_TIME_EXPR,
        ts_defaulted="ts IS NULL",
    )


def deduplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered snapshots and normalize the result."""
    return normalize(deduplicate(snapshots_df, "seq"))


def snapshot_series(
    snapshots_df: DataFrame, order: Sequence[str] = ("ts", "seq")
) -> Series:
    """Build an ordered series of deduplicated, normalized snapshots for each instance."""
    series = number_rows(
        derive(snapshots_df, ts=_EVENT_TIME_EXPR),
        ["instance_id"],
        order,
        first_by="seq",
    )
    return series.transform(_keep_finite_entries)


def snapshots_to_arrays(snapshots_df: DataFrame) -> DataFrame:
    """Replace ``tag_values`` with parallel ``tags`` and ``readings`` arrays, sorted by tag in code point order."""
    entries_df = derive(snapshots_df, _entries="sort_array(map_entries(tag_values))")
    return derive(entries_df, tags="_entries.key", readings="_entries.value").drop(
        "tag_values", "_entries"
    )
