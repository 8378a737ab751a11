"""As-of join for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.functions.expressions import derive, quoted
from weirflow.operators.series import number_rows
from weirflow.operators.window_functions import PreviousNonNull, NextNonNull
from weirflow.operators.windows import add_windows


def as_of_join(
    df: DataFrame,
    time_col: str,
    events_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    ahead: bool = False,
) -> DataFrame:
    """Add ``value_col`` from the latest event with matching keys at or before ``time_col``, or null if there is none.

    Event timestamps are read from ``ts``, with nulls sorted first, and ties resolve to the largest value. With
    ``ahead``, the earliest event at or after ``time_col`` is used and ties resolve to the smallest value. Both inputs
    are unioned and sorted into one series, so skewed keys are spread across tasks. Both inputs are read more than once.
    """
    left_df = derive(df, _time=quoted(time_col), _side="0")
    right_df = derive(
        events_df, _time="ts", _side="1" if ahead else "-1", _value=quoted(value_col)
    )
    order_cols = ["_time", "_side", "_value"]
    series = number_rows(
        left_df.unionByName(
            right_df.select(*keys, *order_cols), allowMissingColumns=True
        ),
        keys,
        order_cols,
    )
    filled_df = add_windows(
        series, {value_col: (NextNonNull if ahead else PreviousNonNull)("_value")}
    ).to_frame()
    return filled_df.where("_side = 0").drop(*order_cols)
