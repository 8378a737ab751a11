"""Select the first row, the latest row or the latest N rows per key.

Spark also reduces each input partition before the shuffle, so a hot key does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from weirflow.functions.expressions import derive, column_list, quoted, summarize

# Number of input partition groups in the first pass of ``latest_rows_per_key``.
_FIRST_PASS_GROUPS = 256


def _select_row_per_key(df: DataFrame, keys: Sequence[str], agg_expr: str) -> DataFrame:
    non_key_cols = column_list(name for name in df.columns if name not in keys)
    selected_df = summarize(
        derive(df, _row=f"struct({non_key_cols})"), keys, _row=agg_expr
    )
    return selected_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the row with the lowest ``arrival_col`` value for each key."""
    rank = f"row_number() OVER (PARTITION BY {column_list(keys)} ORDER BY {quoted(arrival_col)})"
    return derive(df, _rank=rank).where("_rank = 1").drop("_rank")


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row by ``order`` for each key, preserving its null values."""
    return _select_row_per_key(df, keys, f"max_by(_row, struct({column_list(order)}))")


def deduplicate(df: DataFrame, id_col: str) -> DataFrame:
    """Drop duplicate deliveries, keeping one arbitrary row per ``id_col`` value."""
    return _select_row_per_key(df, [id_col], "first(_row)")


def latest_rows_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` rows by ``order`` for each key, ranked from 1 in ``recency``.

    Spark already limits each input partition to ``count`` rows per key. A key spread across many partitions
    could still overload one task, so groups of partitions are reduced first.
    """
    order_by = ", ".join(f"{quoted(name)} DESC" for name in order)

    def keep_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {column_list(partition_cols)} ORDER BY {order_by})"
        return derive(input_df, recency=rank).where(f"recency <= {int(count)}")

    grouped_df = derive(df, _group=f"spark_partition_id() % {_FIRST_PASS_GROUPS}")
    return keep_top_n(keep_top_n(grouped_df, [*keys, "_group"]).drop("_group"), keys)
