"""Row numbering and partitioning for ordered series of any length.

Cleaning, feature engineering and control all use row offsets rather than time, so they start by numbering the rows
of each series. The row numbers also split a long series into equal-sized blocks regardless of skew over time,
so no window covers more than one block. As long as every series fits in one block, the whole chain of operators
needs only a single shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from weirflow.functions.expressions import derive, column_list, quoted, summarize
from weirflow.operators.joins import lookup_join
from weirflow.operators.ranking import first_row_per_key
from weirflow.session import BLOCK_ROWS, setting
from weirflow.workspace import checkpoint

POSITION = "_position"
LENGTH = "_length"
BLOCK = "_block"
TASK = "_task"
_SINGLE_SERIES_KEY = "_only_series"

# Window frames.
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000
# Splitting costs several shuffles, so skip it for a series of a few blocks that fits in an average-sized partition.
_MAX_UNSPLIT_BLOCKS = 4


@dataclass(frozen=True)
class Series:
    """A DataFrame of series identified by ``keys``. Each row has its 0-based ``POSITION`` and the series ``LENGTH``."""

    rows: DataFrame
    keys: tuple[str, ...]
    longest: int
    block_rows: int
    partitions: int
    # True if ``rows`` can be reused without recomputing a shuffle.
    is_stored: bool = False
    # Sort columns equivalent to ordering by position. Windows use the ones the rows are already sorted by.
    order: tuple[str, ...] = (POSITION,)

    @property
    def is_split(self) -> bool:
        """Whether any series may span multiple blocks."""
        return self.longest > self.block_rows

    @property
    def block_keys(self) -> tuple[str, ...]:
        """The window partition keys, which are constant within each block produced by ``by_block``."""
        return (*self.keys, LENGTH, BLOCK, TASK) if self.is_split else self.keys

    @property
    def own_block(self) -> str:
        """The SQL expression for a row's block index."""
        return f"({POSITION} DIV {self.block_rows})"

    def over(
        self, frame: str = "", within: str | None = None, backwards: bool = False
    ) -> str:
        """Build an ordered ``OVER`` clause partitioned by block and, optionally, by ``within``."""
        partition_by = column_list(self.block_keys) + (f", {within}" if within else "")
        order = ", ".join(
            f"{quoted(name)} {'DESC' if backwards else 'ASC'}" for name in self.order
        )
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order} {frame})"

    def by_block(self, block_expr: str | None = None) -> DataFrame:
        """Repartition by ``block_expr`` (default: ``own_block``), distributing each series' blocks round-robin."""
        if not self.is_split:
            return self.rows.repartition(self.partitions, *map(quoted, self.keys))
        block_expr = block_expr or self.own_block
        task_expr = f"int(pmod(hash({column_list(self.keys)}) + {block_expr}, {self.partitions}))"
        return derive(self.rows, {BLOCK: block_expr, TASK: task_expr}).repartitionById(
            self.partitions, TASK
        )

    def with_rows(self, df: DataFrame) -> Series:
        """Return a copy backed by ``df``, which must be a row-wise transformation of ``rows``."""
        return replace(self, rows=df)

    def transform(self, func: Callable[..., DataFrame], *args: object) -> Series:
        """Apply ``func(rows, *args)`` and wrap the result using ``with_rows``."""
        return self.with_rows(func(self.rows, *args))

    def derive(
        self, columns: Mapping[str, str] | None = None, /, **named_exprs: str
    ) -> Series:
        return self.with_rows(derive(self.rows, columns, **named_exprs))

    def drop(self, *columns: str) -> Series:
        return self.with_rows(self.rows.drop(*columns))

    def stored(self) -> Series:
        """Checkpoint the series for cheap reuse, unless it is already materialized."""
        return (
            self
            if self.is_stored
            else replace(self, rows=checkpoint(self.rows), is_stored=True)
        )

    def last_rows(self, count: int | str = 1) -> DataFrame:
        """Return the last ``count`` rows of each series."""
        return self.rows.where(f"{POSITION} >= {LENGTH} - {count}")

    def tail(self, count: int | str) -> Series:
        """Return the last ``count`` rows of each series, renumbered. ``count`` may be a per-series SQL expression."""
        tail_length = f"least({LENGTH}, {count})"
        max_length = (
            min(self.longest, count) if isinstance(count, int) else self.longest
        )
        truncated = replace(self, rows=self.last_rows(tail_length), longest=max_length)
        return truncated.derive(
            {POSITION: f"{POSITION} - {LENGTH} + {tail_length}", LENGTH: tail_length}
        )

    def to_frame(self) -> DataFrame:
        """Return the underlying DataFrame without the internal columns."""
        return self.rows.drop(POSITION, LENGTH, _SINGLE_SERIES_KEY)


def choose_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that uses every core and limits task size without creating tiny partitions."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    first_by: str | None = None,
) -> Series:
    """Sort and number the rows of each series. Keys must be non-null; with no keys, all rows form one series.

    ``order`` must be unique within a series. If it is not, pass a unique column as ``first_by`` to deduplicate
    ties, keeping the row with the lowest value. ``df`` is evaluated more than once, so checkpoint it if it
    is expensive to compute.
    """
    if not keys:
        df = derive(df, {_SINGLE_SERIES_KEY: "0"})
        keys = [_SINGLE_SERIES_KEY]
    spark = df.sparkSession
    counts_df = summarize(df, keys, _rows="count(*)")
    max_length, n_rows = counts_df.selectExpr(
        "nvl(max(_rows), 0)", "nvl(sum(_rows), 0)"
    ).first()
    block_rows = max(2, setting(spark, BLOCK_ROWS))
    n_partitions = choose_num_partitions(spark, n_rows)
    if n_partitions > 1 and max_length <= min(
        n_rows // n_partitions, _MAX_UNSPLIT_BLOCKS * block_rows
    ):
        block_rows = max(block_rows, max_length)
    series = Series(df, tuple(keys), max_length, block_rows, n_partitions)

    if not series.is_split:
        df = df.repartition(series.partitions, *map(quoted, keys))
    if first_by:
        df = first_row_per_key(df, [*keys, *order], first_by)
    assign_positions = _number_by_range if series.is_split else _number_by_window
    return assign_positions(series.with_rows(df), order)


def _number_by_window(series: Series, order: Sequence[str]) -> Series:
    ordered = replace(series, order=tuple(order))
    return ordered.derive(
        {
            POSITION: f"row_number() {ordered.over()} - 1L",
            LENGTH: f"count(*) {ordered.over(FULL_FRAME)}",
        }
    )


def _number_by_range(series: Series, order: Sequence[str]) -> Series:
    """Range-partition and sort, then offset each row's local index by its series' row count in earlier partitions."""
    sort_keys = [quoted(name) for name in (*series.keys, *order)]
    sorted_df = series.rows.repartitionByRange(
        series.partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so the row IDs are only stable after checkpointing.
    indexed_df = checkpoint(
        derive(
            sorted_df,
            _part="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )

    join_keys = [*series.keys, "_part"]
    partition_stats_df = summarize(
        indexed_df, join_keys, _first="min(_place)", _rows="count(*)"
    )
    partition_clause = f"PARTITION BY {column_list(series.keys)}"
    offsets_df = partition_stats_df.selectExpr(
        *map(quoted, join_keys),
        f"sum(_rows) OVER ({partition_clause} ORDER BY _part) - _rows - _first AS _offset",
        f"sum(_rows) OVER ({partition_clause}) AS {LENGTH}",
    )
    numbered_df = derive(
        lookup_join(indexed_df, offsets_df, join_keys), {POSITION: "_place + _offset"}
    )
    return replace(
        series, rows=numbered_df.drop("_part", "_place", "_offset"), is_stored=True
    )


def with_statistics(
    series: Series, agg_exprs: Mapping[str, str], result_exprs: Mapping[str, str]
) -> Series:
    """Add ``result_exprs`` to every row, computed from the per-series aggregates ``agg_exprs``, such as ``avg(x)``."""
    if not series.is_split:
        window = series.over(FULL_FRAME)
        with_aggs = series.derive(
            {name: f"{expr} {window}" for name, expr in agg_exprs.items()}
        )
        # A separate window keeps the result expressions out of the codegen method that consumes them. On a wide table
        # that method would otherwise be too large for the JVM to compile.
        return with_aggs.derive(
            {name: f"first({expr}) {window}" for name, expr in result_exprs.items()}
        ).drop(*agg_exprs)
    series = series.stored()
    stats_df = derive(
        summarize(series.rows, series.keys, agg_exprs), result_exprs
    ).drop(*agg_exprs)
    return series.transform(lookup_join, stats_df, series.keys)
