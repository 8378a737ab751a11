"""Exact, linearly interpolated quantiles, including for groups too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from weirflow.functions.batches import coalesce_batches, iter_groups
from weirflow.functions.expressions import (
    array,
    derive,
    double,
    quoted,
    extend_schema,
    summarize,
)
from weirflow.operators.joins import lookup_join
from weirflow.operators.series import LENGTH, Series, number_rows, with_statistics
from weirflow.operators.window_functions import SumAfter, SumBefore
from weirflow.operators.windows import add_windows
from weirflow.workspace import checkpoint

# A sketch's rank error is at most the number of values divided by this accuracy.
SKETCH_ACCURACY = 2_000

# A sketch consists of evenly spaced quantiles. Sketches from this many partitions are merged into one.
_PARTITIONS_PER_SKETCH = 64
_SKETCH_SIZE = SKETCH_ACCURACY // 2
_SKETCH_PROBABILITIES = (np.arange(_SKETCH_SIZE) + 0.5) / _SKETCH_SIZE

# Approximate amount of data that a task sorts at a time.
_SORT_BUFFER_BYTES = 48 << 20

# Half-width of the bracket around a quantile. It covers the sketch and merge errors, plus the two neighbouring values
# needed for interpolation once there are at least SKETCH_ACCURACY values.
_RANK_ERROR_MARGIN = 5 / SKETCH_ACCURACY


def with_quantiles(
    series: Series,
    values: Mapping[str, str],
    probabilities: Sequence[float],
    results: Mapping[str, str],
) -> Series:
    """Add the ``results`` expressions to every row. They can reference each name in ``values`` as a quantile array."""
    if not series.is_split:
        return with_statistics(
            series, _percentile_exprs(values, probabilities), results
        )
    series = series.stored()
    stats_df = derive(quantiles_per_series(series, values, probabilities), results)
    # Pack the results into one struct to keep the join's generated method small enough for the JVM to compile.
    packed_df = stats_df.selectExpr(
        *map(quoted, series.keys),
        f"struct({', '.join(map(quoted, results))}) AS _results",
    )
    joined_df = lookup_join(series.rows, packed_df, series.keys, "left")
    return series.with_rows(joined_df.select("*", "_results.*").drop("_results"))


def quantiles_per_series(
    series: Series, values: Mapping[str, str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per series with a quantile array for each name in ``values``. Long series are read twice."""
    is_long = f"{LENGTH} > {series.block_rows}"
    short_df = summarize(
        series.rows.where(f"NOT {is_long}"),
        series.keys,
        _percentile_exprs(values, probabilities),
    )
    if not series.is_split:
        return short_df
    return short_df.unionByName(
        exact_quantiles(series.rows.where(is_long), series.keys, values, probabilities)
    )


def quantiles_per_index(
    series: Series, array_expr: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row of ``quantiles`` per series and array index (``place``). Long series are read twice."""
    is_long = f"{LENGTH} > {series.block_rows}"
    keys = list(map(quoted, series.keys))
    exploded_df = series.rows.where(f"NOT {is_long}").selectExpr(
        *keys, f"posexplode({array_expr}) AS (place, value)"
    )
    short_df = summarize(
        exploded_df,
        [*series.keys, "place"],
        _percentile_exprs({"quantiles": "value"}, probabilities),
    )
    if not series.is_split:
        return short_df
    long_df = _quantiles_by_column(
        series.rows.where(is_long), series.keys, array_expr, probabilities
    )
    return short_df.unionByName(
        long_df.selectExpr(*keys, "_column AS place", "_quantiles AS quantiles")
    )


def _percentile_exprs(
    values: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, str]:
    return {
        name: f"percentile({value}, {array(map(double, probabilities))})"
        for name, value in values.items()
    }


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return one row per group with a quantile array for each name in ``values``, omitting all-null groups.

    ``df`` is read twice and never shuffled. The first pass uses sketches to find a narrow bracket around each
    quantile. The second counts the values, bucketing together those outside the brackets. The cumulative counts
    then identify the values at the target ranks. ``probabilities`` must be in ascending order.
    """
    # The lambda excludes the array from codegen, where many columns would make a method too large for the JVM to compile.
    array_expr = f"transform({array(values.values())}, value -> double(value))"
    per_column_df = _quantiles_by_column(df, keys, array_expr, probabilities)
    per_group_df = summarize(
        per_column_df,
        keys,
        _found="map_from_entries(collect_list(struct(_column, _quantiles)))",
    )
    quantile_exprs = {name: f"_found[{i}]" for i, name in enumerate(values)}
    return derive(per_group_df, quantile_exprs).drop("_found")


def _quantiles_by_column(
    df: DataFrame, keys: Sequence[str], array_expr: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute ``_quantiles`` per group and index (``_column``) of an array of doubles."""
    counts_df = _count_within_brackets(
        df.selectExpr(*map(quoted, keys), f"{array_expr} AS _values"),
        keys,
        probabilities,
    )
    sorted_counts = number_rows(
        checkpoint(counts_df), [*keys, "_column"], ["_value", "_side"]
    )
    ranked_df = add_windows(
        sorted_counts, {"_below": SumBefore("_count"), "_above": SumAfter("_count")}
    ).rows

    def value_at_rank(rank: str) -> str:
        checked_value = (
            "IF(_side = 0, _value, raise_error('A quantile lies outside its bracket.'))"
        )
        return f"max(IF({rank} BETWEEN _below AND _below + _count - 1, {checked_value}, NULL))"

    def quantile_expr(probability: float) -> str:
        rank = f"({double(probability)} * (_below + _count + _above - 1))"
        lower = value_at_rank(f"floor({rank})")
        upper = value_at_rank(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return summarize(
        ranked_df,
        [*keys, "_column"],
        _quantiles=array(map(quantile_expr, probabilities)),
    )


def _summarize_sorted_runs(
    df: DataFrame,
    keys: Sequence[str],
    summary_fn: Callable[[np.ndarray], dict],
    fields: str,
) -> DataFrame:
    """Apply ``summary_fn`` to each *run*: the sorted values of one group and ``_column`` in a task's sort buffer."""
    keys, schema = list(keys), extend_schema(
        df.drop("_values"), f"_column INT, {fields}"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _SORT_BUFFER_BYTES):
            for key, group in iter_groups(table, keys) if keys else [({}, table)]:
                columns = enumerate(
                    _iter_non_null_columns(group["_values"].combine_chunks())
                )
                rows = [
                    key | {"_column": i} | summary_fn(np.sort(values))
                    for i, values in columns
                    if len(values)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(summarize_runs, schema)


def _iter_non_null_columns(arrays: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the non-null values at each array index."""
    elements = arrays.flatten()
    lengths = arrays.value_lengths().fill_null(0).to_numpy()
    if not elements.null_count and lengths.min() == lengths.max():
        return iter(elements.to_numpy().reshape(len(arrays), lengths[0]).T)
    offsets = lengths.cumsum() - lengths
    return (
        elements.take(offsets[lengths > i] + i).drop_null().to_numpy()
        for i in range(lengths.max())
    )


def _build_sketch(run: np.ndarray) -> dict:
    """Sketch a sorted run as points of equal ``_weight``. Each input value contributes a weight of ``_SKETCH_SIZE``."""
    points = (
        run
        if len(run) < _SKETCH_SIZE
        else run[(_SKETCH_PROBABILITIES * len(run)).astype(int)]
    )
    return {"_weight": max(len(run), _SKETCH_SIZE), "_points": points}


def _merge_sketches(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge each key's sketches into one whose ``_points`` are the weighted quantiles at ``probabilities``."""
    schema = extend_schema(
        sketches_df.select(*map(quoted, keys)), "_weight DOUBLE, _points ARRAY<DOUBLE>"
    )
    arrow_schema = to_arrow_schema(schema)

    def merge(group: pa.Table) -> pa.Table:
        arrays = group["_points"].combine_chunks()
        points = arrays.flatten().to_numpy()
        weights = group["_weight"].to_numpy().repeat(arrays.value_lengths())
        order = points.argsort()
        cum_weights = weights[order].cumsum()
        quantiles = points[
            order[cum_weights.searchsorted(np.multiply(probabilities, cum_weights[-1]))]
        ]
        (key,) = group.select(keys)[:1].to_pylist()
        return pa.Table.from_pylist(
            [key | {"_weight": cum_weights[-1] / _SKETCH_SIZE, "_points": quantiles}],
            arrow_schema,
        )

    return sketches_df.groupBy(*map(quoted, keys)).applyInArrow(merge, schema)


def _estimate_brackets(
    df: DataFrame, keys: Sequence[str], edge_probs: Sequence[float]
) -> DataFrame:
    """Estimate bracket ``_edges`` as approximate quantiles, for each group and column with enough values.

    Sketches are merged in two levels, first by groups of partitions and then by column, so no task gets them all.
    """
    sketches_df = _summarize_sorted_runs(
        df, keys, _build_sketch, "_weight DOUBLE, _points ARRAY<DOUBLE>"
    )
    grouped_df = derive(
        sketches_df, _group=f"spark_partition_id() DIV {_PARTITIONS_PER_SKETCH}"
    )
    merged_df = _merge_sketches(
        _merge_sketches(
            grouped_df, [*keys, "_column", "_group"], _SKETCH_PROBABILITIES
        ),
        [*keys, "_column"],
        edge_probs,
    )
    return (
        merged_df.where(f"_weight >= {SKETCH_ACCURACY}")
        .withColumnRenamed("_points", "_edges")
        .drop("_weight")
    )


def _count_within_brackets(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Count rows per group, column and value. Values outside the brackets are bucketed just below or above an edge."""
    edge_probs = [
        min(max(p + margin, 0), 1)
        for p in probabilities
        for margin in (-_RANK_ERROR_MARGIN, _RANK_ERROR_MARGIN)
    ]
    join_keys = [*keys, "_column"]
    runs_df = _summarize_sorted_runs(
        df, keys, lambda run: {"_run": run.tobytes()}, "_run BINARY"
    )
    schema = extend_schema(
        runs_df.drop("_run"), "_value DOUBLE, _side INT, _count BIGINT"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["_run"], batch["_edges"].to_pylist())
            histograms = [
                _count_run_values(np.frombuffer(run.as_buffer()), edges)
                for run, edges in pairs
            ]
            key_batch = batch.select(join_keys).take(
                np.arange(len(batch)).repeat([len(hist[0]) for hist in histograms])
            )
            yield pa.record_batch(
                [*key_batch.columns, *map(np.concatenate, zip(*histograms))],
                arrow_schema.names,
            ).cast(arrow_schema)

    counts_df = lookup_join(
        runs_df, _estimate_brackets(df, keys, edge_probs), join_keys, "left"
    ).mapInArrow(count_values, schema)
    return summarize(counts_df, [*join_keys, "_value", "_side"], _count="sum(_count)")


def _count_run_values(
    run: np.ndarray, edges: Sequence[float] | None
) -> list[np.ndarray]:
    """Return a sorted run's histogram as values, sides and counts. Without edges, one bracket covers the whole run."""
    edges = edges or [run[0], run[-1]]
    segments = []
    prev_end = 0
    for lower, upper in zip(edges[::2], edges[1::2]):
        start = max(run.searchsorted(lower), prev_end)
        end = run.searchsorted(upper, "right")
        values, counts = np.unique(run[start:end], return_counts=True)
        segments += [
            ([lower], [-1], [start - prev_end]),
            (values, np.zeros(len(values), int), counts),
        ]
        prev_end = end
    values, sides, counts = map(
        np.concatenate, zip(*segments, ([edges[-1]], [1], [len(run) - prev_end]))
    )
    return [arr[counts > 0] for arr in (values, sides, counts)]
