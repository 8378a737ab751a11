"""Window functions over series that may span many blocks.

Each block is padded before a single shuffle so that it can be computed independently. For offset functions it gets
halo rows: copies of the rows that it reads from other blocks. For scans it gets a boundary row at each end, computed
by running the same scans over the series of block totals; that series is split recursively if it is long.
"""

from __future__ import annotations

import math
from collections import ChainMap, Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from weirflow.functions.expressions import array, derive, column_list, quoted, summarize
from weirflow.functions.numeric import floor_div
from weirflow.operators.block_arrays import (
    BEYOND,
    Blocks,
    NullableArray,
    has_vectorized_form,
)
from weirflow.operators.series import BLOCK, LENGTH, POSITION, TASK, Series
from weirflow.operators.window_functions import (
    NextNonNull,
    OffsetFunction,
    ScanFunction,
    Shift,
    SumBefore,
    TrailingSum,
    WindowFunction,
)

# Minimum number of functions at which the blocks of split series are computed as arrays.
_MIN_ARRAY_FUNCTIONS = 16
# Number of groups in which each task sends its blocks to Python.
_GROUPS_PER_TASK = 8
_PRIMITIVE_TYPES = {"boolean", "int", "bigint", "double", "string", "timestamp"}


def add_windows(series: Series, columns: Mapping[str, WindowFunction]) -> Series:
    """Add a column for each window function in ``columns``."""
    output_columns = [
        quoted(name)
        for name in dict.fromkeys([*series.rows.columns, *columns])
        if name not in (BLOCK, TASK)
    ]
    scans = {
        name: function
        for name, function in columns.items()
        if isinstance(function, ScanFunction)
    }
    offset_functions = {
        name: function
        for name, function in columns.items()
        if isinstance(function, OffsetFunction)
    }
    trailing_sums = [
        function
        for function in offset_functions.values()
        if isinstance(function, TrailingSum)
    ]
    running_scans = {
        name: scan
        for function in trailing_sums
        for name, scan in function.running().items()
    }
    shifts = [
        shift for function in offset_functions.values() for shift in function.shifts()
    ]
    levels = _build_helper_levels(trailing_sums, series.longest)
    if should_use_arrays(series, columns) and (
        vectorized_result := _try_add_windows_with_arrays(
            series, columns, scans, shifts
        )
    ):
        return vectorized_result

    by_index = len({shift.back for shift in shifts if isinstance(shift.back, str)}) > 1
    if series.is_split:
        shifts += [Shift(function.value, function.steps) for function in trailing_sums]
        series = (
            series.stored()
            if scans or by_index or any(isinstance(f.steps, str) for f in trailing_sums)
            else series
        )
        max_offset = _max_offset(series, shifts) if trailing_sums or by_index else 0
        levels = _build_helper_levels(trailing_sums, min(max_offset, series.longest))
        if max_offset > series.block_rows:
            # Halo rows skip whole blocks, so array indices no longer correspond to row offsets, and the helper
            # columns of trailing sums must be computed over the whole series.
            by_index = False
            if trailing_sums:
                series = add_windows(
                    _with_helper_levels(series, levels), running_scans
                ).stored()
                levels, running_scans = [], {}
        df, scans = _build_padded_blocks(series, scans, shifts)
    else:
        df = series.by_block()

    backward_exprs = {
        name: scan.sql(series)
        for name, scan in scans.items()
        if isinstance(scan, NextNonNull)
    }
    forward_exprs = {
        name: scan.sql(series)
        for name, scan in (scans | running_scans).items()
        if name not in backward_exprs
    }
    for helpers in levels:
        df = _with_offset_functions(series.with_rows(df), helpers, by_index=False)
    df = _with_offset_functions(
        series.with_rows(derive(df, forward_exprs)), offset_functions, by_index
    )
    df = derive(df, backward_exprs)
    if series.is_split:
        df = df.where(
            f"{BLOCK} = {series.own_block} AND {POSITION} NOT IN (-1, {LENGTH})"
        )
    return replace(series, rows=df.selectExpr(*output_columns), is_stored=False)


def should_use_arrays(series: Series, functions: Mapping[str, WindowFunction]) -> bool:
    """Return whether ``map_blocks`` is worthwhile. Unsplit series use Spark windows, which share one shuffle and sort."""
    is_worthwhile = series.is_split and len(functions) >= _MIN_ARRAY_FUNCTIONS
    return is_worthwhile and _PRIMITIVE_TYPES.issuperset(
        dtype for _, dtype in series.rows.dtypes
    )


def map_blocks(
    series: Series,
    function: Callable[[Blocks], Mapping[str, NullableArray]],
    output_types: Mapping[str, str],
    scans: Mapping[str, ScanFunction],
    offsets: Collection[int] = (),
    input_exprs: Mapping[str, str] | None = None,
) -> Series:
    """Apply ``function`` to the blocks of a split series, adding or replacing the columns in ``output_types``.

    Each block includes boundary rows for ``scans``, halo rows covering the lag ``offsets``, and a column for each
    expression in ``input_exprs``. No offset may exceed the block size.
    """
    series = series.stored().drop(BLOCK, TASK)
    keys = series.keys
    block_rows = series.block_rows
    scan_names = list(scans)
    # The lambda keeps the wide rows out of whole-stage codegen, whose generated method would be too long to compile.
    df = derive(
        series.rows, {BLOCK: f"transform(array({series.own_block}), block -> block)[0]"}
    )
    if offsets:
        target_blocks = [
            floor_div(f"({POSITION} + {bound_fn(0, *offsets)})", block_rows)
            for bound_fn in (min, max)
        ]
        edge_df = series.rows.where(
            f"{LENGTH} > {block_rows} AND {' != '.join(target_blocks)}"
        )
        halo_df = derive(
            edge_df,
            {
                BLOCK: f"explode(array_remove({array(target_blocks)}, {series.own_block}))"
            },
        )
        df = df.unionByName(
            halo_df.where(f"{BLOCK} >= 0 AND {BLOCK} * {block_rows} < {LENGTH}")
        )
    blocked_series, _, scans = _with_scan_inputs(series, scans)
    boundary_values_expr = f"CAST({array(f'double({scan.value})' for scan in scans.values())} AS ARRAY<DOUBLE>) AS {BEYOND}"
    df = derive(df, {BEYOND: "CAST(array() AS ARRAY<DOUBLE>)"})
    if scans:
        boundary_df = _build_boundary_rows(blocked_series, scans).selectExpr(
            *map(quoted, keys), LENGTH, BLOCK, POSITION, boundary_values_expr
        )
        df = df.unionByName(boundary_df, allowMissingColumns=True)

    schema = derive(
        df.drop(BLOCK, BEYOND),
        {name: f"{dtype}(NULL)" for name, dtype in output_types.items()},
    ).schema
    group_id_expr = f"pmod(xxhash64({column_list([*keys, BLOCK])}), {_GROUPS_PER_TASK})"
    partitioned_df = derive(
        series.with_rows(df).by_block(BLOCK), input_exprs, _group=group_id_expr
    )
    columns = partitioned_df.columns
    group_keys = [TASK, "_group"]
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        blocks = Blocks(group.rename_columns(columns), keys, block_rows, scan_names)
        with np.errstate(all="ignore"):
            result_arrays = {
                name: pa.array(values, mask=~is_valid)
                for name, (values, is_valid) in function(blocks).items()
            }
        padded_table = pa.table(
            {
                name: (
                    result_arrays[name] if name in result_arrays else blocks.rows[name]
                )
                for name in arrow_schema.names
            }
        )
        return padded_table.filter(blocks.is_own).cast(arrow_schema)

    # Spark cannot pass a group to Python if a column name contains a dot.
    renamed_df = partitioned_df.toDF(
        *(
            name if name in group_keys else f"_column{i}"
            for i, name in enumerate(columns)
        )
    )
    return replace(
        series,
        rows=renamed_df.groupBy(group_keys).applyInArrow(process_group, schema),
        is_stored=False,
    )


def _try_add_windows_with_arrays(
    series: Series,
    columns: Mapping[str, WindowFunction],
    scans: Mapping[str, ScanFunction],
    shifts: Collection[Shift],
) -> Series | None:
    """Add windows via ``map_blocks``. Return None unless every function is vectorizable and reads doubles or counts."""
    if not all(
        has_vectorized_form(function, series.block_rows)
        for function in columns.values()
    ):
        return None
    value_exprs = list(dict.fromkeys(function.value for function in columns.values()))
    dtypes = [dtype for _, dtype in series.rows.selectExpr(value_exprs).dtypes]
    input_types = {
        expr: "bigint" if dtype == "int" else dtype
        for expr, dtype in zip(value_exprs, dtypes)
    }
    output_types = {
        name: "bigint" if isinstance(function, SumBefore) else "double"
        for name, function in columns.items()
    }
    if any(
        input_types[function.value] != output_types[name]
        for name, function in columns.items()
    ):
        return None

    input_exprs = {
        f"_read{i}": f"{input_types[expr]}({expr})"
        for i, expr in enumerate(value_exprs)
    }
    rebound_functions = {
        name: replace(function, value=f"_read{value_exprs.index(function.value)}")
        for name, function in columns.items()
    }

    def compute_windows(blocks: Blocks) -> dict[str, NullableArray]:
        return {
            name: blocks.compute(name, function)
            for name, function in rebound_functions.items()
        }

    return map_blocks(
        series,
        compute_windows,
        output_types,
        scans,
        {shift.back for shift in shifts},
        input_exprs,
    )


def _build_helper_levels(
    trailing_sums: Sequence[TrailingSum], max_length: int
) -> list[Mapping[str, OffsetFunction]]:
    """Group the helper columns of all trailing sums by level. Columns in the same level share a window."""
    levels_per_function = (function.levels(max_length) for function in trailing_sums)
    return [
        dict(ChainMap(*helpers))
        for helpers in zip_longest(*levels_per_function, fillvalue={})
    ]


def _with_helper_levels(
    series: Series, levels: Sequence[Mapping[str, OffsetFunction]]
) -> Series:
    """Add helper columns level by level. Leading levels whose combined offset fits in a block share one shuffle."""
    fused_levels, lookback, lookahead = [], 0, 0
    for helpers in levels:
        offsets = [
            0,
            *(
                shift.back
                for function in helpers.values()
                for shift in function.shifts()
            ),
        ]
        if max(lookback + max(offsets), lookahead - min(offsets)) > series.block_rows:
            break
        fused_levels = [*fused_levels, helpers]
        lookback = lookback + max(offsets)
        lookahead = lookahead - min(offsets)
    df, _ = _build_padded_blocks(
        series, {}, [Shift(POSITION, lookback), Shift(POSITION, -lookahead)]
    )
    for helpers in fused_levels:
        df = _with_offset_functions(series.with_rows(df), helpers, by_index=False)
    unpadded_df = df.where(f"{BLOCK} = {series.own_block}").drop(BLOCK, TASK)
    return reduce(
        add_windows,
        levels[len(fused_levels) :],
        replace(series, rows=unpadded_df, is_stored=False),
    )


def _max_offset(series: Series, shifts: Collection[Shift]) -> int:
    """Return the largest absolute row offset among ``shifts``."""
    offsets = {shift.back for shift in shifts}
    if all(isinstance(offset, int) for offset in offsets):
        return max(map(abs, offsets), default=0)
    return series.rows.selectExpr(
        f"nvl(max(array_max({array(f'abs({offset})' for offset in offsets)})), 0)"
    ).first()[0]


def _with_scan_inputs(
    series: Series, scans: Mapping[str, ScanFunction]
) -> tuple[Series, list[str], dict[str, ScanFunction]]:
    """Return the series with block and scan input columns, the input column names, and the scans rebound to them."""
    input_columns = {}
    use_counts = Counter()
    rebound_scans = {}
    for name, scan in scans.items():
        # Two scans of one value in opposite directions can share a column, as they use different boundary rows.
        use_counts[scan.value, scan.looks_ahead] += 1
        column = input_columns.setdefault(
            (scan.value, use_counts[scan.value, scan.looks_ahead]),
            f"_input{len(input_columns)}",
        )
        rebound_scans[name] = replace(scan, value=column)
    blocked_series = series.derive(
        {BLOCK: series.own_block}
        | {column: expr for (expr, _), column in input_columns.items()}
    )
    return blocked_series, list(input_columns.values()), rebound_scans


def _build_padded_blocks(
    series: Series, scans: Mapping[str, ScanFunction], shifts: Collection[Shift]
) -> tuple[DataFrame, dict[str, ScanFunction]]:
    """Return blocks padded with halo and boundary rows, and the scans rebound to columns that are null on halo rows."""
    blocked_series, input_columns, rebound_scans = _with_scan_inputs(series, scans)
    df = blocked_series.rows
    if shifts:
        target_blocks = dict.fromkeys(
            floor_div(f"({POSITION} + {shift.back})", series.block_rows)
            for shift in shifts
        )
        df = derive(
            df, {BLOCK: f"explode(array_distinct({array([BLOCK, *target_blocks])}))"}
        )
        df = df.where(f"{BLOCK} >= 0 AND {BLOCK} * {series.block_rows} < {LENGTH}")
        df = derive(
            df,
            {
                name: f"IF({BLOCK} = {series.own_block}, {name}, NULL)"
                for name in input_columns
            },
        )
    if scans:
        df = df.unionByName(
            _build_boundary_rows(blocked_series, rebound_scans),
            allowMissingColumns=True,
        )
    return series.with_rows(df).by_block(BLOCK), rebound_scans


def _build_boundary_rows(
    series: Series, scans: Mapping[str, ScanFunction]
) -> DataFrame:
    """Build two rows per block of a multi-block series, holding the scan results before and after that block."""
    scans_by_total_column = {
        f"_total{i}": scan for i, scan in enumerate(scans.values())
    }
    multi_block_df = series.rows.where(f"{LENGTH} > {series.block_rows}")
    totals_df = summarize(
        multi_block_df,
        [*series.keys, LENGTH, BLOCK],
        {
            name: scan.block_total(series)
            for name, scan in scans_by_total_column.items()
        },
    )
    totals_series = Series(
        derive(
            totals_df,
            {POSITION: BLOCK, LENGTH: f"({LENGTH} - 1) DIV {series.block_rows} + 1"},
            _n_rows=LENGTH,
        ),
        series.keys,
        longest=math.ceil(series.longest / series.block_rows),
        block_rows=series.block_rows,
        partitions=math.ceil(series.partitions / series.block_rows),
    )
    scanned_series = add_windows(
        totals_series,
        {
            f"{name}_beyond": scan.over_blocks(series, name)
            for name, scan in scans_by_total_column.items()
        },
    )

    boundary_exprs = {}
    for name, scan in scans_by_total_column.items():
        boundary_exprs[scan.value] = (
            f"IF(_is_after = {scan.looks_ahead}, {name}_beyond, {boundary_exprs.get(scan.value, 'NULL')})"
        )
    return derive(
        scanned_series.rows, _is_after="explode(array(false, true))"
    ).selectExpr(
        *map(quoted, series.keys),
        f"_n_rows AS {LENGTH}",
        f"{POSITION} AS {BLOCK}",
        f"IF(_is_after, _n_rows, -1) AS {POSITION}",
        *(f"{expr} AS {column}" for column, expr in boundary_exprs.items()),
    )


def _with_offset_functions(
    series: Series, functions: Mapping[str, OffsetFunction], by_index: bool
) -> DataFrame:
    shift_exprs = {
        shift: _shift_window_sql(series, shift)
        for function in functions.values()
        for shift in function.shifts()
    }
    variable_shifts = [
        shift for shift in shift_exprs if by_index and isinstance(shift.back, str)
    ]
    lookup_columns = {shift: f"_shifted{i}" for i, shift in enumerate(variable_shifts)}
    shift_exprs |= lookup_columns
    output_exprs = {
        name: function.sql([shift_exprs[s] for s in function.shifts()])
        for name, function in functions.items()
    }
    return derive(
        (
            _lookup_shifts_by_index(series, lookup_columns)
            if lookup_columns
            else series.rows
        ),
        output_exprs,
    )


def _shift_window_sql(series: Series, shift: Shift) -> str:
    value, offset = shift
    if offset == 0:
        return value
    if isinstance(offset, int) and abs(offset) <= series.block_rows:
        return f"lag({value}, {offset}) {series.over()}"
    # Spark's lag needs a literal offset and contiguous rows. Partitioning by position modulo the offset makes
    # rows that are one offset apart adjacent.
    window = series.over(within=f"{POSITION} % greatest(abs({offset}), 1)")
    return f"CASE sign({offset}) WHEN 0 THEN {value} WHEN 1 THEN lag({value}) {window} ELSE lead({value}) {window} END"


def _lookup_shifts_by_index(series: Series, columns: Mapping[Shift, str]) -> DataFrame:
    """Look up shifted values in an array of each block's rows. Windows would need one sort per variable offset."""
    required_exprs = dict.fromkeys(expr for shift in columns for expr in shift)
    field_names = {expr: f"_field{i}" for i, expr in enumerate(required_exprs)}
    df = derive(series.rows, {name: expr for expr, name in field_names.items()})
    non_key_columns = column_list(
        name for name in df.columns if name not in series.block_keys
    )
    packed_df = derive(df, _row=f"struct({non_key_columns})")
    sorted_rows_expr = f"array_sort(collect_list(_row), (a, b) -> IF(a.{POSITION} < b.{POSITION}, -1, 1))"
    lookup_fields = ", ".join(
        f"get(_rows, try_cast(place - this.{field_names[shift.back]} AS INT)).{field_names[shift.value]} AS {name}"
        for shift, name in columns.items()
    )
    keys = list(map(quoted, series.block_keys))
    inline_expr = f"inline_outer(transform(_rows, (this, place) -> struct(this AS _row, {lookup_fields})))"
    unpacked_df = summarize(
        packed_df, series.block_keys, _rows=sorted_rows_expr
    ).selectExpr(*keys, inline_expr)
    return unpacked_df.selectExpr(*keys, "_row.*", *columns.values()).drop(
        *field_names.values()
    )
