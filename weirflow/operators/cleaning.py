"""Sensor series cleaning: timestamp deduplication, outlier clipping and gap filling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from weirflow.functions.expressions import derive, double, quoted
from weirflow.functions.numeric import clip, finite_or_null
from weirflow.functions.times import parse_time
from weirflow.operators.block_arrays import Blocks, NullableArray
from weirflow.operators.quantiles import exact_quantiles, with_quantiles
from weirflow.operators.series import POSITION, Series, number_rows, with_statistics
from weirflow.operators.window_functions import Change, PreviousNonNull, NextNonNull
from weirflow.operators.windows import add_windows, map_blocks, should_use_arrays

# Outlier fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 2.5
# The legacy layout clips at this many standard deviations from the mean.
SIGMA_MULTIPLIER = 3.0
# Maximum number of rows to interpolate per gap. The rest of the gap repeats the last interpolated value.
INTERPOLATION_LIMIT = 10

_MICROSECONDS_PER_MINUTE = 60_000_000

Clipper = Callable[[Series, Sequence[str]], Series]


def parse_records(
    records: DataFrame, measurements: Sequence[str], timestamp_col: str = "ts_text"
) -> DataFrame:
    """Parse timestamps into ``ts``, dropping rows where that fails, and cast measurements to finite doubles or null."""
    cast_exprs = {name: finite_or_null(quoted(name)) for name in measurements}
    parsed_df = derive(records, cast_exprs, ts=parse_time(quoted(timestamp_col)))
    return parsed_df.where("ts IS NOT NULL").drop(timestamp_col)


def deduplicate_timestamps(
    records: DataFrame, keys: Sequence[str], arrival_col: str
) -> Series:
    """Order each series by time, keeping the earliest-arriving record for each timestamp."""
    return number_rows(records, keys, ["ts"], first_by=arrival_col)


def outlier_fences(q1: str, q3: str, width: float = IQR_MULTIPLIER) -> tuple[str, str]:
    """Return SQL expressions for the lower and upper outlier fences of a pair of quartiles."""
    margin = f"{double(width)} * ({q3} - {q1})"
    return f"{q1} - {margin}", f"{q3} + {margin}"


def _bounds(index: int, lower: str, upper: str) -> dict[str, str]:
    return {f"_lower{index}": lower, f"_upper{index}": upper}


def _clip_to_bounds(
    series: Series, columns: Sequence[str], bound_cols: Iterable[str]
) -> Series:
    clip_exprs = {
        name: clip(quoted(name), f"_lower{i}", f"_upper{i}")
        for i, name in enumerate(columns)
    }
    return series.derive(clip_exprs).drop(*bound_cols)


def clip_iqr(
    series: Series, columns: Sequence[str], width: float = IQR_MULTIPLIER
) -> Series:
    """Clip each column to per-series IQR fences based on exact quartiles. A zero IQR makes the column constant."""
    value_exprs, bounds = {}, {}
    for i, name in enumerate(columns):
        quartiles = f"_quartiles{i}"
        value_exprs[quartiles] = quoted(name)
        bounds |= _bounds(
            i, *outlier_fences(f"get({quartiles}, 0)", f"get({quartiles}, 1)", width)
        )
    return _clip_to_bounds(
        with_quantiles(series, value_exprs, (0.25, 0.75), bounds), columns, bounds
    )


def clip_sigma(
    series: Series, columns: Sequence[str], width: float = SIGMA_MULTIPLIER
) -> Series:
    """Clip each non-constant column to within ``width`` sample standard deviations of its per-series mean."""
    statistics, bounds = {}, {}
    for i, name in enumerate(columns):
        mean, stddev = f"_mean{i}", f"_deviation{i}"
        statistics |= {
            mean: f"avg({quoted(name)})",
            stddev: f"stddev_samp({quoted(name)})",
        }
        margin = f"{double(width)} * IF({stddev} > 0, {stddev}, NULL)"
        bounds |= _bounds(i, f"{mean} - {margin}", f"{mean} + {margin}")
    return _clip_to_bounds(with_statistics(series, statistics, bounds), columns, bounds)


def fill_gaps(
    series: Series, columns: Sequence[str], limit: int = INTERPOLATION_LIMIT
) -> Series:
    """Linearly interpolate nulls by row position, and fill leading and trailing nulls with the nearest value.

    The slope is computed over the whole gap but applied for only ``limit`` rows, so a long outage does not become
    an artificial trend. A column that is entirely null within a series stays null.
    """
    windows, fill_exprs = {}, {}
    for i, name in enumerate(columns):
        value = quoted(name)
        non_null_position = f"IF({quoted(name)} IS NULL, NULL, {POSITION})"
        before, after = f"_before{i}", f"_after{i}"
        windows |= {
            before: PreviousNonNull(value),
            f"{before}_at": PreviousNonNull(non_null_position),
        }
        windows |= {
            after: NextNonNull(value),
            f"{after}_at": NextNonNull(non_null_position),
        }
        numerator = (
            f"({after} - {before}) * least({POSITION} - {before}_at, {int(limit)})"
        )
        fill_exprs[name] = (
            f"coalesce({value}, {before} + {numerator} / ({after}_at - {before}_at), {before}, {after})"
        )

    def fill_blocks(blocks: Blocks) -> dict[str, NullableArray]:
        return {
            name: _fill_column_gaps(blocks, name, f"_before{i}", int(limit))
            for i, name in enumerate(columns)
        }

    double_dtypes = dict.fromkeys(columns, "double")
    if should_use_arrays(series, windows) and double_dtypes.items() <= set(
        series.rows.dtypes
    ):
        return map_blocks(series, fill_blocks, double_dtypes, windows)
    return add_windows(series, windows).derive(fill_exprs).drop(*windows)


def _fill_column_gaps(
    blocks: Blocks, column: str, scan_name: str, limit: int
) -> NullableArray:
    """Vectorized ``fill_gaps`` for one column. The scan's sentinel rows hold the nearest values outside each block."""
    values = NullableArray.of(blocks.rows[column])
    data, is_valid = blocks.scanned(values, scan_name)
    positions = blocks.scanned(
        values._replace(numbers=blocks.positions), f"{scan_name}_at"
    ).numbers
    gaps = np.flatnonzero(~is_valid)
    valid_indices = np.concatenate([[-1], np.flatnonzero(is_valid), [len(data)]])
    insertion_points = valid_indices.searchsorted(gaps)
    before = valid_indices[insertion_points - 1]
    after = valid_indices[insertion_points]
    has_before = before >= blocks.firsts[gaps]
    has_after = after <= blocks.lasts[gaps]
    after = np.where(has_after, after, before)
    numerator = (data[after] - data[before]) * np.minimum(
        positions[gaps] - positions[before], limit
    )
    interpolated = data[before] + numerator / (positions[after] - positions[before])
    data[gaps] = np.where(
        has_before & has_after, interpolated, data[np.where(has_before, before, after)]
    )
    is_valid[gaps] = has_before | has_after
    return NullableArray(data, is_valid)


def forward_backward_fill(series: Series, columns: Sequence[str]) -> Series:
    """Forward-fill nulls with no limit, then backward-fill leading nulls from the first non-null value."""
    windows, fill_exprs = {}, {}
    for i, name in enumerate(columns):
        before, after = f"_before{i}", f"_after{i}"
        windows |= {
            before: PreviousNonNull(quoted(name)),
            after: NextNonNull(quoted(name)),
        }
        fill_exprs[name] = f"coalesce({quoted(name)}, {before}, {after})"
    return add_windows(series, windows).derive(fill_exprs).drop(*windows)


def clean(
    series: Series, columns: Sequence[str], clipper: Clipper = clip_iqr
) -> Series:
    """Clip outliers, then fill gaps, so that no spike leaks into a filled value."""
    return fill_gaps(clipper(series, columns), columns)


def with_interval(series: Series) -> Series:
    """Add ``interval_min``, the median sampling interval of each series in minutes (null for a single-row series)."""
    interval_exprs = {
        "interval_min": f"_median[0] / {double(_MICROSECONDS_PER_MINUTE)}"
    }
    return with_quantiles(
        _with_time_deltas(series), {"_median": "_gap"}, (0.5,), interval_exprs
    ).drop("_gap")


def median_gap_seconds(series: Series) -> float | None:
    """Return the median interval between consecutive timestamps across all series, or None if there are none."""
    row = exact_quantiles(
        derive(_with_time_deltas(series).rows, _all="0"),
        ["_all"],
        {"gap": "_gap"},
        (0.5,),
    ).first()
    return 60 * row.gap[0] / _MICROSECONDS_PER_MINUTE if row else None


def _with_time_deltas(series: Series) -> Series:
    return add_windows(series, {"_gap": Change("unix_micros(ts)", 1)})
