"""Feature and label generation for cleaned, wide-format series.

``interval_min`` is the sampling interval used to convert a feature's hours to a row count. It is either a number
of minutes or, when the interval varies by series, a SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from weirflow.functions.expressions import quoted
from weirflow.functions.times import hours_to_steps
from weirflow.operators.recipes import MV_TOTAL, Feature, format_hours
from weirflow.operators.series import LENGTH, POSITION, Series
from weirflow.operators.splits import row_count_windows, with_row_numbers
from weirflow.operators.window_functions import (
    Change,
    DecayedSum,
    Lag,
    Lead,
    Steps,
    TrailingMean,
    TrailingSum,
    WindowFunction,
)
from weirflow.operators.windows import add_windows

DEFAULT_INTERVAL_SECONDS = 300
DEFAULT_STEPS_AHEAD = 8


@dataclass(frozen=True)
class Label:
    """A label column ``name`` that holds the value of ``target`` from ``steps`` rows ahead."""

    name: str
    target: str
    steps: Steps

    @classmethod
    def steps_ahead(cls, target: str, steps: int) -> Label:
        return cls(f"{target}_lead{steps}steps", target, steps)

    @classmethod
    def hours_ahead(cls, target: str, hours: float, interval_min: float | str) -> Label:
        return cls(
            f"{target}_lead{format_hours(hours)}h",
            target,
            hours_to_steps(hours, interval_min),
        )


def _exponential_mean(value: str, span: Steps) -> DecayedSum:
    """Build an exponentially weighted moving average (EWMA) of all preceding rows, seeded with the first value."""
    alpha = f"(2D / (greatest({span}, 1) + 1))"
    decay = 1 - 2 / (max(span, 1) + 1) if isinstance(span, int) else f"1 - {alpha}"
    return DecayedSum(f"IF({POSITION} = 0, {value}, {alpha} * {value})", decay)


_WINDOW_BY_KIND = {
    "lag": Lag,
    "diff": Change,
    "mean": TrailingMean,
    "sum": TrailingSum,
    "ewma": _exponential_mean,
}


def _is_warmed_up(feature: Feature, steps: Steps) -> str:
    """Return a row-position predicate for whether a window feature is defined, assuming its input has no nulls."""
    has_history = f"{POSITION} >= {1 if feature.kind == 'ewma' else steps}"
    return (
        f"{has_history} AND {steps} > 0"
        if feature.kind in ("mean", "ewma")
        else has_history
    )


def add_features(
    series: Series,
    recipe: Sequence[Feature],
    interval_min: float | str,
    extra_windows: Mapping[str, WindowFunction] | None = None,
) -> Series:
    """Add a recipe's features to a cleaned series, computing ``extra_windows`` in the same shuffle."""
    row_exprs = {
        feature.name: feature.source for feature in recipe if feature.kind == "row"
    }
    step_columns = {}
    windows = {}
    null_mask_exprs = {}
    for feature in recipe:
        if feature.kind == "row":
            continue
        source = quoted(feature.source)
        steps = hours_to_steps(feature.hours, interval_min)
        if isinstance(steps, str):
            column = f"_steps{format_hours(feature.hours)}"
            step_columns[column], steps = steps, column
        windows[feature.name] = _WINDOW_BY_KIND[feature.kind](source, steps)
        if feature.kind == "ewma":
            is_defined = f"{source} IS NOT NULL AND {_is_warmed_up(feature, steps)}"
            null_mask_exprs[feature.name] = (
                f"IF({is_defined}, {quoted(feature.name)}, NULL)"
            )
    with_features = add_windows(
        series.derive(row_exprs | step_columns), {**windows, **(extra_windows or {})}
    )
    return with_features.derive(null_mask_exprs).drop(*step_columns)


def add_latest_features(
    series: Series, recipe: Sequence[Feature], interval_min: float, count: int = 1
) -> Series:
    """Return the tail of each cleaned series, with features matching ``add_features`` on the last ``count`` rows.

    Only EWMA features read the full history. All others are computed on just the rows in the lookback window.
    """
    ewma_recipe = [feature for feature in recipe if feature.kind == "ewma"]
    other_recipe = [feature for feature in recipe if feature.kind != "ewma"]
    lookback = max(
        (hours_to_steps(feature.hours, interval_min) for feature in recipe), default=0
    )
    return add_features(
        add_features(series, ewma_recipe, interval_min).tail(lookback + count),
        other_recipe,
        interval_min,
    )


def is_complete(
    measurements: Sequence[str], recipe: Sequence[Feature], interval_min: float | str
) -> str:
    """Return a predicate for cleaned rows with no null measurement or feature, without referencing window features.

    Prefer it to ``dropna``: one condition over dozens of computed columns takes the optimizer exponential time.
    """
    row_level_cols = [
        *measurements,
        *(feature.name for feature in recipe if feature.kind == "row"),
    ]
    conditions = [f"{quoted(name)} IS NOT NULL" for name in row_level_cols]
    for kind in _WINDOW_BY_KIND:
        by_hours = sorted(
            (feature for feature in recipe if feature.kind == kind),
            key=lambda feature: feature.hours,
        )
        # Checking the shortest and longest window of each kind also covers those in between.
        extremes = by_hours[:1] + by_hours[-1:]
        conditions += [
            _is_warmed_up(feature, hours_to_steps(feature.hours, interval_min))
            for feature in extremes
        ]
    return " AND ".join(dict.fromkeys(conditions))


def add_features_and_labels(
    series: Series,
    measurements: Sequence[str],
    recipe: Sequence[Feature],
    labels: Sequence[Label],
    interval_min: float | str,
) -> Series:
    """Add features and labels to a cleaned series, and number the rows where all of them are non-null.

    Complete rows get ``row_no`` from 1 to ``n_rows``; the others get null. Completeness is known in advance,
    so numbering needs no second pass over the wide result.
    """
    has_labels = [f"{POSITION} + {label.steps} < {LENGTH}" for label in labels]
    is_usable = " AND ".join(
        [is_complete(measurements, recipe, interval_min), *has_labels]
    )
    windows = {
        label.name: Lead(quoted(label.target), label.steps) for label in labels
    } | row_count_windows(is_usable)
    return with_row_numbers(
        add_features(series, recipe, interval_min, windows), is_usable
    )


def packed_layout(recipe: Sequence[Feature]) -> tuple[dict[str, list[str]], list[str]]:
    """Build the packed layout: one ``<measurement>_features`` array per measurement with multiple features.

    Returns the feature names in each array, and the ordered names of all feature columns after packing.
    """
    arrays, columns = {}, []
    for source, features in groupby(recipe, key=lambda feature: feature.source):
        names = [feature.name for feature in features]
        if len(names) > 1 and source != MV_TOTAL:
            arrays.setdefault(f"{source}_features", []).extend(names)
            names = [f"{source}_features"]
        columns += names
    return arrays, list(dict.fromkeys(columns))
