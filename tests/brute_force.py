"""Row-by-row reference implementations on plain lists, used to verify the distributed versions."""

from __future__ import annotations

import statistics
from collections.abc import Sequence

import numpy as np

Values = Sequence[float | None]


def _known(values: Values) -> list[float]:
    return [value for value in values if value is not None]


def _clip_values(values: Values, lower: float, upper: float) -> Values:
    return [
        None if value is None else sorted([lower, value, upper])[1] for value in values
    ]


def fenced(values: Values) -> Values:
    if not _known(values):
        return values
    q1, q3 = np.quantile(_known(values), [0.25, 0.75])
    return _clip_values(values, q1 - 2.5 * (q3 - q1), q3 + 2.5 * (q3 - q1))


def within_three_sigma(values: Values) -> Values:
    if len(_known(values)) < 2:
        return values
    mean = statistics.fmean(_known(values))
    stddev = statistics.stdev(_known(values))
    return _clip_values(values, mean - 3 * stddev, mean + 3 * stddev)


def fill_missing(values: Values) -> Values:
    non_null_rows = [row for row, value in enumerate(values) if value is not None]
    if not non_null_rows:
        return values
    result = []
    for row in range(len(values)):
        prev_row = max((i for i in non_null_rows if i <= row), default=non_null_rows[0])
        next_row = min(
            (i for i in non_null_rows if i >= row), default=non_null_rows[-1]
        )
        weight = (
            min(row - prev_row, 10) / (next_row - prev_row)
            if prev_row < next_row
            else 0
        )
        result.append(values[prev_row] + (values[next_row] - values[prev_row]) * weight)
    return result


def feature(values: Values, kind: str, steps: int) -> Values:
    return [_feature_at(values, row, kind, steps) for row in range(len(values))]


def _feature_at(values: Values, row: int, kind: str, steps: int) -> float | None:
    if kind == "lead":
        return values[row + steps] if row + steps < len(values) else None
    if kind == "ewma":
        if row == 0 or steps == 0 or values[0] is None:
            return None
        mean = values[0]
        for value in values[1:row]:
            mean += (value - mean) * 2 / (steps + 1)
        return mean
    if row < steps:
        return None
    lagged = values[row - steps]
    window = values[row - steps : row]
    if kind == "lag":
        return lagged
    if kind == "diff":
        return None if None in (lagged, values[row]) else values[row] - lagged
    if None in window or (kind == "mean" and not window):
        return None
    return float(sum(window)) if kind == "sum" else sum(window) / steps


_FEATURE_SPECS = [
    ("inflow", "_lag", "lag", (0.5, 1, 2, 4)),
    ("inflow", "_mean_", "mean", (8, 12, 24)),
    ("inflow", "_ewma_", "ewma", (12, 24)),
    ("inflow", "_diff", "diff", (1, 2)),
    ("outflow", "_lag", "lag", (1, 2, 4, 8, 12)),
    ("do", "_lag", "lag", (0.5, 1, 2, 3)),
    ("do", "_roll_mean_", "mean", (3, 6)),
    ("mlss", "_mean_", "mean", (24,)),
    ("mv_total", "_lag", "lag", (0.5, 1, 2)),
]


def role_features(cleaned: dict[str, Values], interval_min: float) -> dict[str, Values]:
    """Compute all features for a table of cleaned columns."""
    features = {}
    aeration_columns = [
        values
        for name, values in cleaned.items()
        if "aeration" in name.lower() or "blower" in name.lower()
    ]
    if aeration_columns:
        features["mv_total"] = [
            float(sum(_known(row))) for row in zip(*aeration_columns)
        ]
        features |= {
            f"aeration_sum_{h}h": feature(
                features["mv_total"], "sum", round(h * 60 / interval_min)
            )
            for h in (8, 24)
        }
    sources = cleaned | ({"mv_total": features["mv_total"]} if aeration_columns else {})
    features |= {
        f"{name}{infix}{str(hours).replace('.', 'p')}h": feature(
            values, kind, round(hours * 60 / interval_min)
        )
        for name, values in sources.items()
        for keyword, infix, kind, horizons in _FEATURE_SPECS
        if keyword in name.lower()
        for hours in horizons
    }
    inflows, outflows = (
        [name for name in cleaned if keyword in name.lower()][:2]
        for keyword in ("inflow", "outflow")
    )
    for a in inflows:
        for b in outflows:
            pairs = list(zip(cleaned[a], cleaned[b]))
            features[f"{a}_to_{b}_ratio"] = [
                None if None in (x, y) or y == -1e-6 else x / (y + 1e-6)
                for x, y in pairs
            ]
            features[f"{a}_minus_{b}"] = [
                None if None in (x, y) else x - y for x, y in pairs
            ]
    return features


def random_values(
    rng: np.random.Generator, count: int, null_share: float = 0.1
) -> Values:
    """Generate a noisy series with spikes, duplicates and random nulls. Long series with nulls also get a long gap."""
    values = np.round(rng.normal(50, 5, count) + 400 * (rng.random(count) < 0.04), 1)
    null_mask = rng.random(count) < null_share
    null_mask[count // 3 : count // 3 + 35] |= null_share > 0 and count > 60
    return [
        None if is_null else float(value) for value, is_null in zip(values, null_mask)
    ]
