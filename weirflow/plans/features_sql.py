"""DuckDB reference queries for the feature engineering jobs."""

from collections.abc import Iterable, Mapping, Sequence

from weirflow.plans.cleaning_sql import (
    CLEANED_LEGACY_RECORDS,
    CLEANED_RECORDS,
    SAMPLING_INTERVALS,
)
from weirflow.plans.inputs_sql import expand_template
from weirflow.schemas import LEGACY_MEASUREMENTS, MEASUREMENTS

_INFLOWS = ("inflow_rate2", "inflow_cod", "inflow_nh3")
_OUTFLOWS = ("outflow_cod", "outflow_nh3")

# In these templates, {x} is the value expression and {s} is the offset, window size or span in rows.
_FRAME = "OVER (w ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING)"
_LAG = "lag({x}, {s}) OVER w"
_DIFF = "{x} - " + _LAG
_MEAN = f"CASE WHEN count({{x}}) {_FRAME} = {{s}} THEN avg({{x}}) {_FRAME} END"
_SUM = (
    f"CASE WHEN count({{x}}) {_FRAME} = {{s}} THEN coalesce(sum({{x}}) {_FRAME}, 0) END"
)
_EWMA = """sum({x} * if(n = 1, 1, 2 / ({s} + 1)) / pow(1 - 2 / ({s} + 1), n))
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * pow(1 - 2 / ({s} + 1), n - 1)"""


def legacy_steps(hours: float) -> str:
    return f"round_even({hours} * 60 / interval_min, 0)::BIGINT"


def _formulas_by_horizon(
    name_template: str,
    formula: str,
    value_expr: str,
    horizons: Iterable[float],
    legacy: bool = False,
) -> dict[str, str]:
    return {
        name_template.format(str(hours).replace(".", "p")): formula.format(
            x=value_expr, s=legacy_steps(hours) if legacy else int(12 * hours)
        )
        for hours in horizons
    }


def feature_groups(columns: Sequence[str]) -> dict[str, dict[str, str]]:
    """Group feature formulas by output column. Each column holds a single feature or an array of features."""
    total_aeration = (
        "("
        + " + ".join(
            f"coalesce({name}, 0)"
            for name in columns
            if "aeration" in name or "blower" in name
        )
        + ")"
    )

    def to_singleton_groups(features: Mapping[str, str]) -> dict[str, dict[str, str]]:
        return {name: {name: formula} for name, formula in features.items()}

    groups = {
        f"{x}_features": _formulas_by_horizon(x + "_lag{}h", _LAG, x, (0.5, 1, 2, 4))
        | _formulas_by_horizon(x + "_mean_{}h", _MEAN, x, (8, 12, 24))
        | _formulas_by_horizon(x + "_ewma_{}h", _EWMA, x, (12, 24))
        | _formulas_by_horizon(x + "_diff{}h", _DIFF, x, (1, 2))
        for x in _INFLOWS
    }
    groups |= {
        f"{x}_features": _formulas_by_horizon(x + "_lag{}h", _LAG, x, (1, 2, 4, 8, 12))
        for x in _OUTFLOWS
    }
    groups |= to_singleton_groups(
        {"mv_total": total_aeration}
        | _formulas_by_horizon("mv_total_lag{}h", _LAG, total_aeration, (0.5, 1, 2))
    )
    groups |= to_singleton_groups(
        _formulas_by_horizon("aeration_sum_{}h", _SUM, total_aeration, (8, 24))
    )
    groups |= {
        f"{x}_features": _formulas_by_horizon(x + "_lag{}h", _LAG, x, (0.5, 1, 2, 3))
        | _formulas_by_horizon(x + "_roll_mean_{}h", _MEAN, x, (3, 6))
        for x in columns
        if x.endswith("_do_meas")
    }
    groups |= to_singleton_groups(
        _formulas_by_horizon("bio2_mlss_meas_mean_{}h", _MEAN, "bio2_mlss_meas", (24,))
    )
    for inflow in _INFLOWS[:2]:
        for outflow in _OUTFLOWS:
            groups |= to_singleton_groups(
                {
                    f"{inflow}_to_{outflow}_ratio": f"{inflow} / nullif({outflow} + 1e-6, 0)",
                    f"{inflow}_minus_{outflow}": f"{inflow} - {outflow}",
                }
            )
    return groups


def _with_formulas(
    source_query: str, passthrough_columns: str, formulas: Mapping[str, str]
) -> str:
    return f"""
        SELECT plant_id, ts, {passthrough_columns}, {", ".join(f"{formula} AS {name}" for name, formula in formulas.items())}
        FROM (SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY ts) AS n FROM ({source_query}))
        WINDOW w AS (PARTITION BY plant_id ORDER BY ts)"""


def with_features(cleaned_query: str, columns: Sequence[str]) -> str:
    """Build a query that adds one column per feature to the cleaned rows."""
    formulas = {
        name: formula
        for group in feature_groups(columns).values()
        for name, formula in group.items()
    }
    return _with_formulas(cleaned_query, expand_template("$", columns), formulas)


def packed_columns_sql(columns: Sequence[str]) -> str:
    """Build the SELECT list of measurements and features for the packed output schema."""
    groups = feature_groups(columns).items()
    return ", ".join(
        [
            *columns,
            *(
                f"[{expand_template('$', group)}] AS {name}" if len(group) > 1 else name
                for name, group in groups
            ),
        ]
    )


FLAT_FEATURES = with_features(CLEANED_RECORDS, MEASUREMENTS)
DERIVED_FEATURE_NAMES = [
    name for group in feature_groups(MEASUREMENTS).values() for name in group
]


def _part(*substrings: str, prefixes: tuple[str, ...] = ("",)) -> str:
    names = [
        name
        for name in DERIVED_FEATURE_NAMES
        if name.startswith(prefixes)
        and any(substring in f"{name} " for substring in substrings)
    ]
    return f"SELECT plant_id, ts, {expand_template('$', names)} FROM ({FLAT_FEATURES})"


ADAPTIVE_FEATURES = (
    f"SELECT plant_id, ts, {packed_columns_sql(MEASUREMENTS)} FROM ({FLAT_FEATURES})"
)
LAGS_AND_DIFFERENCES = _part("_lag", "_diff", prefixes=("inflow", "outflow"))
TRAILING_MEANS_AND_SUMS = _part("_mean_", "_sum_", "mv_total ")
EXPONENTIAL_MEANS = _part("_ewma_")


def _legacy_formulas() -> dict[str, str]:
    total_aeration = "(coalesce(bio3_front_aeration_flow_meas, 0) + coalesce(bio3_end_aeration_flow_meas, 0))"
    dead_times = {
        "inflow_cod": 4.5,
        "inflow_nh3": 4.5,
        "inflow_rate3": 0.05,
        "bio3_mlss_meas": 0,
    }
    feature_specs = [
        *((f"{x}_dead_time", _LAG, x, [hours]) for x, hours in dead_times.items()),
        ("mv_total", "{x}", total_aeration, [0]),
        ("bio3_end_do_meas_lag{}h", _LAG, "bio3_end_do_meas", (0.5, 1, 2, 3)),
        ("mv_total_lag{}h", _LAG, total_aeration, (0.5, 1, 2)),
        ("do_roll_mean_{}h", _MEAN, "bio3_end_do_meas", (1, 3, 6)),
        *(
            (x + "_mean_{}h", _MEAN, x, [hours])
            for hours in (4, 8, 12, 24)
            for x in _INFLOWS[1:]
        ),
        ("aeration_sum_{}h", _SUM, total_aeration, (8, 24)),
        ("mlss_mean_{}h", _MEAN, "bio3_mlss_meas", (8, 24)),
        *(
            (x + "_lag{}h", _LAG, x, [hours])
            for hours in (2, 4, 8, 12, 24)
            for x in _OUTFLOWS
        ),
    ]
    return {
        name: formula
        for spec in feature_specs
        for name, formula in _formulas_by_horizon(*spec, legacy=True).items()
    }


LEGACY_FEATURES_WITH_INTERVAL = _with_formulas(
    f"SELECT * FROM ({CLEANED_LEGACY_RECORDS}) JOIN ({SAMPLING_INTERVALS}) USING (plant_id) WHERE n_times > 1",
    f"interval_min, {expand_template('$', LEGACY_MEASUREMENTS)}",
    _legacy_formulas(),
)
LEGACY_FEATURES = (
    f"SELECT * EXCLUDE (interval_min) FROM ({LEGACY_FEATURES_WITH_INTERVAL})"
)
