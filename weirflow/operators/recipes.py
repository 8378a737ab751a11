"""Which features are built from which measurements."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import product

from weirflow.functions.expressions import quoted
from weirflow.functions.numeric import ratio, total
from weirflow.functions.tags import filter_by_role

MV_TOTAL = "mv_total"

# The features of each process role, as (name pattern, kind, hours). The aeration tags act through their sum.
ROLE_FEATURES = {
    "inflow": (
        ("{tag}_lag{hours}h", "lag", (0.5, 1, 2, 4)),
        ("{tag}_mean_{hours}h", "mean", (8, 12, 24)),
        ("{tag}_ewma_{hours}h", "ewma", (12, 24)),
        ("{tag}_diff{hours}h", "diff", (1, 2)),
    ),
    "outflow": (("{tag}_lag{hours}h", "lag", (1, 2, 4, 8, 12)),),
    MV_TOTAL: (
        ("{tag}_lag{hours}h", "lag", (0.5, 1, 2)),
        ("aeration_sum_{hours}h", "sum", (8, 24)),
    ),
    "do": (
        ("{tag}_lag{hours}h", "lag", (0.5, 1, 2, 3)),
        ("{tag}_roll_mean_{hours}h", "mean", (3, 6)),
    ),
    "mlss": (("{tag}_mean_{hours}h", "mean", (24,)),),
}

# This many of the first inflow tags are compared with as many of the first outflow tags.
COMPARED_TAGS = 2

# In the older layout, the hours until each disturbance reaches the end of the basin.
DEAD_TIMES = {
    "inflow_cod": 4.5,
    "inflow_nh3": 4.5,
    "inflow_rate3": 0.05,
    "bio3_mlss_meas": 0,
}

# In the older layout, the hours that each target is forecast ahead.
LEGACY_HORIZONS = {"bio3_end_do_meas": 0.5, "outflow_cod": 8, "outflow_nh3": 8}


@dataclass(frozen=True)
class Feature:
    """A built column.

    ``kind`` is ``lag``, ``diff``, ``mean``, ``sum`` or ``ewma`` over ``hours`` of the column ``source``. For
    the kind ``row``, ``source`` is an expression over the measurements of the same row.
    """

    name: str
    kind: str
    source: str
    hours: float = 0


def format_hours(hours: float) -> str:
    """Hours as part of a column name. A dot would read as field access, so 0.5 is ``0p5``."""
    return f"{hours:g}".replace(".", "p")


def _features_for_horizons(
    tag: str, pattern: str, kind: str, horizons: Sequence[float]
) -> list[Feature]:
    return [
        Feature(pattern.format(tag=tag, hours=format_hours(hours)), kind, tag, hours)
        for hours in horizons
    ]


def role_features(tag: str, role: str) -> list[Feature]:
    """The features that one role gives one tag."""
    return [
        feature
        for family in ROLE_FEATURES[role]
        for feature in _features_for_horizons(tag, *family)
    ]


def adaptive_recipe(columns: Sequence[str]) -> list[Feature]:
    """The features for any set of measurements, chosen by the roles that their names show."""
    recipe = []
    for role in ROLE_FEATURES:
        if role != MV_TOTAL:
            recipe += [
                feature
                for tag in filter_by_role(columns, role)
                for feature in role_features(tag, role)
            ]
        elif aeration := filter_by_role(columns, "aeration"):
            recipe += [
                Feature(MV_TOTAL, "row", total(map(quoted, aeration))),
                *role_features(MV_TOTAL, role),
            ]
    compared = (
        filter_by_role(columns, role)[:COMPARED_TAGS] for role in ("inflow", "outflow")
    )
    for inflow, outflow in product(*compared):
        recipe.append(
            Feature(
                f"{inflow}_to_{outflow}_ratio",
                "row",
                ratio(quoted(inflow), quoted(outflow)),
            )
        )
        recipe.append(
            Feature(
                f"{inflow}_minus_{outflow}",
                "row",
                f"{quoted(inflow)} - {quoted(outflow)}",
            )
        )
    return list(dict.fromkeys(recipe))


def prune_recipe(recipe: Sequence[Feature], names: Collection[str]) -> list[Feature]:
    """The part of a recipe that builds the named features."""
    needed = {*names, *(feature.source for feature in recipe if feature.name in names)}
    return [feature for feature in recipe if feature.name in needed]


def legacy_recipe() -> list[Feature]:
    """The fixed features of the older record layout."""
    oxygen = "bio3_end_do_meas"
    air = ("bio3_front_aeration_flow_meas", "bio3_end_aeration_flow_meas")
    lag = "{tag}_lag{hours}h"
    mean = "{tag}_mean_{hours}h"

    def side_by_side(
        side: str, pattern: str, kind: str, horizons: Sequence[float]
    ) -> list[Feature]:
        cod, nh3 = (
            _features_for_horizons(f"{side}_{pollutant}", pattern, kind, horizons)
            for pollutant in ("cod", "nh3")
        )
        return [feature for pair in zip(cod, nh3) for feature in pair]

    return [
        *(
            Feature(f"{tag}_dead_time", "lag", tag, hours)
            for tag, hours in DEAD_TIMES.items()
        ),
        Feature(MV_TOTAL, "row", total(air)),
        *_features_for_horizons(oxygen, lag, "lag", (0.5, 1, 2, 3)),
        *_features_for_horizons(MV_TOTAL, lag, "lag", (0.5, 1, 2)),
        *_features_for_horizons(oxygen, "do_roll_mean_{hours}h", "mean", (1, 3, 6)),
        *side_by_side("inflow", mean, "mean", (4, 8, 12, 24)),
        *_features_for_horizons(MV_TOTAL, "aeration_sum_{hours}h", "sum", (8, 24)),
        *_features_for_horizons(
            "bio3_mlss_meas", "mlss_mean_{hours}h", "mean", (8, 24)
        ),
        *side_by_side("outflow", lag, "lag", (2, 4, 8, 12, 24)),
    ]
