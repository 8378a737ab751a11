"""Forecast specification: measurements, features, targets and horizon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from weirflow.functions.expressions import array, derive, quoted
from weirflow.functions.tags import resolve_targets
from weirflow.operators.features import (
    DEFAULT_INTERVAL_SECONDS,
    DEFAULT_STEPS_AHEAD,
    Label,
    add_features,
    add_features_and_labels,
    add_latest_features,
    is_complete,
    packed_layout,
)
from weirflow.operators.recipes import Feature, adaptive_recipe
from weirflow.operators.series import Series


@dataclass(frozen=True)
class ForecastSpec:
    """The configuration needed to reproduce a feature set. ``targets`` defaults to all outflows."""

    measurements: Sequence[str]
    targets: Sequence[str] | None = None
    steps_ahead: int = DEFAULT_STEPS_AHEAD
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS
    # If False, the measurements are the only model inputs.
    builds_features: bool = True

    def __post_init__(self) -> None:
        if self.steps_ahead <= 0 or self.interval_seconds <= 0:
            raise ValueError(
                "The steps ahead and the sampling interval must be positive."
            )
        resolve_targets(self.measurements, self.targets)

    @property
    def interval_min(self) -> float:
        return self.interval_seconds / 60

    @cached_property
    def recipe(self) -> list[Feature]:
        return adaptive_recipe(self.measurements) if self.builds_features else []

    @cached_property
    def features(self) -> list[str]:
        """The names of all model inputs: the measurements, followed by the derived features."""
        return [*self.measurements, *(feature.name for feature in self.recipe)]

    @cached_property
    def labels(self) -> list[Label]:
        targets = resolve_targets(self.measurements, self.targets)
        return [Label.steps_ahead(target, self.steps_ahead) for target in targets]

    @property
    def has_all_features(self) -> str:
        return is_complete(self.measurements, self.recipe, self.interval_min)

    def add_features(self, cleaned: Series) -> Series:
        return add_features(cleaned, self.recipe, self.interval_min)

    def add_newest_features(self, cleaned: Series, count: int = 1) -> Series:
        return add_latest_features(cleaned, self.recipe, self.interval_min, count)

    def add_features_and_labels(self, cleaned: Series) -> Series:
        return add_features_and_labels(
            cleaned, self.measurements, self.recipe, self.labels, self.interval_min
        )

    def pack(
        self,
        df: DataFrame,
        leading_cols: Sequence[str],
        trailing_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Pack features into the published layout (an array per measurement), between leading and trailing columns."""
        arrays, feature_cols = packed_layout(self.recipe)
        packed_df = derive(
            df, {column: array(map(quoted, names)) for column, names in arrays.items()}
        )
        return packed_df.selectExpr(
            *map(
                quoted,
                (*leading_cols, *self.measurements, *feature_cols, *trailing_cols),
            )
        )

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Expand the arrays created by ``pack`` into one column per feature."""
        arrays, _ = packed_layout(self.recipe)
        exprs = {
            name: f"{quoted(column)}[{i}]"
            for column, names in arrays.items()
            for i, name in enumerate(names)
        }
        return derive(packed_df, exprs).drop(*arrays)
