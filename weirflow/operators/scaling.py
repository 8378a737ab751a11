"""Feature scaling with statistics that are robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from weirflow.functions.expressions import array, derive, double, quoted
from weirflow.operators.quantiles import exact_quantiles
from weirflow.operators.splits import TRAIN
from weirflow.sources.tables import create_small_dataframe


def safe_iqr_expr(quartiles: str) -> str:
    """Return SQL for the IQR, falling back to 1 if it is zero or just floating-point noise from a stuck sensor."""
    q1, q3 = f"{quartiles}[0]", f"{quartiles}[2]"
    return (
        f"IF({q3} - {q1} <= 1E-12D * greatest(abs({q1}), abs({q3})), 1D, {q3} - {q1})"
    )


@dataclass(frozen=True)
class RobustScaler:
    """Scales each feature using its exact median and interquartile range (IQR).

    MLlib's ``RobustScaler`` uses approximate quantiles and zeroes out a feature whose IQR is zero. This
    implementation divides such a feature by 1 instead.
    """

    features: Sequence[str]
    centers: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> RobustScaler | None:
        """Fit on the rows whose ``split`` is ``train``. Return None if there are no such rows."""
        feature_exprs = {name: quoted(name) for name in features}
        quartiles_df = exact_quantiles(
            rows.where(TRAIN), ["split"], feature_exprs, (0.25, 0.5, 0.75)
        )
        scales_expr = f"transform({array(feature_exprs.values())}, found -> struct(found[1] AS center, {safe_iqr_expr('found')} AS spread))"
        stats_row = (
            quartiles_df.selectExpr(f"{scales_expr} AS scales")
            .select("scales.center", "scales.spread")
            .first()
        )
        return cls(list(features), *stats_row) if stats_row else None

    @classmethod
    def identity(cls, features: Sequence[str]) -> RobustScaler:
        """Return a no-op scaler for models that use unscaled features."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled value."""
        statistics = zip(self.features, self.centers, self.spreads)
        return derive(
            df,
            {
                name: f"({quoted(name)} - {double(center)}) / {double(spread)}"
                for name, center, spread in statistics
            },
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        statistics = list(zip(self.features, self.centers, self.spreads))
        return create_small_dataframe(
            spark, statistics, "feature STRING, center DOUBLE, spread DOUBLE"
        )
