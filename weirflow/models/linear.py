"""Scoring for uploaded bundles, in which each target is a linear model with its own scaler.

Models are stored as table rows, so thousands of them can be applied with a join and a single expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import array, derive, quoted
from weirflow.operators.features import (
    DEFAULT_STEPS_AHEAD,
    add_features,
    add_latest_features,
)
from weirflow.operators.forecasting import ForecastSpec
from weirflow.operators.joins import lookup_join
from weirflow.operators.metrics import METRICS, regression_metrics
from weirflow.operators.recipes import prune_recipe
from weirflow.operators.series import LENGTH, POSITION, Series
from weirflow.operators.window_functions import Lead
from weirflow.operators.windows import add_windows


def contribution_expr(term: str, value: str) -> str:
    """Build the SQL expression for one term's contribution to a prediction. A spread of zero is treated as 1."""
    return f"{term}.weight * ({value} - {term}.center) / IF({term}.spread = 0, 1D, {term}.spread)"


def summarize_bundle_metrics(
    bundles: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Average each bundle's metrics over its scored targets, falling back to the metrics supplied at upload."""

    def metric_expr(name: str) -> str:
        stored_sum = f"aggregate(_scored, 0D, (total, scores) -> total + nvl(nanvl(scores.{name}, 0D), 0D))"
        return f"IF(size(_scored) > 0, {stored_sum} / size(_scored), nvl(nanvl(given_{name}, 0D), 0D)) AS {name}"

    return derive(
        bundles, _scored="nvl(array_compact(targets.metrics), array())"
    ).selectExpr(
        "model_path",
        "substring_index(model_path, '/', -1) AS model_name",
        *extra_columns,
        "size(_scored) AS n_scored",
        "IF(size(_scored) > 0, 'STORED', 'GIVEN') AS origin",
        *map(metric_expr, METRICS),
    )


def get_used_features(bundles: DataFrame, known_features: Sequence[str]) -> list[str]:
    """Return the known features that any complete plant-level bundle uses as an input or a target."""
    names_expr = "explode(array_union(flatten(array_compact(targets.terms)).feature, targets.target)) AS name"
    referenced_names = bundles.where("is_complete AND plant_id IS NOT NULL").selectExpr(
        names_expr
    )
    used = {
        row.name
        for row in referenced_names.where(F.col("name").isin(*known_features))
        .distinct()
        .collect()
    }
    return [name for name in known_features if name in used]


def with_term_indices(bundles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep complete bundles and add ``place`` to each target and term: its index in ``features``, or -1 if absent."""
    term_expr = "struct(int(array_position(_known, term.feature)) - 1 AS place, term.center, term.spread, term.weight)"
    model_expr = f"""struct(int(array_position(_known, model.target)) - 1 AS place, model.target, model.intercept,
                       transform(model.terms, term -> {term_expr}) AS terms)"""
    complete_bundles = bundles.where("is_complete").withColumn(
        "_known", F.lit(list(features)).cast("array<string>")
    )
    return derive(
        complete_bundles, targets=f"transform(targets, model -> {model_expr})"
    ).drop("_known")


def prediction(model: str, values: str) -> str:
    """Build SQL that applies a target from ``with_term_indices`` to a feature array. Null if a required value is null."""
    contribution = contribution_expr("term", f"get({values}, term.place)")
    return f"{model}.intercept + aggregate({model}.terms, 0D, (total, term) -> total + {contribution})"


def _score_by_plant(
    rows: DataFrame, bundles: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join each row to every target of its plant's complete bundles, adding ``prediction`` and ``_values``."""
    plant_bundles = with_term_indices(bundles.where("plant_id IS NOT NULL"), features)
    models = plant_bundles.selectExpr(
        "plant_id", "model_path", "predict_steps", "explode(targets) AS _model"
    )
    values = f"CAST({array(map(quoted, features))} AS ARRAY<DOUBLE>)"
    joined = lookup_join(derive(rows, _values=values), models, ["plant_id"])
    return derive(
        joined, target="_model.target", prediction=prediction("_model", "_values")
    )


def forecast_newest(
    cleaned: Series, bundles: DataFrame, spec: ForecastSpec
) -> DataFrame:
    """Forecast each bundle target from the latest of its plant's ``n_history`` rows, even if that row is incomplete."""
    features = get_used_features(bundles, spec.features)
    featurized = add_latest_features(
        cleaned.derive(n_history=LENGTH),
        prune_recipe(spec.recipe, features),
        spec.interval_min,
    )
    scored = _score_by_plant(featurized.last_rows(), bundles, features)
    return scored.select(
        "model_path", "target", "plant_id", "ts", "n_history", "prediction"
    )


def backtest(cleaned: Series, bundles: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Compute each bundle target's error metrics over its plant's full history, at the bundle's forecast horizon."""
    features = get_used_features(bundles, spec.features)
    featurized = add_features(
        cleaned, prune_recipe(spec.recipe, features), spec.interval_min
    )
    # Only measurements can be targets, and they come first in the feature list.
    n_measurements = len(set(features) & set(spec.measurements))
    measured_expr = f"IF(_model.place < {n_measurements}, get(_values, _model.place), NULL) AS _measured"

    keys = ("model_path", "target", "plant_id")
    scored = _score_by_plant(featurized.rows, bundles, features)
    projected = scored.selectExpr(
        *keys, "ts", POSITION, LENGTH, "predict_steps", "prediction", measured_expr
    )
    label = Lead(
        "_measured", f"IF(predict_steps > 0, predict_steps, {DEFAULT_STEPS_AHEAD})"
    )
    labelled = add_windows(
        replace(featurized, rows=projected, keys=keys), {"label": label}
    )
    return regression_metrics(
        labelled.rows, keys, "prediction", "label"
    ).withColumnRenamed("n_rows", "n_scored")
