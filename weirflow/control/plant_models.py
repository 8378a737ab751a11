"""Train plant models on a controller's snapshots to predict its CV from its inputs and setting.

The models use the optimiser's feature layout: the bound inputs in order, followed by the setting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.control.bindings import with_cv, with_inputs
from weirflow.control.configs import INSTANCE_KEYS, INPUT_LAYOUT
from weirflow.control.optimizer import linear_predictions
from weirflow.functions.expressions import derive, summarize
from weirflow.models.predictors import apply_predictors
from weirflow.operators.features import DEFAULT_STEPS_AHEAD
from weirflow.operators.joins import lookup_join
from weirflow.operators.metrics import METRICS, regression_metrics
from weirflow.operators.series import Series
from weirflow.operators.splits import (
    HAS_EVERY_SPLIT,
    MAX_SEQUENCE_LENGTH,
    N_BEFORE_TEST,
    TEST,
    TRAIN,
    row_count_windows,
    describe_splits,
    sequence_length_sql,
    with_row_numbers,
)
from weirflow.operators.window_functions import Lead, TrailingArray
from weirflow.operators.windows import add_windows
from weirflow.workspace import checkpoint

# The ridge penalty on standardised inputs, expressed as an equivalent number of rows. It stabilises fits on short
# histories, and its effect shrinks as the row count grows.
RIDGE_ROWS = 1.0

_CV_NAME = (
    "get(filter(feature_bindings, binding -> binding.kind = 'CV'), 0).feature_name"
)


def label_snapshots(
    snapshots: Series, steps_ahead: int = DEFAULT_STEPS_AHEAD
) -> Series:
    """Add ``features`` and a ``label``, which is the CV ``steps_ahead`` snapshots later.

    The snapshots must include their settings and ``mv_tag``. Those with every input and a label are numbered for
    splitting. ``is_later`` flags the snapshots that follow all training and validation rows.
    """
    bound = snapshots.transform(with_cv).transform(with_inputs)
    prepared = bound.derive(setting="tag_values[mv_tag]").drop(
        "tag_values", "feature_bindings", "mv_tag"
    )
    labelled = add_windows(
        prepared, {"label": Lead("IF(cv_missing, NULL, cv)", steps_ahead)}
    ).derive(
        is_usable="is_fully_bound AND setting IS NOT NULL AND label IS NOT NULL",
        features="array_append(inputs.feature_value, setting)",
    )
    with_counts = add_windows(labelled, row_count_windows("is_usable")).derive(
        _earlier="usable_before"
    )
    return (
        with_row_numbers(with_counts, "is_usable")
        .derive(is_later=f"_earlier >= {N_BEFORE_TEST}")
        .drop("_earlier")
    )


def with_recorded_setting_predictions(rows: DataFrame, **models: str) -> DataFrame:
    """Add one column per keyword, holding that linear model's prediction for the snapshot's recorded setting."""
    prediction_exprs = {
        name: f"{linear_predictions(model)}[0]" for name, model in models.items()
    }
    return derive(derive(rows, candidates="array(setting)"), prediction_exprs)


def _ridge_weights(covariances: pa.Array, counts: pa.Array) -> pa.Array:
    """Solve for ridge weights on standardised inputs, given flattened covariance matrices with the label last."""
    weights = []
    for flat_matrix, count in zip(covariances.to_pylist(), counts.to_pylist()):
        matrix = np.nan_to_num(
            np.reshape(flat_matrix, (round(len(flat_matrix) ** 0.5), -1)),
            posinf=0,
            neginf=0,
        )
        stddevs = np.sqrt(np.diag(matrix)[:-1])
        scale = 1 / np.where(stddevs > 0, stddevs, 1)
        regularised = (
            matrix[:-1, :-1] * np.outer(scale, scale)
            + np.eye(len(scale)) * RIDGE_ROWS / count
        )
        weights.append(np.linalg.solve(regularised, matrix[:-1, -1] * scale))
    return pa.array(weights, pa.list_(pa.float64()))


def fit_linear(examples: DataFrame) -> DataFrame:
    """Fit a ridge regression per instance and return it in the ``model`` struct column.

    Spark aggregates the training rows into means and covariances, so the work stays distributed for any history
    length and only one small matrix per instance is solved in Python.
    """
    vectors = derive(
        examples.where(f"{TRAIN} AND {HAS_EVERY_SPLIT}"),
        _vector="array_append(features, label)",
    )
    matrix_rows = vectors.selectExpr(
        *INSTANCE_KEYS, "_vector", "posexplode(_vector) AS (i, a)"
    )
    cells = matrix_rows.selectExpr(
        *INSTANCE_KEYS, "i", "a", "posexplode(_vector) AS (j, b)"
    )
    moments = summarize(
        cells,
        [*INSTANCE_KEYS, "i", "j"],
        count="count(*)",
        mean="avg(a)",
        covariance="covar_pop(a, b)",
    )
    matrices = summarize(
        moments,
        INSTANCE_KEYS,
        count="max(count)",
        covariances="sort_array(collect_list(struct(i, j, covariance))).covariance",
        scales="sort_array(collect_list(IF(i = j, struct(i, mean, sqrt(covariance) AS deviation), NULL)))",
    )
    fitted = matrices.withColumn(
        "weights", F.arrow_udf(_ridge_weights, "array<double>")("covariances", "count")
    )
    term = "struct(scales[i].mean AS center, scales[i].deviation AS spread, weight AS weight)"
    terms = f"transform(weights, (weight, i) -> {term})"
    return fitted.selectExpr(
        *INSTANCE_KEYS,
        f"struct(element_at(scales, -1).mean AS intercept, {terms} AS terms) AS model",
    )


def train_linear(examples: DataFrame) -> DataFrame:
    """Train a linear ``model`` per instance with usable snapshots, and add split sizes, baseline and test metrics."""
    models = checkpoint(fit_linear(examples))
    test_predictions = with_recorded_setting_predictions(
        lookup_join(examples.where(TEST), models, INSTANCE_KEYS), prediction="model"
    )
    evaluated = models.join(
        regression_metrics(test_predictions, INSTANCE_KEYS, "prediction", "label").drop(
            "n_rows"
        ),
        "instance_id",
    )
    return describe_splits(examples, INSTANCE_KEYS, "label").join(
        evaluated, "instance_id", "left"
    )


def linear_models_to_bundles(
    trained: DataFrame,
    configs: DataFrame,
    prefix: str,
    steps_ahead: int = DEFAULT_STEPS_AHEAD,
) -> DataFrame:
    """Convert linear plant models to bundle rows, each with its ``instance_id`` and ``layout``."""
    named_terms = f"""zip_with({INPUT_LAYOUT}, model.terms,
                         (name, term) -> struct(name AS feature, term.center, term.spread, term.weight))"""
    linear_fields = f"model.intercept, {named_terms} AS terms"
    return _bundle_rows(
        trained.where("model IS NOT NULL"), configs, prefix, steps_ahead, linear_fields
    )


def tree_models_to_bundles(
    trained: DataFrame,
    configs: DataFrame,
    prefix: str,
    steps_ahead: int = DEFAULT_STEPS_AHEAD,
) -> DataFrame:
    """Convert the tree models from ``train_each`` to bundle rows, like ``linear_models_to_bundles``.

    The models go in the ``trained`` column, as in the model store. Neural networks are excluded because they need a
    history of recorded settings, which a slot does not receive.
    """
    terms_type = (
        "ARRAY<STRUCT<feature: STRING, center: DOUBLE, spread: DOUBLE, weight: DOUBLE>>"
    )
    linear_fields = f"double(NULL) AS intercept, CAST(NULL AS {terms_type}) AS terms"
    trained_expr = f"""struct(double(NULL) AS interval_min, n_train, n_test, baseline_rmse, {INPUT_LAYOUT} AS feature_names,
                       array(struct({_CV_NAME} AS target, predictor)) AS models) AS trained"""
    return _bundle_rows(
        trained.where("predictor.ensemble IS NOT NULL"),
        configs,
        prefix,
        steps_ahead,
        linear_fields,
        trained_expr,
    )


def _bundle_rows(
    trained: DataFrame,
    configs: DataFrame,
    prefix: str,
    steps_ahead: int,
    linear_fields: str,
    *extra_exprs: str,
) -> DataFrame:
    models = trained.join(
        configs.select(*INSTANCE_KEYS, "feature_bindings"), "instance_id"
    )
    return models.withColumn(
        "model_path", F.concat(F.lit(prefix), "instance_id")
    ).selectExpr(
        "model_path",
        "bigint(NULL) AS plant_id",
        "current_timestamp() AS saved_at",
        "true AS is_complete",
        f"{steps_ahead} AS predict_steps",
        f"array(struct({_CV_NAME} AS target, {linear_fields}, struct({', '.join(METRICS)}) AS metrics)) AS targets",
        *(f"double(NULL) AS given_{name}" for name in METRICS),
        *INSTANCE_KEYS,
        f"{INPUT_LAYOUT} AS layout",
        *extra_exprs,
    )


def load_into_slot(
    configs: DataFrame, trained_bundles: DataFrame, role: str
) -> DataFrame:
    """Set each config's ``role`` slot to the path of its instance's trained bundle.

    The slot is left unchanged if the bundle's feature layout no longer matches the config's bindings.
    """
    bundle_paths = trained_bundles.selectExpr(
        *INSTANCE_KEYS, "model_path AS _path", "layout AS _layout"
    )
    slot_column = f"{role}_model_path"
    loaded = derive(
        configs.join(bundle_paths, "instance_id", "left"),
        {slot_column: f"IF(_layout = {INPUT_LAYOUT}, _path, {slot_column})"},
    )
    return loaded.drop("_path", "_layout")


def with_lookback(labelled: Series) -> Series:
    """Add ``lead_up``, a lookback window of the preceding snapshots' recorded inputs and settings, oldest first.

    The window plus the current snapshot spans one training sequence. Entries missing an input or setting are dropped.
    """
    trailing_features = TrailingArray(
        "IF(is_fully_bound AND setting IS NOT NULL, features, NULL)",
        MAX_SEQUENCE_LENGTH - 1,
    )
    lookback_expr = f"array_compact(slice(_recorded, -{sequence_length_sql()}, {sequence_length_sql()} - 1))"
    return (
        add_windows(labelled, {"_recorded": trailing_features})
        .derive(lead_up=lookback_expr)
        .drop("_recorded")
    )


def with_learned_predictions(
    series: Series, predictors: DataFrame, lookback_expr: str = "array()"
) -> DataFrame:
    """Add the ``predictions`` of each instance's ``predictor`` for the ``candidates`` of fully bound snapshots.

    A recurrent predictor first reads the time steps in ``lookback_expr``. Only the last step uses the candidate.
    """
    exploded = series.rows.where("is_fully_bound").selectExpr(
        "*", "posexplode(candidates) AS (candidate_no, mv)"
    )
    sequence_expr = (
        f"concat({lookback_expr}, array(array_append(inputs.feature_value, mv)))"
    )
    model_inputs = exploded.selectExpr(
        *series.keys, "seq", "candidate_no", f"{sequence_expr} AS recent"
    )
    scored = apply_predictors(model_inputs, predictors, series.keys)
    sorted_predictions = (
        "sort_array(collect_list(struct(candidate_no, prediction))).prediction"
    )
    return series.to_frame().join(
        summarize(scored, ["seq"], predictions=sorted_predictions), "seq", "left"
    )
