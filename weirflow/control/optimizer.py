"""Select the lowest-cost candidate setting for each row.

Candidates and their predictions are array columns on the snapshot's row, so the search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.control.bindings import with_cv, with_inputs
from weirflow.functions.control import (
    N_CANDIDATES,
    candidate_settings,
    control_cost,
    tracking_error,
)
from weirflow.functions.expressions import compiled_array, derive, summarize
from weirflow.models.linear import contribution_expr
from weirflow.models.predictors import apply_predictors
from weirflow.workspace import checkpoint

# A plant model maps a candidate's row to its predicted CV trajectory, as an array. It takes the columns for
# the current CV, the predicted steady-state CV and the horizon. It may also read ``candidate_mv`` or any other
# column of the snapshot or its settings, and may be a pandas UDF.
PlantModel = Callable[[Column, Column, Column], Column]

_TABULATED_STEPS = 64


def linear_predictions(model: str) -> str:
    """Build an expression for the CV that a linear model predicts for each candidate.

    The ``inputs``, followed by the setting, are matched to the model's terms by position. The result is null if the
    counts differ or the model is null. The inputs' contribution is the same for all candidates and is summed once.
    """
    per_candidate = f"transform(candidates, mv -> {_prediction(model, f'element_at({model}.terms, -1)', 'mv')})"
    return f"IF({_matches_input_count(model)}, transform(array({_input_contribution(model)}), _shared -> {per_candidate})[0], NULL)"


def _matches_input_count(model: str) -> str:
    return f"size({model}.terms) = size(inputs) + 1"


def _input_contribution(model: str) -> str:
    contributions = f"transform(inputs, (input, place) -> {contribution_expr(f'{model}.terms[place]', 'input.feature_value')})"
    return f"aggregate({contributions}, 0D, (total, added) -> total + added)"


def _prediction(model: str, last_term: str, mv: str) -> str:
    return f"{model}.intercept + (_shared + {contribution_expr(last_term, mv)})"


def _with_linear_predictions(rows: DataFrame) -> DataFrame:
    """Add ``linear_predictions`` for ``model``, unrolled over the fixed number of candidates to allow codegen."""
    shared_contribution = (
        f"IF({_matches_input_count('model')}, {_input_contribution('model')}, NULL)"
    )
    prepared = derive(
        rows,
        _fits=_matches_input_count("model"),
        _shared=shared_contribution,
        _term="try_element_at(model.terms, -1)",
    )
    prediction_exprs = (
        _prediction("model", "_term", f"get(candidates, {index})")
        for index in range(N_CANDIDATES)
    )
    return derive(prepared, predictions=compiled_array(prediction_exprs, "_fits")).drop(
        "_fits", "_shared", "_term"
    )


def with_candidates(rows: DataFrame) -> DataFrame:
    """Add the CV, the model inputs and the ``candidates`` to normalized snapshots with their settings."""
    return derive(with_inputs(with_cv(rows)), candidates=candidate_settings())


def with_predictions(rows: DataFrame, bundles: DataFrame | None = None) -> DataFrame:
    """Apply ``with_candidates`` and add ``predictions`` from each row's active model.

    Linear models are stored inline in the ``model`` column. Tree models are too large for that, so they stay in
    ``bundles`` and score rows in blocks, matched on ``model_path``. They predict null for rows missing a bound input.
    """
    linear_scored = _with_linear_predictions(with_candidates(rows))
    if bundles is None or "trained" not in bundles.columns:
        return linear_scored

    indexed = checkpoint(derive(linear_scored, _row="monotonically_increasing_id()"))
    needs_tree_model = "model IS NOT NULL AND model.terms IS NULL AND is_fully_bound"
    exploded = indexed.where(needs_tree_model).selectExpr(
        "*", "posexplode(candidates) AS (candidate_no, mv)"
    )
    sequence_expr = "array(array_append(inputs.feature_value, mv)) AS recent"
    tree_models = bundles.where("trained IS NOT NULL").selectExpr(
        "model_path", "get(trained.models, 0).predictor predictor"
    )
    scored = apply_predictors(
        exploded.selectExpr("model_path", "_row", "candidate_no", sequence_expr),
        tree_models,
        ["model_path"],
    )
    sorted_predictions = (
        "sort_array(collect_list(struct(candidate_no, prediction))).prediction"
    )
    row_predictions = summarize(scored, ["_row"], predictions=sorted_predictions)
    tree_scored = (
        indexed.where(needs_tree_model)
        .drop("predictions")
        .join(row_predictions, "_row", "left")
    )
    return (
        indexed.where(f"({needs_tree_model}) IS NOT TRUE")
        .unionByName(checkpoint(tree_scored))
        .drop("_row")
    )


def with_best_candidate(rows: DataFrame) -> DataFrame:
    """Add ``n_valid`` and the lowest-cost candidate's ``candidate_no``, ``proposal``, ``predicted_cv`` and ``cost``.

    Ties go to the first candidate. If there are no predictions, the proposal falls back to ``last_mv``.
    """
    costs_expr = f"zip_with(predictions, candidates, (y, mv) -> {control_cost(tracking_error('y'), 'mv')})"
    best = derive(
        derive(rows, _costs=costs_expr),
        n_valid="nvl(array_size(array_compact(_costs)), 0)",
        candidate_no="int(array_position(_costs, array_min(_costs))) - 1",
        cost="array_min(_costs)",
    )
    return derive(
        best.drop("_costs"),
        proposal="nvl(get(candidates, candidate_no), last_mv)",
        predicted_cv="nvl(get(predictions, candidate_no), target_sp)",
    )


def first_order_lag(decay_factor: float = 0.8) -> PlantModel:
    """Return a plant model in which the CV's distance from steady state is multiplied by ``decay_factor`` each step."""
    # Precompute the gains: exponentiation is slow, and every candidate of every snapshot uses the same values.
    precomputed_gains = F.lit(
        [1 - decay_factor**step for step in range(_TABULATED_STEPS)]
    )

    def predict_trajectory(cv: Column, settled_cv: Column, horizon: Column) -> Column:
        def predict_step(step: Column) -> Column:
            return cv + (settled_cv - cv) * F.coalesce(
                F.get(precomputed_gains, step), 1 - F.pow(F.lit(decay_factor), step)
            )

        return F.transform(F.sequence(F.lit(1), horizon), predict_step)

    return predict_trajectory


def best_over_horizon(
    rows: DataFrame, keys: Sequence[str], plant_model: PlantModel
) -> DataFrame:
    """Return the ``with_best_candidate`` columns per key, computing each candidate's cost over its full trajectory.

    ``predicted_cv`` is the trajectory's last step. Candidates are exploded into rows so that any column function can
    serve as the plant model; map-side aggregation reduces them again before the shuffle.
    """
    exploded = rows.selectExpr(
        "*",
        "posexplode_outer(IF(prediction_horizon > 0, predictions, NULL)) AS (candidate_no, settled_cv)",
    )
    exploded = derive(exploded, candidate_mv="get(candidates, candidate_no)")
    trajectory = plant_model(
        F.col("cv"), F.col("settled_cv"), F.col("prediction_horizon")
    )
    tracking_cost = f"aggregate(_path, 0D, (total, y) -> total + {tracking_error('y')})"
    candidate_costs = derive(
        exploded.withColumn(
            "_path", F.when(F.col("settled_cv").isNotNull(), trajectory)
        ),
        cost=f"IF(size(_path) > 0, {control_cost(tracking_cost, 'candidate_mv')}, NULL)",
        _end="try_element_at(_path, -1)",
    )
    best = summarize(
        candidate_costs,
        keys,
        n_valid="int(count(cost))",
        _best="min(IF(cost IS NULL, NULL, struct(cost, candidate_no, candidate_mv, _end)))",
        last_mv="first(last_mv)",
        target_sp="first(target_sp)",
    )
    return best.selectExpr(
        *keys,
        "n_valid",
        "_best.candidate_no",
        "nvl(_best.candidate_mv, last_mv) AS proposal",
        "nvl(_best._end, target_sp) AS predicted_cv",
        "_best.cost",
    )
