"""Score prediction messages, each of which contains a short history of records and references a model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import array, derive, summarize
from weirflow.functions.numeric import clip
from weirflow.models.linear import prediction, with_term_indices
from weirflow.models.predictors import apply_predictors
from weirflow.operators.cleaning import (
    clean,
    deduplicate_timestamps,
    outlier_fences,
    parse_records,
)
from weirflow.operators.features import add_features
from weirflow.operators.forecasting import ForecastSpec
from weirflow.operators.joins import lookup_join
from weirflow.schemas import MEASUREMENTS, MESSAGE_TARGETS
from weirflow.sources.payloads import explode_message_records
from weirflow.workspace import checkpoint

# Covers every feature that can be derived from a message's records.
_SPEC = ForecastSpec(MEASUREMENTS)

_MESSAGE_COLUMNS = ("request_id", "plant_id", "received_at")


def get_latest_cleaned_rows(records: DataFrame) -> DataFrame:
    """Return the timestamp ``ts`` and cleaned ``values`` of each message's latest record.

    Cleaning forward-fills the end of a series, so the latest row is just each measurement's last non-null value,
    clipped, and no interpolation is needed. A message arrives as a single row, so its records fit in one task.
    """
    is_first_expr = (
        "row_number() OVER (PARTITION BY request_id, ts ORDER BY record_no) = 1"
    )
    deduplicated = derive(
        parse_records(records, MEASUREMENTS), _is_first=is_first_expr
    ).where("_is_first")
    last_values = {
        name: f"max_by({name}, IF({name} IS NULL, NULL, ts))" for name in MEASUREMENTS
    }
    quartiles = {
        f"_{name}": f"percentile({name}, array(0.25D, 0.75D))" for name in MEASUREMENTS
    }
    stats = summarize(
        deduplicated, ["request_id"], last_values | quartiles, ts="max(ts)"
    )
    clip_expr = clip("value", *outlier_fences("pair[0]", "pair[1]"))
    values_expr = f"zip_with({array(last_values)}, {array(quartiles)}, (value, pair) -> {clip_expr})"
    return stats.selectExpr("request_id", "ts", f"{values_expr} AS values")


def score_messages(messages: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return each parsed message with its ``outcome`` and, if ``OK``, the timestamp ``ts`` and one column per forecast.

    ``bundles`` is either the uploads table or the model store. A trained bundle's inputs are recomputed from its saved
    feature names and interval; a message with a missing input is ``INCOMPLETE``. The outcome is ``NO_MODEL`` if the
    bundle is incomplete or references a feature that cannot be computed.
    """
    if "trained" not in bundles.columns:
        return _score_with_uploaded_bundles(messages, bundles)
    feature_indices = F.transform(
        "trained.feature_names",
        lambda name: F.array_position(F.lit(_SPEC.features), name) - 1,
    )
    trained_bundles = bundles.withColumn("places", feature_indices).where(
        "is_complete AND array_min(places) >= 0"
    )
    input_specs = trained_bundles.select("model_path", "places", "trained.interval_min")
    routed = checkpoint(
        lookup_join(messages.drop("payload"), input_specs, ["model_path"], "left")
    )
    results = _score_with_uploaded_bundles(
        routed.where("places IS NULL"), bundles.where("trained IS NULL")
    )
    return results.unionByName(
        _score_with_trained_bundles(routed.where("places IS NOT NULL"), trained_bundles)
    )


def _score_with_trained_bundles(messages: DataFrame, bundles: DataFrame) -> DataFrame:
    measurements_only = f"array_max(places) < {len(MEASUREMENTS)}"
    latest_rows = get_latest_cleaned_rows(
        explode_message_records(messages.where(measurements_only))
    )
    if not messages.where(f"NOT {measurements_only}").isEmpty():
        latest_rows = latest_rows.unionByName(
            _get_latest_feature_rows(messages.where(f"NOT {measurements_only}"))
        )
    inputs = derive(
        messages.join(latest_rows, "request_id", "left"),
        inputs="transform(places, place -> `values`[place])",
    )
    outcome = "CASE WHEN ts IS NULL THEN 'NO_DATA' WHEN exists(inputs, x -> x IS NULL) THEN 'INCOMPLETE' ELSE 'OK' END"
    requests = checkpoint(
        inputs.selectExpr(
            *_MESSAGE_COLUMNS, "model_path", f"{outcome} AS outcome", "ts", "inputs"
        )
    )

    valid_requests = requests.where("outcome = 'OK'").selectExpr(
        "model_path", "request_id", "array(inputs) AS recent"
    )
    per_target = valid_requests.withColumn(
        "target", F.explode(F.lit(list(MESSAGE_TARGETS)))
    )
    predictors = bundles.selectExpr("model_path", "inline(trained.models)")
    scored = apply_predictors(per_target, predictors, ["model_path", "target"])
    pivot_exprs = {
        target: f"max(IF(target = '{target}', prediction, NULL))"
        for target in MESSAGE_TARGETS
    }
    results = requests.join(
        summarize(scored, ["request_id"], pivot_exprs), "request_id", "left"
    )
    return results.selectExpr(
        *_MESSAGE_COLUMNS,
        "outcome",
        "IF(outcome = 'OK', ts, NULL) AS ts",
        *MESSAGE_TARGETS,
    )


def _get_latest_feature_rows(messages: DataFrame) -> DataFrame:
    """Like ``get_latest_cleaned_rows``, but append all derived features, computed at each message's ``interval_min``."""
    records = explode_message_records(messages).join(
        messages.select("request_id", "interval_min"), "request_id"
    )
    cleaned = clean(
        deduplicate_timestamps(
            parse_records(records, MEASUREMENTS), ["request_id"], "record_no"
        ),
        MEASUREMENTS,
    )
    featurized = add_features(cleaned, _SPEC.recipe, "interval_min")
    return featurized.last_rows().selectExpr(
        "request_id", "ts", f"{array(_SPEC.features)} AS values"
    )


def _score_with_uploaded_bundles(messages: DataFrame, bundles: DataFrame) -> DataFrame:
    latest_rows = get_latest_cleaned_rows(explode_message_records(messages))
    requests = messages.select(*_MESSAGE_COLUMNS, "model_path").join(
        latest_rows, "request_id", "left"
    )
    models = with_term_indices(bundles, MEASUREMENTS).selectExpr(
        "model_path", "targets", "true AS _has_model"
    )
    joined = lookup_join(requests, models, ["model_path"], "left")
    forecast_exprs = (
        f"""get(transform(filter(targets, model -> model.target = '{target}' AND ts IS NOT NULL),
                          model -> {prediction('model', '`values`')}), 0) AS {target}"""
        for target in MESSAGE_TARGETS
    )
    return joined.selectExpr(
        *_MESSAGE_COLUMNS,
        "CASE WHEN ts IS NULL THEN 'NO_DATA' WHEN _has_model THEN 'OK' ELSE 'NO_MODEL' END AS outcome",
        "IF(_has_model, ts, NULL) AS ts",
        *forecast_exprs,
    )
