"""Store trained models in DataFrame columns and run batch inference with them.

A *predictor* selects and scales a subset of a row's features and passes them to either a tree ensemble or a recurrent
network. It is a plain struct, so thousands of predictors can be stored, joined and applied like any other column. A
large ensemble may be split across several rows, called *parts*, whose tree outputs are summed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.functions.expressions import (
    derive,
    column_list,
    quoted,
    extend_schema,
    summarize,
)
from weirflow.models import lstm
from weirflow.models.families import RecurrentParams
from weirflow.models.trees import Ensemble
from weirflow.operators.joins import cogroup, lookup_join
from weirflow.operators.series import choose_num_partitions
from weirflow.session import BLOCK_ROWS, setting
from weirflow.workspace import checkpoint

ENSEMBLE_TYPE = """STRUCT<sizes: ARRAY<INT>, features: ARRAY<INT>, thresholds: ARRAY<DOUBLE>, jumps: ARRAY<INT>,
                     outputs: ARRAY<INT>>"""
NETWORK_TYPE = "STRUCT<units: INT, layers: INT, weights: ARRAY<FLOAT>>"
SCALES_TYPE = "ARRAY<STRUCT<place: INT, center: DOUBLE, spread: DOUBLE>>"

# The prediction is ``offset + unit * output``, where the output comes from the ensemble or the network, whichever is
# not null. If ``scales`` is null, the features are used unchanged.
PREDICTOR_FIELDS = {
    "scales": SCALES_TYPE,
    "offset": "DOUBLE",
    "unit": "DOUBLE",
    "ensemble": ENSEMBLE_TYPE,
    "network": NETWORK_TYPE,
}
PREDICTOR_TYPE = (
    "STRUCT<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in PREDICTOR_FIELDS.items())
    + ">"
)

# Approximate number of model replicas one task creates. Beyond this, replication fans out over multiple stages.
_FAN_OUT = 8
# Cost of scoring one row and of loading one model, relative to transforming one row.
_ROW_COST, _MODEL_COST = 8, 1_000


def pack_predictor(df: DataFrame) -> DataFrame:
    """Pack the ``PREDICTOR_FIELDS`` columns into a ``predictor`` struct, using null for any that are missing."""
    fields = (
        f"CAST({name if name in df.columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in PREDICTOR_FIELDS.items()
    )
    return derive(df, predictor=f"struct({', '.join(fields)})").drop(*PREDICTOR_FIELDS)


def scale_features_expr(features: str, scales: str) -> str:
    return f"transform({scales}, scale -> ({features}[scale.place] - scale.center) / scale.spread)"


def truncate_ensemble_expr(ensemble: str, max_trees: str) -> str:
    """Return a SQL expression that truncates an ensemble to at most ``max_trees`` trees."""
    sizes = f"slice({ensemble}.sizes, 1, {max_trees})"
    n_nodes = f"aggregate({sizes}, 0, (total, nodes) -> total + nodes)"
    node_fields = (
        f"slice({ensemble}.{name}, 1, {n_nodes}) AS {name}"
        for name in Ensemble._fields[1:]
    )
    return f"struct({sizes} AS sizes, {', '.join(node_fields)})"


def merge_predictor_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's parts, ordered by ``part``, into a single ``predictor``."""
    sorted_parts = "array_sort(collect_list(struct(part, predictor)), (a, b) -> a.part - b.part).predictor"
    ensemble_fields = ", ".join(
        f"flatten(_parts.ensemble.{name}) AS {name}" for name in Ensemble._fields
    )
    fields = {name: f"_parts[0].{name}" for name in PREDICTOR_FIELDS}
    merged_fields = fields | {
        "ensemble": f"IF({fields['ensemble']} IS NULL, NULL, struct({ensemble_fields}))"
    }
    return pack_predictor(
        derive(summarize(parts, keys, _parts=sorted_parts), merged_fields)
    ).drop("_parts")


def with_forecast(df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column by applying each row's ``predictor`` at the last time step of its ``recent`` features."""

    def predict_batch(predictors: pa.Array, sequences: pa.Array) -> pa.Array:
        predictions = [
            _predict([predictor], sequences[i : i + 1])[0]
            for i, predictor in enumerate(predictors)
        ]
        return pa.array(predictions, pa.float64(), from_pandas=True)

    return df.withColumn(
        "prediction", F.arrow_udf(predict_batch, "DOUBLE")("predictor", "recent")
    )


def apply_predictors(
    df: DataFrame, predictors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score each row with the predictor matching its ``keys``, replacing ``recent`` with ``prediction``.

    Predictors may be split into parts. Rows with no matching predictor are dropped. The prediction is null if any
    feature the predictor selects is null. ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    spark = df.sparkSession
    keys = list(keys)
    output_cols = df.drop("recent").columns
    counts = summarize(
        df,
        keys,
        _rows="count(*)",
        n_blocks=f"ceil(count(*) / {setting(spark, BLOCK_ROWS)})",
    )
    key_sizes = checkpoint(counts)
    cost, max_blocks = key_sizes.selectExpr(
        f"sum({_ROW_COST} * _rows + {_MODEL_COST})", "nvl(max(n_blocks), 1)"
    ).first()
    with_block_counts = (
        lookup_join(df, key_sizes, keys)
        if max_blocks > 1
        else derive(df, n_blocks="1L")
    )
    salted = derive(
        with_block_counts, block=f"pmod(xxhash64({column_list(output_cols)}), n_blocks)"
    )

    def score_block(block: pa.Table, parts: pa.Table) -> pa.Table:
        block = block if len(parts) else block[:0]
        predictions = (
            _predict(parts["predictor"], block["recent"].combine_chunks())
            if len(block)
            else []
        )
        return block.select(output_cols).append_column(
            "prediction", pa.array(predictions, pa.float64(), from_pandas=True)
        )

    parts = predictors.select(*keys, "predictor").join(key_sizes, keys)
    n_partitions = choose_num_partitions(spark, cost or 0)
    return cogroup_with_models(
        salted,
        parts,
        keys,
        score_block,
        extend_schema(df[output_cols], "prediction DOUBLE"),
        n_partitions,
    )


def cogroup_with_models(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    n_partitions: int,
) -> DataFrame:
    """Cogroup each ``block`` of a key's rows with that key's model rows and apply ``func``.

    ``models`` must include each key's ``n_blocks``. A model is replicated once per block, and a key's blocks are
    distributed across partitions.
    """
    replicas = derive(models, block="0L")
    if n_partitions > _FAN_OUT:
        staged = replicas.where(f"n_blocks > {_FAN_OUT}")
        stride = _FAN_OUT ** math.floor(math.log(n_partitions - 1, _FAN_OUT))
        staged = derive(staged, block=f"explode(sequence(0L, n_blocks - 1, {stride}))")
        while stride > _FAN_OUT:
            stride //= _FAN_OUT
            staged = _replicate_to_blocks(
                staged.repartition(n_partitions, *map(quoted, keys), "block"), stride
            )
        repartitioned = staged.repartition(n_partitions, *map(quoted, keys), "block")
        replicas = replicas.where(f"n_blocks <= {_FAN_OUT}").unionByName(repartitioned)
    replicas = _replicate_to_blocks(replicas, 1)
    return cogroup(
        df,
        replicas,
        [*keys, "block"],
        func,
        schema,
        f"hash({column_list(keys)}) + block",
        n_partitions,
    )


def _replicate_to_blocks(replicas: DataFrame, stride: int) -> DataFrame:
    """Replicate each row to at most ``_FAN_OUT`` blocks, ``stride`` apart, starting at its current ``block``."""
    last_block = f"least(block + {_FAN_OUT * stride}, n_blocks) - 1"
    return derive(replicas, block=f"explode(sequence(block, {last_block}, {stride}))")


def ensembles_from_arrow(structs: Iterable[pa.StructScalar]) -> list[Ensemble]:
    return [
        Ensemble(*(struct[name].values.to_numpy() for name in Ensemble._fields))
        for struct in structs
    ]


def flatten_sequences(sequences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per time step (nulls become NaN) and the length of each sequence."""
    steps = sequences.flatten()
    matrix = (
        steps.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(steps), -1 if len(steps) else 0)
    )
    return matrix, sequences.value_lengths().fill_null(0).to_numpy()


def _predict(parts: Sequence[pa.StructScalar], sequences: pa.ListArray) -> np.ndarray:
    (steps, lengths), first_part = flatten_sequences(sequences), parts[0]
    outputs = np.full(len(sequences), np.nan)
    if not first_part.is_valid or not len(steps):
        return outputs
    if first_part["scales"].is_valid:
        feature_indices, centers, scales = (
            values.to_numpy() for values in first_part["scales"].values.flatten()
        )
        steps = (steps[:, feature_indices] - centers) / scales

    if (network := first_part["network"]).is_valid:
        params = RecurrentParams(network["units"].as_py(), network["layers"].as_py())
        outputs = lstm.predict_ragged(
            network["weights"].values.to_numpy(), steps, lengths, params
        )
    else:
        last_steps = steps[np.cumsum(lengths)[lengths > 0] - 1]
        total = sum(
            ensemble.total(last_steps)
            for ensemble in ensembles_from_arrow(part["ensemble"] for part in parts)
        )
        outputs[lengths > 0] = np.where(np.isnan(last_steps).any(axis=1), np.nan, total)
    return first_part["offset"].as_py() + first_part["unit"].as_py() * outputs
