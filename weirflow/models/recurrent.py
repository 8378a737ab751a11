"""Distributed LSTM training on DataFrames of any size, which MLlib does not provide.

Each shard of a training set trains a replica of the trial's weights for a few epochs. Spark then averages the replicas,
including Adam's moments, weighted by row count, and the next round starts from that average. Any number of trials can
share these passes over the data.

A single-shard set needs no averaging, so its trials run to completion in one task without persisting their states.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, summarize
from weirflow.models import lstm
from weirflow.models.families import SEED, RecurrentParams
from weirflow.models.predictors import NETWORK_TYPE, flatten_sequences
from weirflow.models.shards import (
    SET_KEYS,
    TRAINING_LABEL,
    TRIAL_KEYS,
    TRIAL_SCHEMA,
    FitResult,
    Shards,
    iter_fold_examples,
    find_early_stopping_points,
    as_table_function,
)
from weirflow.operators.joins import cogroup
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import materialize_to_parquet

# The state is averaged in slices of this size, so that no single task has to aggregate all of it.
_VALUES_PER_SLICE = 65_536

# Replicas are averaged and validated after these early epochs, while they diverge quickly, then at a fixed interval.
_FIRST_CHECKS, _EPOCHS_PER_CHECK = (1, 2, 5), 10

# Each task shuffles a full state for each of its trials, so a search's trials are split into this many groups.
_TEAMS = 6

# Approximate number of single-shard sets per task, once every core has a task.
_SETS_PER_TASK = 4

_SLICE_SCHEMA = "slice_no INT, numbers ARRAY<FLOAT>, error DOUBLE, n_checked BIGINT"
_MEAN_SLICE_SCHEMA = (
    "slice_no INT, numbers ARRAY<DOUBLE>, error DOUBLE, n_checked BIGINT, n_rows DOUBLE"
)
_RESULT_SCHEMA = f"{TRIAL_SCHEMA}, size INT, mse DOUBLE, offset DOUBLE, unit DOUBLE, network {NETWORK_TYPE}"

_Examples = tuple[pa.Array, np.ndarray, np.ndarray]


def build_sequence_shards(rows: DataFrame, rows_per_shard: int) -> Shards:
    """Shard the rows that have a non-null ``inputs`` sequence and standardize their labels."""
    # Round to single precision to drop the low-order digits, which depend on summation order.
    mean, stddev = (
        f"double(float({aggregate}({TRAINING_LABEL})))"
        for aggregate in ("avg", "stddev_pop")
    )
    inputs = "CAST(inputs AS ARRAY<ARRAY<FLOAT>>)"
    scale = f"nvl(nullif({stddev}, 0), 1)"
    return Shards.deal(
        rows.where("inputs IS NOT NULL"), rows_per_shard, inputs, mean, scale
    )


def fit_networks(
    shards: Shards,
    trials: DataFrame,
    settings: Mapping[int, RecurrentParams],
    *,
    patience: int = 1,
    race_from: int | None = None,
) -> FitResult:
    """Fit an LSTM for each trial. The returned validation errors cover the epoch counts of all ``settings``.

    Errors are measured on the replicas, each on its own shard, just before averaging. A trial with ``stops_early`` set
    stops ``patience`` epochs after its lowest error and keeps the weights from that best epoch.

    Successive halving starts at epoch ``race_from``: each evaluation prunes the worse half of a set's settings. The
    last remaining setting also stops, and its latest errors are reported as those for its full epoch count.
    """
    spark = trials.sparkSession
    setting_rows = [
        (setting_no, setting.epochs, setting.units, setting.layers)
        for setting_no, setting in settings.items()
    ]
    settings_df = create_small_dataframe(
        spark, setting_rows, "setting_no INT, epochs INT, units INT, layers INT"
    )
    trial_specs = materialize_to_parquet(
        shards.described(trials).join(F.broadcast(settings_df), "setting_no")
    )
    single_shard = trial_specs.where("n_shards = 1")
    multi_shard = trial_specs.where("n_shards > 1")
    fit_args = (settings, patience, race_from)
    if not (n_single_shard := single_shard.select(SET_KEYS).distinct().count()):
        return _fit_in_passes(shards, multi_shard, *fit_args)
    n_partitions = max(
        min(n_single_shard, spark.sparkContext.defaultParallelism),
        n_single_shard // _SETS_PER_TASK,
    )
    single_result = _fit_in_tasks(shards, single_shard, *fit_args, n_partitions)
    if multi_shard.isEmpty():
        return single_result
    multi_result = _fit_in_passes(shards, multi_shard, *fit_args)
    return FitResult(
        single_result.errors.unionByName(multi_result.errors),
        single_result.parts.unionByName(multi_result.parts),
    )


@dataclass
class _Trial:
    """Training state of a trial on a single-shard set, including its latest error and the weights selected so far."""

    about: dict
    state: np.ndarray | None = None
    mse: float | None = None
    kept_size: int = 0
    kept_mse: float | None = None
    kept_weights: np.ndarray | None = None

    def improve(
        self,
        examples: _Examples,
        setting: RecurrentParams,
        epochs: range,
        patience: int,
    ) -> None:
        self.state, residuals = _train_on_shard(
            examples, self.state, setting, epochs, shard=0
        )
        self.mse = (
            np.sum(residuals**2)
            / len(residuals)
            * self.about["unit"]
            * self.about["unit"]
            if len(residuals)
            else None
        )
        if self.about["stops_early"] and self.mse is not None:
            if not self.has_stopped(epochs.start, patience) and _rank(self.mse) < _rank(
                self.kept_mse
            ):
                self.kept_size, self.kept_mse, self.kept_weights = (
                    epochs.stop,
                    self.mse,
                    self.state[0].copy(),
                )
        elif epochs.stop == setting.epochs:
            self.kept_size, self.kept_weights = epochs.stop, self.state[0]

    def has_stopped(self, epoch: int, patience: int) -> bool:
        return self.kept_mse is not None and epoch - self.kept_size >= patience


def _fit_in_tasks(
    shards: Shards,
    trial_specs: DataFrame,
    settings: Mapping[int, RecurrentParams],
    patience: int,
    race_from: int | None,
    n_partitions: int,
) -> FitResult:
    def fit_trials(shard: pa.Table, set_trials: pa.Table) -> Iterator[dict]:
        active = trials = list(map(_Trial, set_trials.to_pylist()))
        folds = set_trials["fold"].unique().to_pylist()
        examples = {
            fold: next(iter_fold_examples(shard.append_column("fold", [[fold]])))
            for fold in folds
        }
        for start, end in pairwise(
            _averaging_epochs([setting.epochs for setting in settings.values()])
        ):
            active = [trial for trial in active if trial.about["epochs"] > start]
            for trial in active:
                spec = trial.about
                trial.improve(
                    examples[spec["fold"]],
                    settings[spec["setting_no"]],
                    range(start, end),
                    patience,
                )
                yield spec | {"size": end, "mse": trial.mse}
            if race_from is None or end < race_from:
                active = [
                    trial for trial in active if not trial.has_stopped(end, patience)
                ]
                continue
            top_ids = _top_half_setting_ids(active)
            active = [
                trial
                for trial in active
                if trial.about["setting_no"] in top_ids and trial.about["epochs"] > end
            ]
            if len(top_ids) == 1:
                yield from (
                    trial.about | {"size": trial.about["epochs"], "mse": trial.mse}
                    for trial in active
                )
                break
        for trial in trials:
            if trial.kept_size:
                yield trial.about | {
                    "size": trial.kept_size,
                    "network": trial.about | {"weights": trial.kept_weights},
                }

    first_shards = shards.rows.where("shard = 0")
    fit_set = as_table_function(fit_trials, _RESULT_SCHEMA)
    results = materialize_to_parquet(
        cogroup(
            first_shards,
            trial_specs,
            SET_KEYS,
            fit_set,
            _RESULT_SCHEMA,
            "set_no",
            n_partitions,
        )
    )
    parts = results.where("network IS NOT NULL").selectExpr(
        *TRIAL_KEYS, "size", "offset", "unit", "0 AS part", "network"
    )
    return FitResult(
        results.where("network.units IS NULL").select(*TRIAL_KEYS, "size", "mse"), parts
    )


def _rank(error: float | None) -> tuple[int, float]:
    """Return a sort key matching Spark's ``NULLS LAST`` ordering: numbers, then NaN, then null."""
    return (2, 0) if error is None else (1, 0) if math.isnan(error) else (0, error)


def _top_half_setting_ids(trials: list[_Trial]) -> list[int]:
    """Return the IDs of the settings that ``_select_top_half`` would keep for a single set."""

    def sort_key(setting_no: int) -> tuple[int, float]:
        errors = [
            trial.mse
            for trial in trials
            if trial.about["setting_no"] == setting_no and trial.mse is not None
        ]
        return _rank(np.float32(np.mean(errors)) if errors else None)

    setting_ids = sorted({trial.about["setting_no"] for trial in trials})
    return sorted(setting_ids, key=sort_key)[: (len(setting_ids) + 1) // 2]


def _fit_in_passes(
    shards: Shards,
    trial_specs: DataFrame,
    settings: Mapping[int, RecurrentParams],
    patience: int,
    race_from: int | None,
) -> FitResult:
    active = trial_specs
    checkpoints = [
        create_small_dataframe(
            trial_specs.sparkSession, [], f"{TRIAL_SCHEMA}, {_SLICE_SCHEMA}, size INT"
        )
    ]
    errors = winner_errors = _validation_errors(checkpoints[0], trial_specs)

    for start, end in pairwise(
        _averaging_epochs([setting.epochs for setting in settings.values()])
    ):
        active = active.where(f"epochs > {start}")
        n_replicas, any_stops_early = active.selectExpr(
            "sum(n_shards)", "bool_or(stops_early)"
        ).first()
        if not n_replicas:
            break
        checkpoints.append(
            materialize_to_parquet(
                _train_and_average(
                    shards, active, checkpoints[-1], settings, range(start, end)
                )
            )
        )
        errors = _validation_errors(
            reduce(DataFrame.unionByName, checkpoints), trial_specs
        )
        if race_from is not None and end >= race_from:
            top_trials = materialize_to_parquet(
                _select_top_half(_validation_errors(checkpoints[-1], trial_specs)).join(
                    active, TRIAL_KEYS
                )
            )
            final_errors = top_trials.where(f"is_last AND epochs > {end}").selectExpr(
                *TRIAL_KEYS, "epochs AS size", "mse"
            )
            active = top_trials.where("NOT is_last").select(trial_specs.columns)
            winner_errors = winner_errors.unionByName(final_errors)
        elif any_stops_early and end > patience:
            stopped = (
                find_early_stopping_points(errors, patience)
                .where("has_stopped")
                .join(trial_specs.where("stops_early"), TRIAL_KEYS)
            )
            active = materialize_to_parquet(
                active.join(stopped, TRIAL_KEYS, "left_anti")
            )

    stopping_points = trial_specs.join(
        find_early_stopping_points(errors, patience), TRIAL_KEYS, "left"
    )
    selected_epochs = derive(
        stopping_points, size="IF(stops_early, nvl(best_size, epochs), epochs)"
    )
    return FitResult(
        errors.unionByName(winner_errors),
        _assemble_networks(reduce(DataFrame.unionByName, checkpoints), selected_epochs),
    )


def _averaging_epochs(sizes: list[int]) -> list[int]:
    """Return the epochs after which replicas are averaged, starting from 0."""
    schedule = {*_FIRST_CHECKS, *range(0, max(sizes), _EPOCHS_PER_CHECK)}
    return sorted({epoch for epoch in schedule if epoch < max(sizes)}.union(sizes))


def _train_and_average(
    shards: Shards,
    trials: DataFrame,
    states: DataFrame,
    settings: Mapping[int, RecurrentParams],
    epochs: range,
) -> DataFrame:
    def train_block(block: pa.Table, slices: pa.Table) -> Iterator[dict]:
        """Train one replica per shard in the block and yield slices of their average, weighted by row count."""
        setting = settings[block["setting_no"][0].as_py()]
        weighted_sum = 0
        n_rows = 0.0
        residuals = np.zeros(0)
        flat_state = pc.list_flatten(slices.sort_by("slice_no")["numbers"]).to_numpy()
        previous_state = (
            flat_state.reshape(lstm.OPTIMIZER_STATE_ROWS, -1) if len(slices) else None
        )
        for shard, examples in zip(
            block["shard"].to_pylist(), iter_fold_examples(block)
        ):
            if n_train := examples[-1].sum():
                state, shard_residuals = _train_on_shard(
                    examples, previous_state, setting, epochs, shard
                )
                residuals = np.append(residuals, shard_residuals)
                weighted_sum = weighted_sum + n_train * state.ravel().astype(float)
                n_rows = n_rows + n_train
        stats = {
            "n_rows": n_rows,
            "error": np.sum(residuals**2),
            "n_checked": len(residuals),
        }
        for slice_no, start in enumerate(
            range(0, len(weighted_sum) if n_rows else 0, _VALUES_PER_SLICE)
        ):
            yield stats | {
                "slice_no": slice_no,
                "numbers": weighted_sum[start : start + _VALUES_PER_SLICE] / n_rows,
            }

    partial_means = shards.visit(
        trials, states, train_block, _MEAN_SLICE_SCHEMA, _TEAMS
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector("numbers"), F.col("n_rows")), "float32"
    )
    totals = (F.sum(name).alias(name) for name in ("error", "n_checked"))
    return partial_means.groupBy(*TRIAL_KEYS, "slice_no").agg(
        mean.alias("numbers"), *totals, F.lit(epochs.stop).alias("size")
    )


def _train_on_shard(
    examples: _Examples,
    state: np.ndarray | None,
    setting: RecurrentParams,
    epochs: range,
    shard: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train on one shard, initializing ``state`` if it is None, and return the new state and validation residuals."""
    inputs, labels, is_train = examples
    steps, lengths = flatten_sequences(inputs.filter(is_train))
    state = lstm.initial_state(steps.shape[1], setting) if state is None else state
    buckets = [
        (sequences, labels[is_train][indices])
        for indices, sequences in lstm.group_by_length(steps, lengths)
    ]
    for epoch in epochs:
        rng = np.random.default_rng([SEED, epoch, shard])
        batches = [
            batch
            for bucket in buckets
            for batch in lstm.shuffled_batches(bucket, setting.batch_size, rng)
        ]
        state = lstm.descend(
            state, batches, setting, rng, steps_done=epoch * len(batches)
        )
    return (
        state,
        lstm.predict_ragged(
            state[0], *flatten_sequences(inputs.filter(~is_train)), setting
        )
        - labels[~is_train],
    )


def _validation_errors(states: DataFrame, trials: DataFrame) -> DataFrame:
    first_slices = states.where("slice_no = 0").join(trials, TRIAL_KEYS)
    return first_slices.selectExpr(
        *TRIAL_KEYS, "size", "try_divide(error, n_checked) * unit * unit AS mse"
    )


def _select_top_half(errors: DataFrame) -> DataFrame:
    """Filter errors to the top half of each set's settings by mean MSE across folds; ``is_last`` means only one remains."""
    mean_errors = summarize(errors, [*SET_KEYS, "setting_no"], mean="float(avg(mse))")
    ranked = derive(
        mean_errors,
        rank="row_number() OVER (PARTITION BY set_no ORDER BY mean NULLS LAST, setting_no)",
        half="(count(*) OVER (PARTITION BY set_no) + 1) DIV 2",
    )
    top_settings = ranked.where("rank <= half").selectExpr(
        *SET_KEYS, "setting_no", "half = 1 AS is_last"
    )
    return errors.join(top_settings, [*SET_KEYS, "setting_no"])


def _assemble_networks(states: DataFrame, selected_epochs: DataFrame) -> DataFrame:
    state_expr = "flatten(array_sort(collect_list(struct(slice_no, numbers)), (a, b) -> a.slice_no - b.slice_no).numbers)"
    metadata_cols = [*TRIAL_KEYS, "size", "offset", "unit"]
    full_states = summarize(
        states.join(selected_epochs, [*TRIAL_KEYS, "size"]),
        [*metadata_cols, "units", "layers"],
        state=state_expr,
    )
    weights_expr = (
        f"slice(state, 1, size(state) DIV {lstm.OPTIMIZER_STATE_ROWS}) AS weights"
    )
    return full_states.selectExpr(
        *metadata_cols, "0 AS part", f"struct(units, layers, {weights_expr}) AS network"
    )
