"""Split training sets into shards of bounded size, which are reused across all hyperparameter settings and folds.

A row's shard depends only on its key and the size of its set, so each shard is a random sample of the set and is
reproducible on any cluster. A *trial* fits one hyperparameter setting to one fold of one set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirflow.functions.batches import iter_groups
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.sizes import row_bytes
from weirflow.models.predictors import cogroup_with_models
from weirflow.operators.joins import lookup_join
from weirflow.operators.splits import N_FOLDS, TEST, TRAIN, VALIDATION, fold_role_sql
from weirflow.session import BROADCAST_BYTES, setting
from weirflow.workspace import checkpoint

SET_KEYS = ["set_no"]
TRIAL_KEYS = [*SET_KEYS, "setting_no", "fold"]
TRIAL_SCHEMA = "set_no BIGINT, setting_no INT, fold INT"

# An extra fold after the cross-validation folds, trained on all training rows and evaluated on the validation split.
FINAL_FOLD = N_FOLDS

TRAINING_LABEL = f"IF({TRAIN}, label, NULL)"

# Approximate maximum number of full shards per task.
_SHARDS_PER_TASK = 24

# A function that takes a table of shards and a table of model rows, and yields result rows.
Visitor = Callable[[pa.Table, pa.Table], Iterable[Mapping]]


class FitResult(NamedTuple):
    """Validation errors and fitted models for a batch of trials."""

    # The validation ``mse`` at each evaluated ``size``.
    errors: DataFrame
    # Each model's selected ``size`` and, per ``part``, its ``offset``, ``unit`` and ``ensemble`` or ``network``.
    parts: DataFrame
    # For tree models, the ``gains``: the reduction in squared error from the splits on each feature.
    gains: DataFrame | None = None


@dataclass(frozen=True)
class Shards:
    # One row per set: ``n_rows``, ``n_shards``, the feature count ``width``, the ``first_fold`` that has training
    # rows, and the ``offset`` and ``unit`` used to scale its labels.
    sets: DataFrame
    # One row per set and ``shard``: its ``examples``, sorted by row key.
    rows: DataFrame

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        rows_per_shard: int,
        inputs: str,
        offset: str,
        unit: str,
        n_features: str = "size(features)",
    ) -> Shards:
        """Shard a DataFrame that has ``set_no``, ``row_key``, the split columns, ``features`` and ``label``.

        ``inputs`` is the SQL expression for a row's model input, which has ``n_features`` features. ``offset`` and
        ``unit`` are per-set aggregate expressions used to scale the labels. Test rows are excluded.
        """
        df = df.where(f"NOT {TEST}")
        folds = range(N_FOLDS)
        train_cases, validation_cases = (
            " ".join(
                f"WHEN {fold_role_sql(fold)} = '{role}' THEN {fold}" for fold in folds
            )
            for role in ("fit", "check")
        )
        with_folds = derive(
            df,
            learned_in=f"CASE {train_cases} WHEN {TRAIN} THEN {FINAL_FOLD} ELSE {FINAL_FOLD + 1} END",
            checked_in=f"CASE {validation_cases} WHEN {VALIDATION} THEN {FINAL_FOLD} ELSE -1 END",
        )
        size_exprs = {
            "n_rows": "count(*)",
            "n_shards": f"ceil(count(*) / {rows_per_shard})",
            "width": f"max({n_features})",
        }
        sets = checkpoint(
            summarize(
                with_folds,
                SET_KEYS,
                size_exprs,
                first_fold="min(learned_in)",
                offset=offset,
                unit=unit,
            )
        )

        with_set_stats = lookup_join(
            with_folds, sets.select(*SET_KEYS, "n_shards", "offset", "unit"), SET_KEYS
        )
        example_expr = f"struct(row_key, learned_in, checked_in, (label - offset) / unit AS label, {inputs} AS inputs)"
        sharded = derive(
            with_set_stats, shard="pmod(row_key, n_shards)", example=example_expr
        )
        n_shards, n_rows = sets.selectExpr(
            "nvl(sum(n_shards), 1)", "nvl(sum(n_rows), 1)"
        ).first()
        n_partitions = min(n_shards, _task_count(df, n_rows / rows_per_shard))
        repartitioned = derive(
            sharded, task=f"int(pmod(hash(set_no) + shard, {n_partitions}))"
        ).repartitionById(n_partitions, "task")
        packed = summarize(
            repartitioned,
            ["task", *SET_KEYS, "shard"],
            examples="sort_array(collect_list(example))",
        )
        return cls(sets, checkpoint(packed.drop("task")))

    def described(self, trials: DataFrame) -> DataFrame:
        """Join trials with their set's metadata, dropping trials whose fold has no training rows."""
        return trials.join(self.sets, SET_KEYS).where("fold >= first_fold")

    def visit(
        self,
        trials: DataFrame,
        models: DataFrame,
        func: Visitor,
        output_fields: str,
        max_groups: int = 1,
    ) -> DataFrame:
        """Apply ``func`` to each trial's model rows and all shards of its set, a few shards at a time.

        ``trials`` must come from ``described``. Models within the broadcast threshold are broadcast. Larger ones are
        cogrouped with the shards, which shuffles each shard once for all trials of its set.

        Broadcast trials may be split into up to ``max_groups`` groups, each of which scans the shards. A task then
        handles fewer trials and more shards, so fewer partial results are shuffled when aggregating by trial.
        """
        spark = trials.sparkSession
        schema = f"{TRIAL_SCHEMA}, {output_fields}"
        trial_models = trials.select(*TRIAL_KEYS, "n_shards").join(
            derive(models, is_model="true"), TRIAL_KEYS, "left"
        )
        (model_bytes,) = trial_models.selectExpr(
            f"nvl(sum({row_bytes(trial_models.schema)}), 0)"
        ).first()

        def apply_per_trial(
            shards: pa.Table, set_models: pa.Table
        ) -> Iterator[Mapping]:
            for trial, model in (
                iter_groups(set_models, TRIAL_KEYS) if len(shards) else ()
            ):
                keyed_shards = shards
                for name in TRIAL_KEYS[len(SET_KEYS) :]:
                    keyed_shards = keyed_shards.append_column(
                        name, pa.repeat(trial[name], len(shards))
                    )
                yield from (
                    trial | row
                    for row in func(keyed_shards, model.filter(model["is_model"]))
                )

        visitor = as_table_function(apply_per_trial, schema)
        if model_bytes <= setting(spark, BROADCAST_BYTES):
            n_input_partitions = (
                self.rows.rdd.getNumPartitions() if max_groups > 1 else 1
            )
            groups = _partition_by_trial(
                trial_models.toArrow(), min(max_groups, n_input_partitions // 2)
            )
            input_shards = (
                replace(
                    self, rows=self.rows.coalesce(n_input_partitions // len(groups))
                )
                if len(groups) > 1
                else self
            )
            return reduce(
                DataFrame.union,
                (
                    input_shards._visit_in_place(group, visitor, schema)
                    for group in groups
                ),
            )

        active_sets = checkpoint(trials.select(*SET_KEYS, "n_shards").distinct())
        (n_shards,) = active_sets.selectExpr("nvl(sum(n_shards), 1)").first()
        n_partitions = _task_count(trials, n_shards)
        block_counts = active_sets.selectExpr(
            *SET_KEYS,
            f"ceil(n_shards / {math.ceil(n_shards / n_partitions)}) AS n_blocks",
        )
        input_shards = derive(
            lookup_join(self.rows, block_counts, SET_KEYS), block="shard % n_blocks"
        )
        return cogroup_with_models(
            input_shards,
            trial_models.join(block_counts, SET_KEYS),
            SET_KEYS,
            visitor,
            schema,
            n_partitions,
        )

    def _visit_in_place(
        self,
        models: pa.Table,
        visitor: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        models_by_set = {
            key["set_no"]: set_models
            for key, set_models in iter_groups(models, SET_KEYS)
        }
        broadcast_models = self.rows.sparkSession.sparkContext.broadcast(models_by_set)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, shards in iter_groups(pa.table(batch), SET_KEYS):
                    yield from visitor(
                        shards, broadcast_models.value[key["set_no"]]
                    ).to_batches()

        active_shards = self.rows.where(
            f"set_no IN ({', '.join(map(str, models_by_set)) or 'NULL'})"
        )
        return active_shards.mapInArrow(process_batches, schema)


def _partition_by_trial(models: pa.Table, max_groups: int) -> list[pa.Table]:
    """Partition model rows round-robin by trial into at most ``max_groups`` groups, capped at the mean trials per set."""
    if max_groups < 2 or not len(models):
        return [models]
    trials = [
        rows
        for _, rows in iter_groups(
            models.sort_by([(name, "descending") for name in TRIAL_KEYS]), TRIAL_KEYS
        )
    ]
    n_groups = min(max_groups, len(trials) // len(models["set_no"].unique()))
    return [pa.concat_tables(trials[i::n_groups]) for i in range(n_groups)]


def _task_count(df: DataFrame, n_shards: float) -> int:
    """Return the number of tasks for ``n_shards`` full shards, rounded up to a multiple of the core count."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_shards / _SHARDS_PER_TASK / n_cores)


def iter_fold_examples(
    shards: pa.Table,
) -> Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each shard row, yield the inputs, labels and training mask of the examples that its ``fold`` uses."""
    for examples, fold in zip(shards["examples"], shards["fold"].to_pylist()):
        _, first_train_fold, validation_fold, labels, inputs = examples.values.flatten()
        is_train = first_train_fold.to_numpy() <= fold
        is_used = is_train | (validation_fold.to_numpy() == fold)
        yield inputs.filter(is_used), labels.to_numpy()[is_used], is_train[is_used]


def as_table_function(
    func: Visitor, schema: str
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap a function that yields rows so that it returns an Arrow table with the given schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda left, right: pa.Table.from_pylist(
        list(func(left, right)), arrow_schema
    )


def find_early_stopping_points(errors: DataFrame, patience: int) -> DataFrame:
    """Return each evaluated trial's ``best_size`` under early stopping with ``patience``, and whether it ``has_stopped``."""
    curves = summarize(
        errors.dropna(subset="mse"),
        TRIAL_KEYS,
        curve="sort_array(collect_list(struct(size, mse)))",
    )
    is_better = (
        f"so_far.last - so_far.size < {int(patience)} AND point.mse < so_far.mse"
    )
    best = f"""aggregate(curve, struct(curve[0].size, curve[0].mse, curve[0].size AS last), (so_far, point) ->
                   struct(IF({is_better}, point.size, so_far.size) AS size,
                          IF({is_better}, point.mse, so_far.mse) AS mse, point.size AS last))"""
    has_stopped = f"best.last - best.size >= {int(patience)} AS has_stopped"
    return derive(curves, best=best).selectExpr(
        *TRIAL_KEYS, "best.size AS best_size", has_stopped
    )
