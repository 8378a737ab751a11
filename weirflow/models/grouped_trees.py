"""Train boosted trees and random forests on any number of training sets of any size, many trees per Spark job.

A trial's trees are trained in a few *chunks* (``stretch`` in column and constant names). For each chunk, one shard,
assigned round-robin, chooses the splits. Every shard then fits the leaf values to its own rows, and Spark averages them
weighted by row count, so all rows contribute to every tree. With a single shard, this reduces to ordinary boosting.

Each boosting chunk resumes from the stored trees. Forest chunks are independent and train in parallel. The chunks
become the model's parts, which are kept in a DataFrame and broadcast only if they are small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, double, summarize
from weirflow.models import trees
from weirflow.models.families import BoostingParams, ForestParams
from weirflow.models.predictors import (
    ENSEMBLE_TYPE,
    ensembles_from_arrow,
    truncate_ensemble_expr,
)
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
from weirflow.session import BROADCAST_BYTES, setting
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import checkpoint, materialize_to_parquet

# Number of quantization steps between the minimum and maximum training label.
_LABEL_QUANTIZATION_STEPS = 1 << 24
_MAX_ABS_LABEL = 1e12

# Boosting uses one chunk per shard and forests one per fixed number of rows, up to these limits.
_BOOSTING_STRETCHES = 4
_FOREST_STRETCHES = 16
_ROWS_PER_FOREST_STRETCH = 512
# With early stopping, cap the chunk size at this multiple of the patience so the trial is evaluated regularly.
_CHUNK_PATIENCE_MULTIPLIER = 10

# Small trials with equal hyperparameters and similar feature counts are batched into *packs* of about this many cells
# (features plus a fixed overhead, per row). Packs shrink, down to the minimum size, to keep every core busy.
_PACK_CELLS = 1 << 17
_FEWEST_PACK_CELLS = 1 << 14
_CELLS_PER_ROW = 8
# Large packs train faster per row. If trees are discarded, packs may reach this size while each core gets this many.
_MOST_PACK_CELLS = 1 << 20
_LARGE_PACKS_PER_CORE = 3
# Fixed overhead per pack, as an equivalent number of cells.
_OVERHEAD_CELLS = 1 << 15
_PACK_KEYS = ["setting_no", "first_tree", "end_tree", "keep", "width"]
_PACK_RANGE_SCHEMA = "setting_no INT, first_tree INT, end_tree INT, keep BOOLEAN, width INT, first_pack INT, packs INT"

# Number of shards per batch when applying trained trees.
_SHARDS_PER_BATCH = 6

# Upper bound on the size of one chunk's metadata.
_CHUNK_BYTES = 256

_PART_SCHEMA = f"{TRIAL_SCHEMA}, first_tree INT, ensemble {ENSEMBLE_TYPE}"
_FIT_REPORT_SCHEMA = f"{_PART_SCHEMA}, n_shards BIGINT, n_checked BIGINT, errors ARRAY<DOUBLE>, gains ARRAY<DOUBLE>"

# True if the shard that chooses a trial's splits has all of the trial's validation rows and previous trees.
_COVERS_FULL_TRIAL = "(n_shards = 1 AND (NOT is_forest OR stretch_trees = trees))"

TreeParamsById = Mapping[int, BoostingParams | ForestParams]


def build_binned_shards(
    rows: DataFrame, shard_rows: int, scales: Mapping[int, Sequence[Row]] | None = None
) -> Shards:
    """Shard the rows, quantizing their robust-scaled ``features`` into levels from which any binning can be derived.

    A few large training sets with the same feature count may be passed unscaled, with per-set ``scales``. Their rows
    are then scaled in vectorized batches.
    """
    min_label = f"min({TRAINING_LABEL})"
    max_label = f"max({TRAINING_LABEL})"
    unit = f"nvl(nullif({max_label} / {_LABEL_QUANTIZATION_STEPS} - {min_label} / {_LABEL_QUANTIZATION_STEPS}, 0), {double(1 / _LABEL_QUANTIZATION_STEPS)})"
    if scales:
        width = f"CASE set_no {' '.join(f'WHEN {set_no} THEN {len(set_scales)}' for set_no, set_scales in scales.items())} END"
        return Shards.deal(
            rows.withColumn("levels", _quantize_features(scales)),
            shard_rows,
            "levels",
            min_label,
            unit,
            width,
        )
    level_expr = f"smallint(rint({trees.QUANTIZATION_LEVELS} / (1 + exp(-{double(trees.SIGMOID_STEEPNESS)} * nanvl(value, 0)))))"
    return Shards.deal(
        rows, shard_rows, f"transform(features, value -> {level_expr})", min_label, unit
    )


def _quantize_features(scales: Mapping[int, Sequence[Row]]) -> Column:
    """Select, scale and quantize each row's features using the scales of its training set."""
    scales_by_set = {
        set_no: list(map(np.array, zip(*set_scales)))
        for set_no, set_scales in scales.items()
    }

    def quantize_batch(set_nos: pa.Array, features: pa.Array) -> pa.Array:
        matrix = (
            features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
        )
        set_nos, arrays = set_nos.to_numpy(), []
        for set_no in np.unique(set_nos):
            indices, centers, spreads = scales_by_set[set_no]
            levels = trees.quantize(
                (matrix[set_nos == set_no].take(indices, axis=1) - centers) / spreads
            )
            arrays.append(
                pa.ListArray.from_arrays(
                    np.arange(0, levels.size + 1, len(indices), np.int32),
                    levels.ravel(),
                )
            )
        return pa.concat_arrays(arrays).take(set_nos.argsort(kind="stable").argsort())

    return F.arrow_udf(quantize_batch, "ARRAY<SMALLINT>")(*SET_KEYS, "features")


def fit_trees(
    shards: Shards,
    trials: DataFrame,
    params_by_id: TreeParamsById,
    *,
    patience: int = 1,
    keep: bool = True,
) -> FitResult:
    """Fit the given trials and report the validation error at every tree count.

    A trial with ``stops_early`` set stops ``patience`` trees after its best iteration and is truncated to that
    iteration. With ``keep=False``, only the errors and gains are usable; the model parts are incomplete.
    """
    spark = trials.sparkSession
    planned = _with_chunk_size(shards.described(trials), params_by_id, patience)
    planned = checkpoint(
        derive(planned, keep=f"{keep} OR n_shards > 1 OR stretch_trees < trees")
    )
    state = _TrainingState(
        shards,
        params_by_id,
        patience,
        create_small_dataframe(spark, [], _FIT_REPORT_SCHEMA),
        create_small_dataframe(spark, [], _PART_SCHEMA),
    )
    active_trials = planned
    for round_no in count():
        chunks = _chunks_for_round(active_trials, round_no)
        workloads = _collect_pack_workloads(chunks)
        if workloads:
            state.grow(chunks, workloads)
        if not any(workload.goes_on for workload in workloads):
            break
        if any(workload.is_watched for workload in workloads):
            stopped = find_early_stopping_points(
                state.errors(active_trials.where("stops_early")), patience
            ).where("has_stopped")
            active_trials = materialize_to_parquet(
                active_trials.join(stopped, TRIAL_KEYS, "left_anti")
            )

    errors = state.errors(planned.where("NOT stops_early"))
    trial_sizes = derive(
        planned, size="trees", unit="IF(is_forest, unit / trees, unit)"
    )
    if state.any_watched:
        curves = checkpoint(state.errors(planned.where("stops_early")))
        stopping_points = checkpoint(find_early_stopping_points(curves, patience))
        truncated_curves = curves.join(stopping_points, TRIAL_KEYS).where(
            f"size <= best_size + {int(patience)}"
        )
        errors = errors.unionByName(truncated_curves.select(errors.columns))
        trial_sizes = derive(
            trial_sizes.join(stopping_points, TRIAL_KEYS, "left"),
            size="nvl(best_size, size)",
        )
    retained_parts = state.parts.join(trial_sizes, TRIAL_KEYS).where(
        "first_tree < size"
    )
    truncate_expr = (
        f"{truncate_ensemble_expr('ensemble', 'size - first_tree')} AS ensemble"
    )
    return FitResult(
        errors,
        retained_parts.selectExpr(
            *TRIAL_KEYS, "size", "first_tree AS part", "offset", "unit", truncate_expr
        ),
        state.gains(),
    )


def _with_chunk_size(
    trials: DataFrame, params_by_id: TreeParamsById, patience: int
) -> DataFrame:
    param_rows = [
        (setting_no, params.trees, isinstance(params, ForestParams))
        for setting_no, params in params_by_id.items()
    ]
    params_df = create_small_dataframe(
        trials.sparkSession, param_rows, "setting_no INT, trees INT, is_forest BOOLEAN"
    )
    n_chunks = f"""IF(is_forest, least(ceil(n_rows / {_ROWS_PER_FOREST_STRETCH}), {_FOREST_STRETCHES}),
                                  least(n_shards, {_BOOSTING_STRETCHES}))"""
    max_chunk_size = (
        f"IF(stops_early, {_CHUNK_PATIENCE_MULTIPLIER * max(int(patience), 1)}, trees)"
    )
    return derive(
        trials.join(F.broadcast(params_df), "setting_no"),
        stretch_trees=f"int(least(ceil(trees / {n_chunks}), {max_chunk_size}))",
    )


def _chunks_for_round(trials: DataFrame, round_no: int) -> DataFrame:
    """Return the chunks to train in a round, each with the ``shard`` that chooses its splits."""
    forest_chunks = (
        "sequence(0, int((trees - 1) DIV stretch_trees))"
        if round_no == 0
        else "array()"
    )
    chunks = derive(
        trials, stretch=f"explode(IF(is_forest, {forest_chunks}, array({round_no})))"
    )
    return derive(
        chunks.where("stretch * stretch_trees < trees"),
        first_tree="stretch * stretch_trees",
        end_tree="least((stretch + 1) * stretch_trees, trees)",
        shard="stretch % n_shards",
    )


def _collect_pack_workloads(chunks: DataFrame) -> list[Row]:
    """Collect one workload row per pack key. The row count depends only on hyperparameters, widths and chunk sizes."""
    return summarize(
        chunks,
        _PACK_KEYS,
        members="count(*)",
        n_rows="sum(n_rows / n_shards * (fold + 2) / 5)",
        is_pooled="bool_or(n_shards > 1)",
        is_checked_apart=f"bool_or(NOT {_COVERS_FULL_TRIAL})",
        goes_on="bool_or(NOT is_forest AND end_tree < trees)",
        is_watched="bool_or(stops_early)",
    ).collect()


@dataclass
class _TrainingState:
    """State accumulated across training rounds: per-chunk fit reports and completed model parts."""

    shards: Shards
    settings: TreeParamsById
    patience: int
    grown: DataFrame
    parts: DataFrame
    any_checked_apart: bool = False
    any_watched: bool = False

    def grow(self, chunks: DataFrame, workloads: list[Row]) -> None:
        reports = materialize_to_parquet(self._shaped(chunks, workloads))
        new_parts = reports.where("n_shards = 1 AND ensemble IS NOT NULL").select(
            self.parts.columns
        )
        if any(workload.is_pooled for workload in workloads):
            new_parts = new_parts.unionByName(
                materialize_to_parquet(self._pooled(reports.where("n_shards > 1")))
            )
        self.grown, self.parts = self.grown.unionByName(
            reports
        ), self.parts.unionByName(new_parts)
        self.any_checked_apart |= any(
            workload.is_checked_apart for workload in workloads
        )
        self.any_watched |= any(workload.is_watched for workload in workloads)

    def errors(self, trials: DataFrame) -> DataFrame:
        params_by_id = self.settings

        def evaluate_shards(shards: pa.Table, parts: pa.Table) -> Iterator[dict]:
            params = params_by_id[shards["setting_no"][0].as_py()]
            ensembles = parts.sort_by("first_tree")["ensemble"]
            for samples in batched(_iter_samples(shards), _SHARDS_PER_BATCH):
                errors = trees.staged_errors(
                    samples, ensembles_from_arrow(ensembles), params
                )
                yield {
                    "n_checked": sum(np.sum(~sample.is_learned) for sample in samples),
                    "errors": errors,
                }

        columns = [*TRIAL_KEYS, "first_tree", "n_checked", "errors"]
        curves = self.grown.select(columns).join(
            trials.where(_COVERS_FULL_TRIAL), TRIAL_KEYS, "left_semi"
        )
        if self.any_checked_apart:
            schema = "n_checked BIGINT, errors ARRAY<DOUBLE>"
            trials_to_evaluate = trials.where(f"NOT {_COVERS_FULL_TRIAL}")
            errors_by_trial = self.shards.visit(
                trials_to_evaluate, self.parts, evaluate_shards, schema
            ).groupBy(TRIAL_KEYS)
            totals = errors_by_trial.agg(
                F.lit(0).alias("first_tree"),
                F.sum("n_checked").alias("n_checked"),
                _elementwise_sum("errors"),
            )
            curves = curves.unionByName(totals)
        points = curves.join(trials, TRIAL_KEYS).selectExpr(
            *columns[:-1], "unit", "posexplode(errors) AS (place, error)"
        )
        mse = "try_divide(error, n_checked) * unit * unit AS mse"
        return points.selectExpr(*TRIAL_KEYS, "first_tree + place + 1 AS size", mse)

    def gains(self) -> DataFrame:
        chunk_gains = summarize(
            self.grown,
            TRIAL_KEYS,
            each="sort_array(collect_list(struct(first_tree, gains))).gains",
        )
        merge_expr = "(total, more) -> zip_with(total, more, (a, b) -> nvl(a, 0) + b)"
        return chunk_gains.selectExpr(
            *TRIAL_KEYS,
            f"aggregate(each, CAST(array() AS ARRAY<DOUBLE>), {merge_expr}) AS gains",
        )

    def _shaped(self, chunks: DataFrame, workloads: list[Row]) -> DataFrame:
        """Train each chunk on its assigned shard, with one task per pack."""
        params_by_id = self.settings
        patience = self.patience

        def fit_pack(members: pa.Table, previous_parts: pa.Table) -> Iterator[dict]:
            metadata = members.drop_columns("examples").to_pylist()
            parts_by_trial = {_trial_key(member): [] for member in metadata}
            for part, ensemble in zip(
                previous_parts.select(TRIAL_KEYS).to_pylist(),
                ensembles_from_arrow(previous_parts["ensemble"]),
            ):
                parts_by_trial.get(_trial_key(part), []).append(ensemble)
            samples = [
                sample.after(parts_by_trial[_trial_key(member)])
                for member, sample in zip(metadata, _iter_samples(members))
            ]
            n_validation = np.array([np.sum(~sample.is_learned) for sample in samples])
            patiences = np.where(
                members["stops_itself"].to_numpy() & (n_validation > 0),
                patience,
                np.inf,
            )
            widths = [sample.levels.shape[1] for sample in samples]
            padded = [sample.widened(max(widths)) for sample in samples]
            for first in metadata[:1]:
                tree_indices = range(first["first_tree"], first["end_tree"])
                keep = first["keep"]
                errors, gains, ensembles = trees.grow(
                    padded,
                    params_by_id[first["setting_no"]],
                    tree_indices,
                    keep,
                    patiences,
                )
                for i, member in enumerate(metadata):
                    results = {
                        "n_checked": n_validation[i],
                        "errors": errors[i],
                        "gains": gains[i, : widths[i]],
                    }
                    yield member | results | {
                        "ensemble": ensembles[i]._asdict() if keep else None
                    }

        packed, n_tasks = _assign_packs(
            chunks, _group_workloads(workloads, params_by_id)
        )
        estimated_bytes = _CHUNK_BYTES * sum(workload.members for workload in workloads)
        assignments = (
            F.broadcast(packed)
            if estimated_bytes <= setting(packed.sparkSession, BROADCAST_BYTES)
            else packed
        )
        # Single-shard boosting sees the full validation error, so it can stop early without finishing the chunk.
        can_stop_locally = "stops_early AND n_shards = 1 AND NOT is_forest"
        members = derive(
            assignments.join(self.shards.rows, [*SET_KEYS, "shard"]),
            stops_itself=can_stop_locally,
        )
        previous_parts = self.parts.join(packed.select(*TRIAL_KEYS, "pack"), TRIAL_KEYS)
        return cogroup(
            members,
            previous_parts,
            ["pack"],
            as_table_function(fit_pack, _FIT_REPORT_SCHEMA),
            _FIT_REPORT_SCHEMA,
            "pack",
            n_tasks,
        )

    def _pooled(self, reports: DataFrame) -> DataFrame:
        """Set the leaf values of new trees to their mean across all shards, weighted by row count."""
        params_by_id = self.settings

        def sum_leaf_stats(shards: pa.Table, parts: pa.Table) -> Iterator[dict]:
            params = params_by_id[shards["setting_no"][0].as_py()]
            is_new = parts["is_new"].to_numpy()
            previous_ensembles = ensembles_from_arrow(parts.filter(~is_new)["ensemble"])
            new_parts = parts.filter(is_new)
            batches = list(batched(_iter_samples(shards), _SHARDS_PER_BATCH))
            for first_tree, ensemble in zip(
                new_parts["first_tree"].to_pylist(),
                ensembles_from_arrow(new_parts["ensemble"]),
            ):
                counts, totals = sum(
                    trees.compute_leaf_stats(
                        samples, previous_ensembles, ensemble, params, first_tree
                    )
                    for samples in batches
                )
                yield {"first_tree": first_tree, "counts": counts, "totals": totals}

        trials = reports.select(*TRIAL_KEYS, "n_shards").distinct()
        new_parts = reports.select(self.parts.columns)
        all_parts = derive(self.parts, is_new="false").unionByName(
            derive(new_parts, is_new="true")
        )
        leaf_stats = self.shards.visit(
            trials,
            all_parts,
            sum_leaf_stats,
            "first_tree INT, counts ARRAY<DOUBLE>, totals ARRAY<DOUBLE>",
        )
        sums = leaf_stats.groupBy(*TRIAL_KEYS, "first_tree").agg(
            _elementwise_sum("counts"), _elementwise_sum("totals")
        )
        # The true sums are integers. Rounding removes floating-point error that depends on summation order.
        means = F.expr(
            "zip_with(totals, counts, (total, count) -> int(rint(rint(total) / greatest(rint(count), 1))))"
        )
        updated_ensemble = (
            F.col("ensemble").withField("outputs", means).alias("ensemble")
        )
        return new_parts.join(sums, [*TRIAL_KEYS, "first_tree"]).select(
            *TRIAL_KEYS, "first_tree", updated_ensemble
        )


def _group_workloads(
    workloads: list[Row], params_by_id: TreeParamsById
) -> list[list[Row]]:
    """Group workloads that can share packs, ordering each group by descending feature count.

    A workload is merged with a wider one if padding its rows costs less than a separate pack. Feature subsampling
    depends on the feature count, so workloads that use it are never padded.
    """
    groups = []
    for _, compatible in groupby(
        sorted(workloads, reverse=True),
        lambda workload: workload[: _PACK_KEYS.index("width")],
    ):
        groups.append([next(compatible)])
        for workload in compatible:
            params = params_by_id[workload.setting_no]
            padding_cells = workload.n_rows * (groups[-1][0].width - workload.width)
            if (
                isinstance(params, BoostingParams)
                and params.feature_share == 1
                and padding_cells < _OVERHEAD_CELLS
            ):
                groups[-1].append(workload)
            else:
                groups.append([workload])
    return groups


def _assign_packs(chunks: DataFrame, groups: list[list[Row]]) -> tuple[DataFrame, int]:
    """Assign each chunk a ``pack`` number, most expensive packs first. Return the chunks and the pack count."""

    def count_cells(group: list[Row]) -> float:
        return sum(workload.n_rows for workload in group) * (
            group[0].width + _CELLS_PER_ROW
        )

    def count_packs(group: list[Row]) -> int:
        return math.ceil(
            count_cells(group)
            / (default_pack_size if group[0].keep else large_pack_size)
        )

    spark = chunks.sparkSession
    cells_per_core = (
        sum(map(count_cells, groups)) / spark.sparkContext.defaultParallelism
    )
    default_pack_size = min(max(cells_per_core, _FEWEST_PACK_CELLS), _PACK_CELLS)
    large_pack_size = max(
        default_pack_size, min(cells_per_core / _LARGE_PACKS_PER_CORE, _MOST_PACK_CELLS)
    )
    groups = sorted(
        groups,
        key=lambda group: -count_cells(group)
        / min(count_packs(group), sum(workload.members for workload in group)),
    )
    pack_counts = list(map(count_packs, groups))
    spans = zip(groups, accumulate(pack_counts, initial=0), pack_counts)
    rows = [
        (*workload[: len(_PACK_KEYS)], *span)
        for group, *span in spans
        for workload in group
    ]
    pack_expr = "first_pack + int(pmod(set_no + fold, packs))"
    return derive(
        chunks.join(
            F.broadcast(create_small_dataframe(spark, rows, _PACK_RANGE_SCHEMA)),
            _PACK_KEYS,
        ),
        pack=pack_expr,
    ), sum(pack_counts)


def _trial_key(row: Mapping) -> tuple:
    return tuple(row[name] for name in TRIAL_KEYS)


def _iter_samples(shards: pa.Table) -> Iterator[trees.Sample]:
    for (inputs, labels, is_train), examples in zip(
        iter_fold_examples(shards), shards["examples"]
    ):
        levels = (
            inputs.flatten().to_numpy().reshape(len(labels), len(examples[0]["inputs"]))
        )
        quantized_labels = np.rint(labels.clip(-_MAX_ABS_LABEL, _MAX_ABS_LABEL))
        yield trees.Sample(levels, quantized_labels, is_train, np.zeros(len(labels)))


def _elementwise_sum(name: str) -> Column:
    """Sum an array column element-wise across rows."""
    return vector_to_array(Summarizer.sum(array_to_vector(name))).alias(name)
