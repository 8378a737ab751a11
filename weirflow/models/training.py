"""Batched training pipeline for any number of training sets: scale, select features, tune, refit and evaluate.

Each step processes all sets, model families, hyperparameter settings and folds in the same passes, so the number of
Spark jobs does not grow with them. A set is a single series, such as a request's, or the pooled series of a fleet.

The ``examples`` DataFrame has the key columns, the ``family`` to train, ``ts``, ``row_no``, ``n_rows``, ``split``, the
``features`` array and the ``label``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, column_list, summarize
from weirflow.functions.numeric import finite_or_null
from weirflow.models.families import (
    AUTO,
    EARLY_STOPPING_FAMILIES,
    TrainingBudget,
    RecurrentParams,
    Hyperparams,
    can_be_fitted,
    families_to_try,
    with_iterations,
    get_iterations,
)
from weirflow.models.grouped_trees import build_binned_shards, fit_trees
from weirflow.models.predictors import (
    apply_predictors,
    pack_predictor,
    scale_features_expr,
)
from weirflow.models.recurrent import fit_networks, build_sequence_shards
from weirflow.models.shards import FINAL_FOLD, SET_KEYS, TRIAL_KEYS, FitResult, Shards
from weirflow.operators.joins import lookup_join
from weirflow.operators.metrics import regression_metrics
from weirflow.operators.quantiles import quantiles_per_index
from weirflow.operators.scaling import safe_iqr_expr
from weirflow.operators.series import LENGTH, POSITION, Series, choose_num_partitions
from weirflow.operators.splits import (
    N_FOLDS,
    TRAIN,
    describe_splits,
    build_expanding_folds,
    with_sequences,
)
from weirflow.session import BLOCK_ROWS, setting
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import checkpoint, run_in_parallel

logger = logging.getLogger(__name__)

# Approximate per-row cost of scaling relative to other steps. Rows per task are reduced by this factor.
_SCALING_COST = 2
# Rows are partitioned in contiguous runs of this size, so that most of a small set is aggregated in one task.
_RUN_ROWS = 1_024

MODEL_KEYS = [*SET_KEYS, "family"]


class Candidate(NamedTuple):
    """A candidate hyperparameter setting for a model family."""

    family: str
    setting: Hyperparams
    # Whether it is part of the search grid, and whether it is the fallback when the search is skipped or fails.
    is_rival: bool
    is_fallback: bool


class TuningResult(NamedTuple):
    # The cross-validation ``loss`` per set, ``family``, ``setting_no`` and ``fold``.
    losses: DataFrame
    # The model parts for the best setting per set and family, refitted on all training rows.
    parts: DataFrame


def describe_sets(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``set_no``, requested family (``asked``), split sizes and baseline for each key."""
    summary_df = describe_splits(
        examples, [*keys, "family"], "label"
    ).withColumnRenamed("family", "asked")
    # Adding the partition ID keeps the IDs unique and avoids skew when they are bucketed by modulo.
    return checkpoint(
        derive(
            summary_df, set_no="monotonically_increasing_id() + spark_partition_id()"
        )
    )


def list_candidates(budget: TrainingBudget) -> list[Candidate]:
    """List the fittable candidates of all families in tie-break order. The list index is the ``setting_no``."""
    candidates = []
    for family in families_to_try(AUTO):
        grid = budget.settings(family)
        search_grid, fallback = (
            (grid, budget.default(family)) if len(grid) > 1 else ([], grid[0])
        )
        valid_params = filter(can_be_fitted, dict.fromkeys([*search_grid, fallback]))
        candidates += [
            Candidate(family, params, params in search_grid, params == fallback)
            for params in valid_params
        ]
    return candidates


@dataclass(frozen=True)
class TrainingSets:
    """Training sets with scaled features."""

    table: DataFrame
    series: Series
    # The materialized rows with their raw features. ``series`` scales them lazily on read.
    unscaled: Series
    # The per-set ``scales`` that map the raw features to those of ``series``.
    scales: DataFrame
    asked: Sequence[str]
    effort: TrainingBudget

    @classmethod
    def of(
        cls,
        examples: DataFrame,
        sets: DataFrame,
        keys: Sequence[str],
        budget: TrainingBudget,
        pooled_keys: Sequence[str] = (),
    ) -> TrainingSets | None:
        """Scale sets from ``describe_sets`` using their training rows. Return None if no set has training rows.

        ``pooled_keys`` identifies the series within a pooled set. Pooled sets are few and share their rows, so
        ``examples`` must already be materialized; rows are not copied and quartiles are computed once for all sets.
        """
        spark = examples.sparkSession
        sets = sets.where("n_train > 0")
        length_expr = "n_train + n_validation + n_test"
        agg_exprs = (
            f"max({length_expr})",
            f"sum({length_expr})",
            "collect_set(asked)",
            "min(set_no)",
        )
        max_length, n_rows, requested_families, first_set_no = sets.selectExpr(
            *agg_exprs
        ).first()
        if not requested_families:
            return None
        joined_df = lookup_join(
            examples, sets.select(*keys, *SET_KEYS, "asked", "n_train"), keys
        )
        keyed_df = derive(
            joined_df, row_key=f"xxhash64({column_list([*pooled_keys, 'row_no'])})"
        )
        value_cols = (
            "asked",
            "n_train",
            "row_key",
            "ts",
            "row_no",
            "n_rows",
            "split",
            "features",
            "label",
        )
        num_partitions = choose_num_partitions(spark, _SCALING_COST * n_rows)
        run_id = F.expr(f"row_no DIV {_RUN_ROWS}")
        df = keyed_df.select(*SET_KEYS, *pooled_keys, *value_cols)
        df = (
            df
            if pooled_keys
            else checkpoint(df.repartition(num_partitions, *SET_KEYS, run_id))
        )
        indexed_df = derive(df, {POSITION: "row_no - 1", LENGTH: "n_rows"})
        series = Series(
            indexed_df,
            (*SET_KEYS, *pooled_keys),
            max_length,
            setting(spark, BLOCK_ROWS),
            num_partitions,
            is_stored=True,
        )
        if pooled_keys:
            shared_scales = _fit_scales(
                series.with_rows(indexed_df.where(f"set_no = {first_set_no}"))
            ).drop(*SET_KEYS)
            scales = checkpoint(
                F.broadcast(sets.select(SET_KEYS)).crossJoin(shared_scales)
            )
        else:
            scales = checkpoint(_fit_scales(series))
        return cls(
            sets,
            _apply_scales(series, scales),
            series,
            scales,
            sorted(requested_families),
            budget,
        )

    @cached_property
    def candidates(self) -> list[Candidate]:
        return list_candidates(self.effort)

    def gains(self) -> DataFrame:
        """Fit the selector on each set's training rows and return the gain (squared error reduction) per feature."""
        trials = self.table.selectExpr(
            *SET_KEYS,
            "0 AS setting_no",
            f"{FINAL_FOLD} AS fold",
            "false AS stops_early",
        )
        fit_result = fit_trees(
            self._binned,
            trials,
            {0: self.effort.sized(self.effort.selector)},
            keep=False,
        )
        return fit_result.gains.select(*SET_KEYS, "gains")

    def narrowed(self) -> TrainingSets:
        """Select each set's features with at least the mean gain (capped at the max). Without a selector, keep all."""
        if self.effort.selector is None:
            return self
        mean_gain = "aggregate(gains, 0D, (total, gain) -> total + gain) / size(gains)"
        gains_df = derive(
            self.scales.join(self.gains(), SET_KEYS),
            enough=f"least({mean_gain}, array_max(gains))",
        )
        scales = checkpoint(
            gains_df.selectExpr(
                *SET_KEYS,
                "filter(scales, scale -> gains[scale.place] >= enough) AS scales",
            )
        )
        return replace(self, series=_apply_scales(self.unscaled, scales), scales=scales)

    def fit_defaults(
        self, families: Sequence[str], *, stop_early: bool = False
    ) -> FitResult:
        """Fit the given tree families, or the recurrent family, on all training rows with default hyperparameters."""
        settings = dict(enumerate(map(self.effort.default, families)))
        family_col = F.lit(list(families))[F.col("setting_no")]
        setting_no_expr = f"explode(sequence(0, {len(families) - 1})) AS setting_no"
        trials = self.table.selectExpr(
            *SET_KEYS,
            setting_no_expr,
            f"{FINAL_FOLD} AS fold",
            f"{stop_early} AS stops_early",
        )
        fit_result = self._fit(trials, settings, is_search=False)
        return fit_result._replace(
            parts=checkpoint(fit_result.parts.withColumn("family", family_col))
        )

    def tuned(self) -> TuningResult:
        """Tune each family with expanding-window cross-validation, then refit the best setting on all training rows.

        Trees and networks are trained in parallel. A learner that fails is skipped, unless none succeeds.
        """
        all_families = {
            family for requested in self.asked for family in families_to_try(requested)
        }
        family_groups = [
            families
            for families in (all_families & {"recurrent"}, all_families - {"recurrent"})
            if families
        ]

        def try_tune(families: set[str]) -> TuningResult | Exception:
            try:
                return self._tuned(
                    {
                        i: candidate
                        for i, candidate in enumerate(self.candidates)
                        if candidate.family in families
                    }
                )
            except Exception as error:
                logger.warning(
                    "Training %s failed.", ", ".join(sorted(families)), exc_info=True
                )
                return error

        results = run_in_parallel(self.table.sparkSession, try_tune, family_groups)
        if not (
            succeeded := [
                result for result in results if isinstance(result, TuningResult)
            ]
        ):
            raise results[-1]
        return TuningResult(*map(_union_all, zip(*succeeded)))

    def predicted(self, parts: DataFrame, condition: str) -> DataFrame:
        """Return the rows matching ``condition``, with a ``prediction`` from each ``family`` model of their set.

        Recurrent models only score rows that end a sequence built by ``with_sequences``.
        """
        joined_df = lookup_join(
            self._with_inputs.where(condition),
            parts.select(MODEL_KEYS).distinct(),
            SET_KEYS,
        )
        recent_expr = "IF(family = 'recurrent', inputs, array(features)) AS recent"
        valid_df = joined_df.where("family != 'recurrent' OR inputs IS NOT NULL")
        input_df = valid_df.selectExpr(
            *self.series.keys, "family", "ts", "row_no", "split", "label", recent_expr
        )
        return apply_predictors(input_df, pack_predictor(parts), MODEL_KEYS)

    def evaluated(self, parts: DataFrame) -> DataFrame:
        """Compute regression metrics per model and held-out ``split``."""
        return regression_metrics(
            self.predicted(parts, f"NOT {TRAIN}"),
            [*MODEL_KEYS, "split"],
            "prediction",
            "label",
        )

    def predictors(self, parts: DataFrame) -> DataFrame:
        """Pack model parts and their scales into predictors that accept unscaled features."""
        return pack_predictor(parts.join(self.scales, SET_KEYS))

    @cached_property
    def _binned(self) -> Shards:
        if self.series.keys == tuple(SET_KEYS):
            return build_binned_shards(self.series.rows, self.effort.shard_rows)
        pooled_scales = dict(self.scales.select(*SET_KEYS, "scales").collect())
        return build_binned_shards(
            self.unscaled.rows, self.effort.shard_rows, pooled_scales
        )

    @cached_property
    def _sequences(self) -> Shards:
        return build_sequence_shards(self._with_inputs, self.effort.shard_sequences)

    @cached_property
    def _with_inputs(self) -> DataFrame:
        """The rows with an ``inputs`` sequence column, which is null for sets that train no recurrent model."""
        needs_sequences = f"asked IN ('{AUTO}', 'recurrent')"
        df = self.series.rows
        non_recurrent_df = derive(df.where(f"NOT {needs_sequences}"), inputs="NULL")
        if not {AUTO, "recurrent"}.intersection(self.asked):
            return non_recurrent_df
        return _union_all(
            [
                checkpoint(
                    with_sequences(
                        self.series.with_rows(df.where(needs_sequences)), "features"
                    )
                ),
                non_recurrent_df,
            ]
        )

    def _fit(
        self, trials: DataFrame, settings: dict[int, Hyperparams], *, is_search: bool
    ) -> FitResult:
        if any(isinstance(params, RecurrentParams) for params in settings.values()):
            patience = self.effort.patience_epochs
            race_from = self.effort.race_from if is_search else None
            return fit_networks(
                self._sequences,
                trials,
                settings,
                patience=patience,
                race_from=race_from,
            )
        return fit_trees(
            self._binned,
            trials,
            settings,
            patience=self.effort.patience,
            keep=not is_search,
        )

    def _tuned(self, candidates: dict[int, Candidate]) -> TuningResult:
        if not candidates:
            raise ValueError("None of the settings can be fitted.")
        settings = {
            setting_no: candidate.setting
            for setting_no, candidate in candidates.items()
        }
        candidates_df = self.table.select(*SET_KEYS, "asked").join(
            F.broadcast(self._offers(candidates)), "asked"
        )
        losses = create_small_dataframe(
            candidates_df.sparkSession,
            [],
            "set_no LONG, setting_no INT, fold INT, loss DOUBLE",
        )
        if any(candidate.is_rival for candidate in candidates.values()):
            losses = checkpoint(self._losses(candidates_df.where("is_rival"), settings))

        # Compare losses in single precision so that summation order cannot break a tie.
        mean_losses = summarize(
            losses,
            [*SET_KEYS, "setting_no"],
            loss=f"IF(count(loss) = {N_FOLDS}, float(avg(loss)), NULL)",
        )
        eligible_df = candidates_df.join(
            mean_losses, [*SET_KEYS, "setting_no"], "left"
        ).where("loss IS NOT NULL OR is_fallback")
        best_setting_expr = "min_by(setting_no, struct(loss IS NULL, loss, setting_no))"
        best_trials = checkpoint(
            summarize(
                eligible_df,
                [*MODEL_KEYS, "stops_early"],
                setting_no=best_setting_expr,
                fold=str(FINAL_FOLD),
            )
        )
        parts = self._fit(best_trials.drop("family"), settings, is_search=False).parts
        return TuningResult(
            losses, checkpoint(parts.join(best_trials.drop("stops_early"), TRIAL_KEYS))
        )

    def _offers(self, candidates: dict[int, Candidate]) -> DataFrame:
        """Build the table of candidates for each requested family.

        For a search candidate, ``longest`` identifies the otherwise identical setting with the most iterations.
        """
        by_iterations = sorted(
            (get_iterations(candidate.setting), i)
            for i, candidate in candidates.items()
            if candidate.is_rival
        )
        longest = {
            (candidates[i].family, with_iterations(candidates[i].setting, 1)): i
            for _, i in by_iterations
        }
        rows = [
            (
                requested,
                family,
                setting_no,
                get_iterations(params),
                longest.get((family, with_iterations(params, 1))),
                *flags,
            )
            for setting_no, (family, params, *flags) in candidates.items()
            for requested in self.asked
            if family in families_to_try(requested)
        ]
        schema = """asked STRING, family STRING, setting_no INT, size INT, longest INT, is_rival BOOLEAN,
                    is_fallback BOOLEAN"""
        candidates_df = create_small_dataframe(self.table.sparkSession, rows, schema)
        return candidates_df.withColumn(
            "stops_early", F.col("family").isin(*EARLY_STOPPING_FAMILIES)
        )

    def _losses(
        self, candidates_df: DataFrame, settings: dict[int, Hyperparams]
    ) -> DataFrame:
        """Compute the validation loss per search candidate and fold.

        Candidates that differ only in iteration count share the longest fit, which is evaluated at each count.
        """
        fold_expr = f"explode(sequence(0, {N_FOLDS - 1})) AS fold"
        trials = candidates_df.where("setting_no = longest").selectExpr(
            *SET_KEYS, "setting_no", fold_expr, "false AS stops_early"
        )
        errors = self._fit(trials, settings, is_search=True).errors.withColumnRenamed(
            "setting_no", "longest"
        )
        staged_df = errors.join(candidates_df, [*SET_KEYS, "longest", "size"])
        loss_expr = "mse"
        if self.effort.scoring == "r2":
            validation_df = build_expanding_folds(self.series.rows).where(
                "fold_role = 'check'"
            )
            staged_df = staged_df.join(
                summarize(
                    validation_df, [*SET_KEYS, "fold"], variance="var_pop(label)"
                ),
                [*SET_KEYS, "fold"],
            )
            loss_expr = "nvl(try_divide(mse, variance), sign(mse)) - 1"
        return staged_df.selectExpr(*TRIAL_KEYS, f"{finite_or_null(loss_expr)} AS loss")


def _fit_scales(series: Series) -> DataFrame:
    """Compute the median and interquartile range of each feature over each set's training rows."""
    train_df = series.rows.where(TRAIN).selectExpr(
        *SET_KEYS, f"n_train AS {LENGTH}", "features"
    )
    quartiles = quantiles_per_index(
        replace(series, rows=train_df, keys=tuple(SET_KEYS)),
        "features",
        (0.25, 0.5, 0.75),
    )
    scale_expr = (
        f"struct(place, quantiles[1] AS center, {safe_iqr_expr('quantiles')} AS spread)"
    )
    return summarize(
        quartiles, SET_KEYS, scales=f"sort_array(collect_list({scale_expr}))"
    )


def _apply_scales(series: Series, scales: DataFrame) -> Series:
    return (
        series.transform(lookup_join, scales, SET_KEYS)
        .derive(features=scale_features_expr("features", "scales"))
        .drop("scales")
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
