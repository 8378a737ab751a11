"""Retrain a controller's model, evaluate it in the shadow slot, and promote it if it outperforms the formal model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weirflow.control import governance, plant_models
from weirflow.control.configs import INSTANCE_KEYS, ROLES, with_model_slots
from weirflow.functions.expressions import derive, summarize
from weirflow.functions.numeric import finite_or_null
from weirflow.operators.joins import lookup_join
from weirflow.operators.splits import TRAIN
from weirflow.sources.folders import Folder
from weirflow.sources.stores import VersionedTable
from weirflow.workspace import checkpoint

# Use the auto-switch rule's minimum sample count and improvement threshold where configured. If the formal model
# cannot predict, compare the shadow model against a baseline that always predicts the mean training label.
_RMSE_IMPROVEMENT_THRESHOLD = (
    f"nvl({finite_or_null('auto_switch.rmse_improvement_threshold')}, 0D)"
)
_SHADOW_WINS = f"""(n_observed >= nvl(auto_switch.min_valid_samples, 1)
                    AND shadow_rmse < nvl(formal_rmse, baseline_rmse) * (1 - {_RMSE_IMPROVEMENT_THRESHOLD})) IS TRUE"""


def retrain_models(
    flagged: DataFrame,
    examples: DataFrame,
    configs: DataFrame,
    bundles: DataFrame,
    output_dir: Folder,
) -> DataFrame:
    """Retrain, evaluate and conditionally promote the flagged configs' models, using their labelled snapshots.

    Writes the new bundles to the ``bundles`` table under ``output_dir``, and all instances' resulting slots to
    ``model_slots``. Returns each flagged config with its slots, holdout metrics and ``outcome``: ``PROMOTED``,
    ``KEPT_FORMAL``, ``TOO_FEW_ROWS``, or ``AWAITS_COMMAND`` if the shadow model qualifies but auto-switch is off.
    """
    trained = plant_models.linear_models_to_bundles(
        plant_models.train_linear(examples), flagged, "models/retrained_"
    )
    retrained = VersionedTable(output_dir / "bundles").write(trained)
    bundles = bundles.join(retrained, "model_path", "left_anti").unionByName(
        retrained, allowMissingColumns=True
    )

    shadow_configs = plant_models.load_into_slot(
        flagged.join(retrained, "instance_id", "left_semi"), retrained, "shadow"
    )
    slots = checkpoint(with_model_slots(shadow_configs, bundles))
    evaluated = slots.join(_evaluate_on_holdout(examples, slots), "instance_id")
    promotion_results = checkpoint(
        governance.promote(
            evaluated, f"auto_switch_to_formal IS TRUE AND {_SHADOW_WINS}"
        )
    )
    initial_slots = governance.unpivot_slots(with_model_slots(configs, bundles))
    VersionedTable(output_dir / "model_slots").upsert(
        governance.unpivot_slots(promotion_results),
        [*INSTANCE_KEYS, "role"],
        initial_slots,
    )

    untrained = with_model_slots(
        flagged.join(promotion_results, "instance_id", "left_anti"), bundles
    )
    return derive(
        promotion_results.unionByName(untrained, allowMissingColumns=True),
        n_observed="nvl(n_observed, 0)",
        outcome=f"""CASE WHEN outcome IS NULL THEN 'TOO_FEW_ROWS'
                         WHEN outcome = 'PROMOTED' THEN outcome
                         WHEN {_SHADOW_WINS} THEN 'AWAITS_COMMAND'
                         ELSE 'KEPT_FORMAL' END""",
    )


def _evaluate_on_holdout(examples: DataFrame, slots: DataFrame) -> DataFrame:
    """Compute each instance's holdout size (``n_observed``) and the RMSE of its baseline and each usable slot."""
    baselines = summarize(examples.where(TRAIN), INSTANCE_KEYS, baseline="avg(label)")
    models = slots.select(*INSTANCE_KEYS, *(f"{role}_model" for role in ROLES)).join(
        baselines, "instance_id"
    )
    holdout = lookup_join(examples.where(f"NOT {TRAIN}"), models, INSTANCE_KEYS)
    predicted = plant_models.with_recorded_setting_predictions(
        holdout, **{role: f"{role}_model" for role in ROLES}
    )
    rmse_exprs = {
        f"{role}_rmse": f"sqrt(avg(power({role} - label, 2)))"
        for role in ("baseline", *ROLES)
    }
    return summarize(predicted, INSTANCE_KEYS, rmse_exprs, n_observed="count(*)")
