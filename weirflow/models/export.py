"""Import a saved fleet bundle into the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, double
from weirflow.models.bundles import Bundle
from weirflow.models.predictors import merge_predictor_parts
from weirflow.models.store import trained_bundles
from weirflow.operators.metrics import METRICS
from weirflow.sources.folders import Folder
from weirflow.sources.tables import create_small_dataframe


def load_exported_bundle(folder: Folder, model_path: str) -> DataFrame:
    """Load the bundle saved in ``folder`` as a model store row. Raises if ``Bundle.load`` rejects the bundle."""
    bundle = Bundle.load(folder)
    metric_rows = [
        (name, *map(target.metrics.get("test", {}).get, ("n_rows", *METRICS)))
        for name, target in bundle.targets.items()
    ]
    test_metrics = create_small_dataframe(
        folder.spark,
        metric_rows,
        "target STRING, n_test BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE",
    )
    target_models = derive(
        merge_predictor_parts(bundle.parts, ["target"])
        .join(test_metrics, "target")
        .withColumn("model_path", F.lit(model_path)),
        interval_min=double(bundle.spec.interval_min),
        plant_id="bigint(NULL)",
        n_train="bigint(NULL)",
        baseline_rmse="double(NULL)",
    )
    return trained_bundles(target_models, bundle.spec.features, bundle.spec.steps_ahead)
