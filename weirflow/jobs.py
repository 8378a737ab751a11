"""Registry of built-in jobs, keyed by name."""

from weirflow.plans import (
    backfills,
    cleaning,
    control,
    control_models,
    controllers,
    experiments,
    features,
    fleet_models,
    historian,
    ingest,
    monitoring,
    prediction,
    series_models,
    training_data,
)

_JOB_MODULES = (
    ingest,
    historian,
    cleaning,
    features,
    training_data,
    fleet_models,
    experiments,
    series_models,
    prediction,
    controllers,
    control,
    control_models,
    monitoring,
    backfills,
)

JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}
