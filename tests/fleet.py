"""Builders for small synthetic plant and controller test data."""

from __future__ import annotations

import numpy as np

from tests.helpers import timestamp_at, timestamp_text_at
from weirflow.schemas import MEASUREMENTS, RUN_FLAGS


def make_binding(kind: str, feature_name: str, tag_name: str | None = None) -> dict:
    return {"kind": kind, "feature_name": feature_name, "tag_name": tag_name}


def config(instance_id: str, **overrides) -> dict:
    """Build a controller config with default settings and the tag ``cv`` as its controlled variable (CV)."""
    defaults = {
        "instance_id": instance_id,
        "feature_bindings": [make_binding("CV", "cv")],
        "cv_tag": "cv",
        "mv_tag": "mv",
    }
    return (
        defaults
        | {"created_at": timestamp_at(0), "updated_at": timestamp_at(0)}
        | overrides
    )


def make_snapshot(seq: int, instance_id: str, **tag_values) -> dict:
    return {
        "seq": seq,
        "instance_id": instance_id,
        "ts": timestamp_at(seq),
        "received_at": timestamp_at(seq + 1),
        "tag_values": tag_values,
    }


def make_bundle(
    model_path: str,
    intercept: float,
    weights: dict[str, float],
    target: str = "cv",
    **overrides,
) -> dict:
    """Build a complete model bundle with one linear target and unscaled inputs."""
    terms = [
        {"feature": name, "center": 0.0, "spread": 0.0, "weight": weight}
        for name, weight in weights.items()
    ]
    targets = [{"target": target, "intercept": intercept, "terms": terms}]
    return {
        "model_path": model_path,
        "saved_at": timestamp_at(0),
        "is_complete": True,
        "targets": targets,
    } | overrides


def delayed_response(
    rng: np.random.Generator, count: int, delay: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a random inflow series and an outflow series that lags it by ``delay`` rows."""
    inflow = rng.uniform(100, 200, count + delay)
    return inflow[delay:], 0.3 * inflow[:count] + rng.normal(0, 0.3, count)


def sensor_records(plant_sizes: list[int]) -> list[dict]:
    """Generate sensor records in which each outflow lags its inflow by eight rows. Other measurements are noise."""
    rng, records = np.random.default_rng(7), []
    for plant_id, count in enumerate(plant_sizes):
        columns = {
            name: np.ones(count, int) if name in RUN_FLAGS else rng.normal(10, 1, count)
            for name in MEASUREMENTS
        }
        for pollutant in ("cod", "nh3"):
            columns[f"inflow_{pollutant}"], columns[f"outflow_{pollutant}"] = (
                delayed_response(rng, count, 8)
            )
        for row in range(count):
            values = {name: column[row].item() for name, column in columns.items()}
            records.append(
                {
                    "id": len(records),
                    "plant_id": plant_id,
                    "ts_text": timestamp_text_at(300 * row),
                }
                | values
            )
    return records
