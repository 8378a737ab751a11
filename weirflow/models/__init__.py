"""Train, store and apply fleet-wide and per-series forecast models."""
