"""Structured Streaming jobs. Each can be stopped and resumed, and micro-batch retries are idempotent."""
