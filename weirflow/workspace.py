"""Cluster utilities: shared storage that survives executor loss, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Fitting a model runs a long sequence of short Spark jobs, so several fits must run at once to keep executors busy.
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unconfigured only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weirflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{shared_dir(spark)}/weirflow/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputing a result that is read more than once."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in shared storage, and read it back.

    Use this for iterative joins. A checkpoint inherits its plan's size estimate, which each join squares until query
    planning stalls, whereas a Parquet table reports its actual size.
    """
    path = path or unique_shared_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``fn`` to the items concurrently, running the Spark jobs it submits in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
        return [future.result() for future in futures]
