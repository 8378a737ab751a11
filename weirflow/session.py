"""Spark session setup and the library's session-level settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BLOCK_ROWS = "spark.weirflow.blockRows"
BROADCAST_BYTES = "spark.weirflow.broadcastBytes"
TABLE_BUCKETS = "spark.weirflow.tableBuckets"
BUCKET_BYTES = "spark.weirflow.bucketBytes"

DEFAULTS = {
    # Maximum rows of one series processed by a single window or fold. Longer series are split into blocks.
    BLOCK_ROWS: 32_768,
    # Maximum in-memory size of a lookup table that is broadcast to executors.
    BROADCAST_BYTES: 64 * 1024 * 1024,
    # Initial bucket count of a keyed table. An update rewrites only the buckets containing the affected keys.
    TABLE_BUCKETS: 8,
    # A keyed table's bucket count is increased before the mean bucket size exceeds this limit.
    BUCKET_BYTES: 128 * 1024 * 1024,
}

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.windowExec.buffer.in.memory.threshold": str(2 * DEFAULTS[BLOCK_ROWS]),
    # Wide tables generate a lot of code. Cache it across jobs, and keep methods small enough for JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def setting(spark: SparkSession, name: str) -> int:
    """Read an integer setting from the session config, falling back to ``DEFAULTS``."""
    return int(spark.conf.get(name, str(DEFAULTS[name])))


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, which affects performance but not results."""
    builder = SparkSession.builder.appName("weirflow").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
