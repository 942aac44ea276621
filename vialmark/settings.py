"""Spark session configuration: library settings and a session builder with job defaults."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SKEW_THRESHOLD_ROWS_KEY = "spark.vialmark.hotGroupRows"
BROADCAST_THRESHOLD_BYTES_KEY = "spark.vialmark.broadcastBytes"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates more classes than the default cache holds, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile methods above this size, so have Spark split the stage instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tables have one partition per quarter, too few to justify a Spark job for file listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    app_name: str = "vialmark", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings do not affect results."""
    options = {**_SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a built-in Spark session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or hold."""
    return int(spark.conf.get(SKEW_THRESHOLD_ROWS_KEY, "50000"))


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_THRESHOLD_BYTES_KEY, str(64 * 1024 * 1024)))
