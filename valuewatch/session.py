"""Spark session setup for the CLI. Jobs can also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated, JVM-compiled code across stages and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "valuewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `DEFAULT_SETTINGS`, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
