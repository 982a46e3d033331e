"""Spark session configuration for the CLI.

These settings never affect results, so the library also works with a caller-provided session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoints contain personal data and should not outlive the DataFrames that use them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load generates more classes than the default cache size of 100, forcing recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The match stream's state grows with the full history of likes, so it must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    # Avoid driver overhead from formatting the full plan after each stage and capturing each column's Python call site.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("matchlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
