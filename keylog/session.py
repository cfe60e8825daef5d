"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution (run-time broadcast decisions, skew-join splitting, partition coalescing),
# UTC session time, and the RocksDB state store for streaming jobs with many keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder_with_recommended_conf(builder: SparkSession.Builder | None = None) -> SparkSession.Builder:
    """A session builder carrying ``RECOMMENDED_CONF`` (the caller adds master, memory, paths)."""
    builder = builder or SparkSession.builder
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
