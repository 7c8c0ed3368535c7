"""Session settings the jobs are designed for.

Adaptive execution coalesces small shuffle partitions, converts joins to
broadcast joins when a side's measured size is small, and splits skewed
shuffle partitions; the RocksDB state store keeps streaming de-duplication
state off the JVM heap.  Timestamps are compared in UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app_name: str = "wicketlake", **extra: str) -> SparkSession.Builder:
    """A session builder with the recommended settings; ``extra`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        b = b.config(key, value)
    return b
