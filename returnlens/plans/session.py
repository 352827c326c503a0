"""Session settings the jobs are designed for on a large cluster.

Apply them to a builder with :func:`configure` (or put them in the cluster's
defaults). They switch on adaptive execution, which re-plans joins and
partition counts from runtime sizes, splits skewed join partitions, and
converts a join to a broadcast only when a side's measured size is below the
threshold; they keep streaming state in RocksDB so it can exceed memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """``builder`` with :data:`SCALE_SETTINGS` (and ``overrides``) applied."""
    for key, value in {**SCALE_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
