"""Session settings the jobs are designed around.

The jobs set no configuration themselves; a deployment builds its session
with these (or its own) values. The numbers are starting points for a large
cluster reading tens of terabytes: adaptive execution coalesces small shuffle
partitions and splits skewed ones at runtime, so the static partition count
only needs to be large enough for the biggest shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, shared_dir: str) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores and a shared scratch folder."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": shared_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
        # Three waves of tasks for the largest shuffle; AQE merges what turns out small.
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        # Broadcast only tables measured below 64 MiB (the catalogue, per-date KPI rows).
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.bucketing.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str, total_cores: int, shared_dir: str, master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(total_cores, shared_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
