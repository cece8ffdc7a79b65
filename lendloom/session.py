"""Spark settings that the jobs rely on, and a session builder that applies them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle. The threshold is lower than
# the default because rows that share a hot key compress far better than other rows.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Snapshots compress so well that a few megabytes of Parquet can hold millions of rows. Keep the static
# broadcast threshold, which uses file size estimates, low and let AQE decide the rest from runtime sizes.
BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let joins reuse the sort order of bucketed tables.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming queries keep per-customer state, which may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each application runs one session, so generated code can be compiled once and shared by all queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and shuffle partition count are left to the deployment."""
    builder = SparkSession.builder.appName("lendloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the skew and broadcast settings to a session without overriding explicitly set values."""
    configured_keys = {
        key
        for key in SKEW_SETTINGS | BROADCAST_SETTINGS
        if spark.conf.get(key, None) is not None
    }
    # The adaptive broadcast threshold defaults to the static one, so apply both or neither.
    settings = (
        SKEW_SETTINGS | BROADCAST_SETTINGS
        if configured_keys.isdisjoint(BROADCAST_SETTINGS)
        else SKEW_SETTINGS
    )
    for key in settings.keys() - configured_keys:
        spark.conf.set(key, settings[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
