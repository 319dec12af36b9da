"""Spark session helpers and the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the query plans rely on. They can be set on a running session.
PLAN_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows can be large, so limit Arrow batches for Python workers by bytes as well as row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}

# Settings the streaming jobs rely on.
STREAM_SETTINGS = {
    # Streaming state grows with the number of ratings, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state partition preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Share one memory limit across all state partitions on an executor.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

SETTINGS = {
    **PLAN_SETTINGS,
    **STREAM_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs build many similar plans, so cache generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application runs one job, so its sessions can share class loaders and generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the plan description after every stage; the simple format is sufficient.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = PLAN_SETTINGS
) -> SparkSession:
    """Apply `settings` to an existing session without overriding values that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def fork_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (dict(inherited) | dict(overrides)).items():
        session.conf.set(key, value)
    return session
