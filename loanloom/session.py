"""SparkSession configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A training run generates several hundred classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# These only affect performance, so they are not applied to caller-provided sessions.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, which wide projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Constraint propagation over dozens of derived columns costs more than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Allow duplicate keys in JSON documents; the last value is used.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Streaming state retains every ID seen, so store it on disk with RocksDB instead of on the heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Apply settings without overriding any that are set explicitly on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_for_streams(spark: SparkSession) -> SparkSession:
    """Apply `STREAM_SETTINGS`. In local mode, also use one shuffle partition per core, since streams lack AQE."""
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return configure(
        spark,
        (
            STREAM_SETTINGS | local_settings
            if sc.master.startswith("local")
            else STREAM_SETTINGS
        ),
    )


def start_session(
    app_name: str = "loanloom",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession for running jobs, applying any additional Spark `options`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    return configure_for_streams(configure(spark, TUNING_SETTINGS | JSON_SETTINGS))
