"""A Spark session configured for the case-report jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "casereports", **conf: str) -> SparkSession:
    """Create or reuse a session with UTC time, adaptive execution and no web UI.

    Adaptive execution re-plans joins from measured sizes (broadcasting only a
    side that really is small), coalesces small shuffle partitions and splits
    skewed ones. Streaming state is kept in RocksDB, so state larger than
    executor memory spills to local disk and is checkpointed incrementally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (one row per case, term or section) lives in RocksDB
        # off the JVM heap, and each batch commits only its changelog.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
