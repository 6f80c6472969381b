"""SparkSession setup with the settings that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs run many short queries, so these settings reduce the fixed overhead per query.
LOW_OVERHEAD_SETTINGS = {
    # Capturing each column's call site takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single load generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds class artifacts to its session, so tasks can skip remote class lookups during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}

SETTINGS = {
    **LOW_OVERHEAD_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A response body can reach 200 KB, so the default batch of 4096 rows could use most of a task's memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Use RocksDB to keep per-listener and per-artist streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. Jobs also run on any other session and never permanently change its config."""
    builder = SparkSession.builder.appName("playlog").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
