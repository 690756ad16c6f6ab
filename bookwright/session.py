"""Create a Spark session with the recommended configuration for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show one side's partitions fit in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # A single report generates more classes than the default codegen cache holds, and reports share most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every key seen, which is too much to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression takes longer than planning these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "bookwright", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``config``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_CONFIG, **(config or {})})
        .getOrCreate()
    )
