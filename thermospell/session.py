"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance, disk usage and timestamp display, not query results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Station text compresses about 20x, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Without this cap, a stream launches one task per new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Packed series expand significantly after a shuffle, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Lists and sketches per station and month are small, so avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch reruns the same plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit or the cluster defaults determine it."""
    builder = SparkSession.builder.appName("thermospell").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
