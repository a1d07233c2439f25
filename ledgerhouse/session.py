"""Spark sessions configured for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-file and per-group overhead dominates for small results, so spread them over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Batch loads and streaming jobs reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `SETTINGS` and the given overrides.

    Omit ``master`` when using ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("ledgerhouse")
    builder = builder.config(map={**SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of ``spark`` to a new session, with overrides isolated from other jobs."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
