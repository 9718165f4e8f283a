"""SparkSession setup and default configuration. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress about 10x, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Cap file listing parallelism; otherwise a stream launches one listing task per new file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # One update batch generates more classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Batch jobs favour GC throughput over short pauses. On a cluster, leave the choice of collector to the administrator.
LOCAL_SETTINGS = {"spark.driver.extraJavaOptions": "-XX:+UseParallelGC"}


def get_default_settings(master: str | None) -> dict[str, str]:
    """Return ``SETTINGS``, plus ``LOCAL_SETTINGS`` if ``master`` selects local mode."""
    return SETTINGS | (
        LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("panelwash").config(
        map={**get_default_settings(master), **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_session_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``df`` to a new session that copies its current configuration, with ``settings`` as overrides.

    Derived DataFrames use these settings whenever they are evaluated. The caller's session is not modified. All
    columns become nullable.
    """
    new_session = df.sparkSession.newSession()
    for name, value in {
        **df.sparkSession.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    # A union uses the session of its left input, and the optimizer prunes the empty relation.
    return (
        new_session.range(0)
        .select()
        .where("false")
        .unionByName(df, allowMissingColumns=True)
    )
