"""SparkSession helpers and default job configuration. Every job can also run on a caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Partitioned writes rely on adaptive query execution to split large partitions and coalesce small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark would record only a task's average shuffle block size, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("larder").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` with the same catalog tables and apply ``settings`` without affecting other jobs."""
    session = spark.newSession()
    inherited = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session
