"""SparkSession setup with the recommended performance settings. These settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run generates several hundred classes. The default 100-entry cache makes loops and streams keep recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("repeatlens").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
