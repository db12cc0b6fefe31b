"""Spark session setup for the CLI. Library functions do not depend on these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One airport or carrier can account for a third of the flights, so split skewed join partitions
    # even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Exports can be tiny, and by default a task reads at most 32 files.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile methods over 8,000 bytes, so keep generated methods within that limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates several hundred classes. With the default cache size of 100, every subsequent
    # load and micro-batch recompiles them and runs them without JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("offblock").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
