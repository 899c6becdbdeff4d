"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from routecast.workspace import PARTITIONS_SETTING, is_single_process

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams checkpoint DataFrames in every micro-batch; let Spark delete the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch or training iteration overflows the default codegen cache of 100 classes, and artifact isolation
    # gives each stream its own class loader. Both would cause the same code to be recompiled repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("routecast").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_process(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark
