"""Optional Spark session settings tuned for jobs that run many short queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # A study reuses several hundred generated classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "canvass") -> SparkSession.Builder:
    """Return a session builder with ``SPARK_CONF`` applied. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
