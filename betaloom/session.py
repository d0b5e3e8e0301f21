"""Builds a Spark session tuned for these jobs. Job results do not depend on this tuning."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # The jobs have scans, joins and aggregations in common. Caching the generated classes, under names independent of
    # their position in a query plan, lets later jobs reuse code that the JVM has already compiled.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying ``conf_overrides`` on top of ``DEFAULT_SPARK_CONF``."""
    return (
        SparkSession.builder.appName("betaloom")
        .config(map=DEFAULT_SPARK_CONF | dict(conf_overrides or {}))
        .getOrCreate()
    )
