"""Spark session tuned for these jobs. Job results do not depend on its settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from ebbwatch.settings import ObjectStoreSettings

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Joins rely on adaptive execution to split partitions skewed by high-volume repos.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "ebbwatch", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. The master and resources are left to ``spark-submit``."""
    settings = {
        **_DEFAULTS,
        **ObjectStoreSettings.from_env().options(),
        **(config or {}),
    }
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()
