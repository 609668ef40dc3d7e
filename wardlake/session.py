"""Session settings for a lake on an S3-compatible object store, in Parquet or Delta format."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in a cloned session. Separate class loaders would prevent them from sharing compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A few streams are enough to exceed the default of 100 cached classes, forcing recompilation in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Required settings from the Delta Lake documentation.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def lake_settings(
    table_format: str = "parquet",
    s3_endpoint: str | None = None,
    credentials: tuple[str, str] | None = None,
) -> dict[str, str]:
    """Build the Spark settings for a table format and an object store.

    ``credentials`` is an (access key, secret key) pair. If omitted, Hadoop's credential provider chain is used,
    which keeps secrets out of the session configuration.
    """
    settings = dict(DELTA_SETTINGS) if table_format == "delta" else {}
    if s3_endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = s3_endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if credentials:
        (
            settings["spark.hadoop.fs.s3a.access.key"],
            settings["spark.hadoop.fs.s3a.secret.key"],
        ) = credentials
    return settings


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for non-interactive jobs. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**JOB_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
