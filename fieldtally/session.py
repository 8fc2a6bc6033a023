"""SparkSession setup for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Disable the Spark UI because the jobs run unattended. Disable DataFrame debugging because recording a
# Python call site for every column expression would slow the planning of each micro-batch.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the caller or spark-submit.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master, resources and credentials come from the cluster configuration."""
    startup_conf = {**STARTUP_DEFAULTS, **(conf or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
