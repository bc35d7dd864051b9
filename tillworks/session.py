"""SparkSession setup for the CLI and tests. The library itself accepts any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_or_create_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, the spark-submit setting applies."""
    builder = (
        SparkSession.builder.appName("tillworks")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Capturing the Python call site of every expression triples the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(spark_conf or {}))
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
