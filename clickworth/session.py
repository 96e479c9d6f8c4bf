"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def start_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("clickworth")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording a Python call site for every column expression doubles the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(spark_conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
