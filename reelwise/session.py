"""SparkSession setup for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "reelwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with adaptive query execution enabled to choose broadcast joins and handle join skew.

    Master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to ``spark-submit``.
    """
    defaults = {
        # Capturing the Python call site costs several JVM calls per column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )
