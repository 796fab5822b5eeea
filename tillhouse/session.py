"""Build a Spark session configured for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles several hundred classes, exceeding the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master.

    The library works with any session; none of these settings affects results.
    """
    builder = SparkSession.builder.appName("tillhouse").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.memory": f"{local_cores + 2}g",
                "spark.log.level": "ERROR",
                "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false",
                "spark.sql.shuffle.partitions": str(local_cores),
                # Allow files of a few megabytes to be split across all cores.
                "spark.sql.files.openCostInBytes": "256k",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
