"""The Spark session used by the CLI.

The library itself works in any session: no result depends on the time zone or on ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat many stages, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Without this, a small cached report is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``spark-submit`` sets cluster size."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        builder = SparkSession.builder.appName(app_name).config(
            map={**_SETTINGS, **(settings or {})}
        )
        return builder.getOrCreate()
