"""Summary statistics of readings that can be rolled up across time periods or servers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.functions.clock import MINUTE, floor_to_multiple
from rackpulse.operators.readings import SERIES_KEY


def reading_summary_aggs() -> list[Column]:
    """Return the ``readings``, ``min_value``, ``max_value`` and ``mean_value`` aggregates."""
    return [
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    ]


def summary_rollup_aggs() -> list[Column]:
    """Return aggregates that roll summaries up to the same columns, weighting readings equally."""
    return [
        F.sum("readings").alias("readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum(F.col("mean_value") * F.col("readings")) / F.sum("readings")).alias(
            "mean_value"
        ),
    ]


def summarise_by_minute(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute summary statistics and any extra aggregates per series and ``minute_start``."""
    minute_start = floor_to_multiple("ts_sec", MINUTE).alias("minute_start")
    return readings.groupBy(*SERIES_KEY, minute_start).agg(
        *reading_summary_aggs(), *extra_aggs
    )
