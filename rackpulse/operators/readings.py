"""Parsing and deduplication of landed text into typed readings.

A *reading* is the maximum value for one server, metric and second, among rows with a server, a
valid timestamp and a finite value. Most analyses start from readings, which also removes skew:
however many rows a busy server sends, they are partially aggregated before the shuffle, and at
most one row per series and second remains after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.functions.clock import floor_to_multiple
from rackpulse.functions.parsing import (
    parse_decimal,
    epoch_seconds,
    finite_or_null,
    with_columns_evaluated_once,
)
from rackpulse.metrics import METRICS, only
from rackpulse.sources.samples import load_landed

SERIES_KEY = ("metric", "server_id")
READING_KEY = (*SERIES_KEY, "ts_sec")


def parse_timestamps(landed_df: DataFrame) -> DataFrame:
    """Add ``ts_sec`` (null for malformed timestamps) without parsing the values."""
    return with_columns_evaluated_once(
        landed_df, ts_sec=epoch_seconds(F.col("time_text"))
    )


def parse_samples(landed_df: DataFrame, value_type: str = "double") -> DataFrame:
    """Add ``ts_sec`` and ``value`` to landed rows, each null if its source field is invalid."""
    parsed_df = with_columns_evaluated_once(
        landed_df,
        ts_sec=epoch_seconds(F.col("time_text")),
        value=parse_decimal(F.col("value_text"), value_type),
    )
    return parsed_df.withColumn("value", finite_or_null(F.col("value")))


def filter_valid_samples(landed_df: DataFrame) -> DataFrame:
    """Return rows with a server, a valid timestamp and a finite value, including duplicates."""
    samples = parse_samples(landed_df).select(*READING_KEY, "value")
    return samples.filter(
        "server_id IS NOT NULL AND ts_sec IS NOT NULL AND value IS NOT NULL"
    )


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate by metric, server and second, keeping the maximum value."""
    return samples.groupBy(*READING_KEY).agg(F.max("value").alias("value"))


def pivot_metrics(
    samples: DataFrame, metrics: Sequence[str] = METRICS, step: int = 1
) -> DataFrame:
    """Pivot to one row per server and ``step`` seconds, with a column for each metric's maximum.

    Equivalent to a full outer join of the metrics on server and time, in a single aggregation.
    """
    return samples.groupBy(
        "server_id", floor_to_multiple("ts_sec", step).alias("ts_sec")
    ).agg(*(F.max(only(metric)).alias(metric) for metric in metrics))


def load_samples(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Load valid samples from ``data_dir``, for computations unaffected by duplicates."""
    return filter_valid_samples(load_landed(spark, data_dir, metrics))


def load_readings(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Load deduplicated readings from ``data_dir``."""
    return deduplicate_samples(load_samples(spark, data_dir, metrics))
