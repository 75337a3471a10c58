"""Resampling of irregular readings into regular grids, hourly usage and chart points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.metrics import Thresholds
from rackpulse.operators.readings import READING_KEY, SERIES_KEY, load_readings
from rackpulse.operators.series import with_next_position

_TICKS_PER_CHUNK = 10_000


def forward_fill(readings: DataFrame, step: int = 10, max_age: int = 30) -> DataFrame:
    """Resample each series to multiples of ``step``, forward-filling for up to ``max_age`` seconds.

    Each reading generates the ticks up to the next one, which avoids building and joining a grid.
    """
    ts = F.col("ts_sec")
    chunk_start = F.col("stretch")
    first_tick = floor_to_multiple(ts + (step - 1), step)
    fill_end = F.coalesce(F.col("next_ts_sec") - 1, ts)
    # Generate ticks in chunks to keep array sizes bounded across long gaps.
    chunk_seconds = step * _TICKS_PER_CHUNK
    chunk_starts = F.when(
        first_tick <= fill_end, F.sequence(first_tick, fill_end, F.lit(chunk_seconds))
    )
    ticks = F.sequence(
        chunk_start, F.least(fill_end, chunk_start + (chunk_seconds - 1)), F.lit(step)
    )
    age = F.col("tick") - ts
    value = F.when(age <= max_age, F.col("value"))
    return (
        with_next_position(readings, SERIES_KEY)
        .withColumn("stretch", F.explode(chunk_starts))
        .withColumn("tick", F.explode(ticks))
        .select(*SERIES_KEY, "tick", value.alias("value"), age.alias("age_seconds"))
    )


def compute_hourly_usage(
    readings: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_hold_seconds: int = 30,
) -> DataFrame:
    """Compute the hourly time-weighted mean and time above threshold for each series.

    Each value applies until the next reading, for at most ``max_hold_seconds``.
    """
    ts, hour_start, duration, value = map(
        F.col, ("ts_sec", "hour_start", "held", "value")
    )
    valid_until = F.least("next_ts_sec", ts + max_hold_seconds)
    hour_starts = F.sequence(floor_to_multiple(ts, HOUR), valid_until - 1, F.lit(HOUR))
    return (
        with_next_position(readings, SERIES_KEY)
        .filter(F.col("next_ts_sec").isNotNull())
        .withColumn("hour_start", F.explode(hour_starts))
        .withColumn(
            "held", F.least(valid_until, hour_start + HOUR) - F.greatest(ts, hour_start)
        )
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            F.sum(duration).alias("covered_seconds"),
            (F.sum(value * duration) / F.sum(duration)).alias("weighted_mean"),
            total(F.when(value > thresholds.by_metric(), duration)).alias(
                "seconds_above"
            ),
        )
    )


def downsample(readings: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Keep each bucket's first, last, min and max readings (M4), preserving the chart's shape."""
    bucket_window = Window.partitionBy(*SERIES_KEY, "bucket_start")
    ts, value = F.col("ts_sec"), F.col("value")
    with_extremes = readings.withColumn(
        "bucket_start", floor_to_multiple(ts, bucket_seconds)
    ).withColumns(
        {
            "lowest": F.min(value).over(bucket_window),
            "highest": F.max(value).over(bucket_window),
        }
    )
    ts_agg_by_flag = {
        "is_first": F.min(ts),
        "is_last": F.max(ts),
        "is_min": F.min(F.when(value == F.col("lowest"), ts)),
        "is_max": F.min(F.when(value == F.col("highest"), ts)),
    }
    flags = [
        (ts == ts_agg.over(bucket_window)).alias(name)
        for name, ts_agg in ts_agg_by_flag.items()
    ]
    flagged = with_extremes.select(*READING_KEY, "bucket_start", "value", *flags)
    return flagged.filter(F.greatest(*ts_agg_by_flag))


@named_query
def resample_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a 10-second grid, forward-filling short gaps instead of using zeros."""
    return forward_fill(load_readings(spark, data_dir))


@named_query
def time_weighted_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly usage and time above threshold, time-weighted to handle irregular reporting."""
    return compute_hourly_usage(load_readings(spark, data_dir))


@named_query
def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for charts, preserving peaks and dips."""
    return downsample(load_readings(spark, data_dir))
