"""Data continuity checks: reporting gaps, cadence, availability and stuck sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import DAY, floor_to_multiple, utc_day
from rackpulse.metrics import METRICS
from rackpulse.operators.readings import (
    SERIES_KEY,
    load_readings,
    load_samples,
    pivot_metrics,
)
from rackpulse.operators.series import merge_runs, with_next_position
from rackpulse.operators.windows import TimeSpan
from rackpulse.sources.scratch import materialize


def find_gaps(samples: DataFrame, tolerance_seconds: int = 30) -> DataFrame:
    """Find reporting gaps longer than ``tolerance_seconds`` after a reading.

    The gap after a series' last reading is flagged as ``ongoing`` and measured up to the latest
    reading of that metric across the fleet.
    """
    # A slot is too short to contain a gap, so only its first and last timestamps are needed.
    slots = samples.groupBy(
        *SERIES_KEY, floor_to_multiple("ts_sec", tolerance_seconds + 1).alias("slot")
    ).agg(F.min("ts_sec").alias("first"), F.max("ts_sec").alias("gap_start"))
    next_ts = F.col("next_first")
    is_gap_start = next_ts.isNull() | (next_ts - F.col("gap_start") > tolerance_seconds)
    candidates = materialize(
        with_next_position(slots.drop("slot"), SERIES_KEY, "first").filter(
            is_gap_start
        ),
        "gaps",
    )
    # Safe to broadcast: one row per metric.
    latest_by_metric = F.broadcast(
        candidates.groupBy("metric").agg(F.max("gap_start").alias("latest"))
    )
    gap_end = F.coalesce(next_ts, "latest")
    gaps = candidates.join(latest_by_metric, "metric").select(
        *SERIES_KEY,
        "gap_start",
        gap_end.alias("gap_end"),
        (gap_end - F.col("gap_start")).alias("gap_seconds"),
        next_ts.isNull().alias("ongoing"),
    )
    return gaps.filter(F.col("gap_seconds") > tolerance_seconds)


def measure_cadence(readings: DataFrame) -> DataFrame:
    """Compute each series' most frequent reporting interval and its share of all intervals.

    An interval n times as long as the most frequent one counts as n - 1 ``missed_readings``.
    """
    interval = (F.col("next_ts_sec") - F.col("ts_sec")).alias("seconds")
    interval_counts = (
        with_next_position(readings, SERIES_KEY)
        .groupBy(*SERIES_KEY, interval)
        .count()
        .dropna()
    )
    # Partitions stay small: distinct intervals sum to at most the series' span, so a year has under 8,000.
    frequency_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.desc("count"), "seconds"
    )
    return (
        interval_counts.withColumn(
            "usual_seconds", F.first("seconds").over(frequency_window)
        )
        .groupBy(*SERIES_KEY, "usual_seconds")
        .agg(
            F.sum("count").alias("intervals"),
            (F.max("count") / F.sum("count")).alias("usual_share"),
            F.expr(
                "sum(count * greatest(seconds div usual_seconds - 1, 0)) AS missed_readings"
            ),
        )
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive equal values. Gaps do not end a run."""
    ts = F.col("ts_sec")
    single_reading_runs = readings.select(
        *SERIES_KEY,
        "value",
        ts.alias("start"),
        ts.alias("end"),
        F.lit(1).alias("readings"),
    )
    run_length = F.sum("readings").alias("readings")
    meets_min_length = F.col("readings") >= min_readings
    runs = merge_runs(
        single_reading_runs,
        SERIES_KEY,
        [run_length],
        same=["value"],
        keep=meets_min_length,
    )
    return runs.selectExpr(
        *SERIES_KEY, "start AS run_start", "end AS run_end", "readings", "value"
    )


def compute_daily_availability(samples: DataFrame, slot_seconds: int = 30) -> DataFrame:
    """Count the observed time slots per server and day, and those with any and all four metrics."""
    if DAY % slot_seconds:
        raise ValueError("slots must divide a day evenly")
    has_all_metrics = sum(F.col(metric).isNull().cast("int") for metric in METRICS) == 0
    daily_counts = (
        pivot_metrics(samples, step=slot_seconds)
        .groupBy("server_id", floor_to_multiple("ts_sec", DAY).alias("midnight"))
        .agg(
            F.count("*").alias("reporting_slots"),
            F.count_if(has_all_metrics).alias("complete_slots"),
            F.min("ts_sec").alias("first"),
            F.max("ts_sec").alias("last"),
        )
    )
    daily_counts = materialize(daily_counts, "server-days")
    span = TimeSpan.of(daily_counts, "first", "last")
    first_ts, last_ts = (
        F.lit(bound).cast("long") for bound in (span.earliest, span.latest)
    )
    day_starts = F.sequence(
        floor_to_multiple(first_ts, DAY), floor_to_multiple(last_ts, DAY), F.lit(DAY)
    )
    date_spine = (
        daily_counts.select("server_id")
        .distinct()
        .withColumn("midnight", F.explode(day_starts))
    )

    day_start = F.col("midnight")
    observed_seconds = F.least(last_ts + slot_seconds, day_start + DAY) - F.greatest(
        first_ts, day_start
    )
    total_slots = (observed_seconds / slot_seconds).cast("long")
    server_days = date_spine.join(
        daily_counts, ["server_id", "midnight"], "left"
    ).fillna(0)
    return server_days.select(
        "server_id",
        utc_day(day_start).alias("day"),
        total_slots.alias("slots"),
        "reporting_slots",
        "complete_slots",
        (F.col("reporting_slots") / total_slots).alias("availability"),
    )


@named_query
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than a window, which the reports omit or show as zero load."""
    return find_gaps(load_samples(spark, data_dir))


@named_query
def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' typical interval and missed readings, to help size windows."""
    return measure_cadence(load_readings(spark, data_dir))


@named_query
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reports the same value."""
    return find_stuck_runs(load_readings(spark, data_dir))


@named_query
def server_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day a server reported any metric, and all four metrics."""
    return compute_daily_availability(load_samples(spark, data_dir))
