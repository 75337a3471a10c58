"""Load distribution across the fleet and capacity headroom per server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.metrics import CPU_MEM, Thresholds
from rackpulse.operators.ranks import values_at_ranks
from rackpulse.operators.readings import SERIES_KEY, load_readings, load_samples
from rackpulse.sources.scratch import materialize

OUT_OF_RANGE_BAND = -1

_PERCENTILES = {"p50": 50, "p95": 95, "peak": 100}


def rank_servers_by_hourly_peak(samples: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` servers by peak per metric and hour, breaking ties by earliest peak."""
    hour = floor_to_multiple("ts_sec", HOUR).alias("hour_start")
    first_peak = F.min(F.struct((-F.col("value")).alias("negated"), "ts_sec"))
    peaks = samples.groupBy("metric", hour, "server_id").agg(
        (-first_peak["negated"]).alias("peak_value"),
        first_peak["ts_sec"].alias("peak_at"),
    )
    # Spark pushes down the rank limit, so each task shuffles only its local top rows.
    rank_window = Window.partitionBy("metric", "hour_start").orderBy(
        F.desc("peak_value"), "peak_at", "server_id"
    )
    ranked = peaks.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return ranked.select(
        "metric", "hour_start", "place", "server_id", "peak_value", "peak_at"
    )


def compute_usage_histogram(
    readings: DataFrame, bucket_seconds: int = 300
) -> DataFrame:
    """Count readings and servers per metric, time bucket and band of ten percentage points."""
    value = F.col("value")
    band_start = floor_to_multiple(F.least(F.floor(value), F.lit(99)), 10)
    band = (
        F.when(value.between(0, 100), band_start)
        .otherwise(OUT_OF_RANGE_BAND)
        .cast("int")
    )
    bucket = floor_to_multiple("ts_sec", bucket_seconds)
    per_server = readings.groupBy(
        *SERIES_KEY, bucket.alias("bucket_start"), band.alias("band")
    ).count()
    histogram = per_server.groupBy("metric", "bucket_start", "band").agg(
        F.sum("count").alias("readings"), F.count("*").alias("servers")
    )
    bucket_total = F.sum("readings").over(Window.partitionBy("metric", "bucket_start"))
    return histogram.withColumn("share", F.col("readings") / bucket_total)


def compute_headroom(
    readings: DataFrame,
    thresholds: Thresholds = Thresholds(),
    idle_threshold: float = 0.3,
) -> DataFrame:
    """Compute exact percentiles per series and flag bottleneck metrics and idle servers.

    A server's bottleneck is the metric with the highest ratio of p95 to threshold.
    """
    values = materialize(readings.select(*SERIES_KEY, "value"), "series-values")
    percentiles = values_at_ranks(
        values.withColumn("weight", F.lit(1)),
        SERIES_KEY,
        list(_PERCENTILES.values()),
        lambda percent, count: F.ceil(count * percent / 100),
    )
    percentile_cols = (
        F.max(F.when(F.col("target") == percent, F.col("value"))).alias(name)
        for name, percent in _PERCENTILES.items()
    )
    series_stats = percentiles.groupBy("server_id", "metric").agg(
        F.max("total").alias("readings"), *percentile_cols
    )
    rank_window = Window.partitionBy("server_id").orderBy(
        F.desc("load_ratio"), "metric"
    )
    return series_stats.withColumn(
        "load_ratio", F.col("p95") / thresholds.by_metric()
    ).withColumns(
        {
            "is_bottleneck": F.row_number().over(rank_window) == 1,
            "is_idle": F.first("load_ratio").over(rank_window) < idle_threshold,
        }
    )


@named_query
def top_servers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five servers with the highest peak for each metric and hour."""
    return rank_servers_by_hourly_peak(load_samples(spark, data_dir))


@named_query
def utilization_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide distribution of CPU and memory utilization in five-minute buckets."""
    return compute_usage_histogram(load_readings(spark, data_dir, CPU_MEM))


@named_query
def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each server's load percentiles to the thresholds to flag bottlenecks and idle servers."""
    return compute_headroom(load_readings(spark, data_dir))
