"""Fleet-wide statistics built from sketches and partial aggregates to minimise shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.operators.messages import decode, filter_valid_messages
from rackpulse.operators.readings import load_readings
from rackpulse.sources.scratch import materialize
from rackpulse.sources.topics import load_records

# Percentiles are within 1 / 2000, or 0.05 percentage points, of their true rank.
_RANK_ACCURACY = 2000
# HyperLogLog with 2 ** 14 registers has a standard error of 0.8% and takes 16 KiB.
_LOG_REGISTERS = 14


def metric_percentiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each metric, hourly and overall (null ``hour_start``)."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", quantiles, _RANK_ACCURACY)
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
    return (
        readings.withColumn("hour_start", floor_to_multiple("ts_sec", HOUR))
        .groupingSets([["metric", "hour_start"], ["metric"]], "metric", "hour_start")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .select("*", by_percentile.alias("pct", "estimate"))
        .select("metric", "hour_start", "pct", "readings", "estimate")
    )


def active_servers(messages: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Count messages and estimate distinct servers and samples per metric and time bucket.

    Rows with a null bucket cover the full time range and merge the per-bucket sketches.
    """
    hashes = {
        "servers": F.xxhash64("server_id"),
        "samples": F.xxhash64("server_id", "ts_sec"),
    }
    bucket = floor_to_multiple("ts_sec", bucket_seconds).alias("bucket_start")
    sketches = messages.groupBy("metric", bucket).agg(
        F.count("*").alias("messages"),
        *(
            F.hll_sketch_agg(column, _LOG_REGISTERS).alias(name)
            for name, column in hashes.items()
        ),
    )
    keys = ["metric", "bucket_start"]
    return sketches.groupingSets([keys, ["metric"]], *keys).agg(
        F.sum("messages").alias("messages"),
        *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in hashes),
    )


def heavy_senders(records: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the servers that send at least ``min_percent`` of a topic's messages.

    Messages with a null ``server_id`` are excluded. Each task shuffles one count per topic and
    server, which is cheap compared with decoding, so the counts are exact and no sketch is needed.
    """
    messages = decode(records).filter(F.col("server_id").isNotNull())
    counts = messages.groupBy("topic", "server_id").agg(
        F.count("*").alias("estimated_messages")
    )
    counts = materialize(counts, "sender-counts")
    totals = counts.groupBy("topic").agg(
        F.sum("estimated_messages").alias("topic_total")
    )
    # At most 100 // min_percent servers per topic can qualify, so drop the rest before the join.
    rank_window = Window.partitionBy("topic").orderBy(F.desc("estimated_messages"))
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    top_senders = ranked.filter(F.col("place") <= 100 // min_percent).drop("place")
    is_heavy_hitter = (
        F.col("estimated_messages") * 100 >= F.col("topic_total") * min_percent
    )
    return top_senders.join(totals, "topic").filter(is_heavy_hitter)


@named_query
def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles of each metric, per hour and overall."""
    return metric_percentiles(load_readings(spark, data_dir))


@named_query
def approx_active_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct servers and samples in the topics, per five-minute bucket and overall."""
    return active_servers(filter_valid_messages(load_records(spark, data_dir)))


@named_query
def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers that send at least five percent of a topic's messages."""
    return heavy_senders(load_records(spark, data_dir))
