"""Minute, hour and day rollups for dashboards, per server and fleet-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import DAY, HOUR, MINUTE, floor_to_multiple, utc_day
from rackpulse.operators.readings import load_readings
from rackpulse.operators.summaries import summary_rollup_aggs, summarise_by_minute
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.sources.tables import Table

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_ROLLUPS_SCHEMA = """
    grain string, bucket_start bigint, metric string, server_id string, servers bigint,
    readings bigint, min_value double, max_value double, mean_value double, day date
"""


def roll_up(readings: DataFrame) -> DataFrame:
    """Aggregate by grain, time bucket, metric and server. Fleet-wide rows have a null ``server_id``.

    Only minute summaries are computed from readings; coarser grains are derived from them. Fleet
    rows are aggregated from per-server rows, which also counts servers without a distinct aggregate.
    """
    grain_buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_to_multiple("minute_start", seconds).alias("bucket_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    group_keys = ["grain", "bucket_start", "metric"]
    per_server = (
        summarise_by_minute(readings)
        .select("*", F.inline(F.array(*grain_buckets)))
        .groupBy(*group_keys, "server_id")
        .agg(*summary_rollup_aggs())
    )
    grouped = per_server.groupingSets(
        [[*group_keys, "server_id"], group_keys], *group_keys, "server_id"
    )
    return grouped.agg(F.count("*").alias("servers"), *summary_rollup_aggs())


def run_rollups(readings: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the rollup table at ``output_path``, partitioned by grain and day."""
    table = Table(readings.sparkSession, output_path, _ROLLUPS_SCHEMA, ["grain", "day"])
    table.overwrite(roll_up(readings).withColumn("day", utc_day("bucket_start")))
    return table.read().drop("day")


@named_query
def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute, hour and day rollups of each metric, per server and fleet-wide."""
    return run_rollups(
        load_readings(spark, data_dir),
        f"{create_scratch_folder(spark, 'rollups')}/table",
    )
