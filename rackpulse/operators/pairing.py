"""Aggregates over pairs of CPU and memory samples with the same server and second.

Joining n CPU rows with m memory rows would produce n * m pairs. The join is never materialized:
each CPU value occurs in m pairs and each memory value in n, so per-second counts and sums give the
same averages in linear time, however many rows share a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.metrics import CPU_MEM, only

SERVER_SECOND_KEY = ("server_id", "ts_sec")

_PAIRED_METRIC = {"cpu": "mem", "mem": "cpu"}


def count_rows_per_second(samples: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``cpu_rows``, ``mem_rows`` and any extra aggregates per server and second."""
    row_counts = (
        F.count_if(F.col("metric") == metric).alias(f"{metric}_rows")
        for metric in CPU_MEM
    )
    valid_df = samples.filter("server_id IS NOT NULL AND ts_sec IS NOT NULL")
    return valid_df.groupBy(*SERVER_SECOND_KEY).agg(*row_counts, *extra_aggs)


def aggregate_per_second(samples: DataFrame) -> DataFrame:
    """Compute each metric's ``_rows``, non-null ``_values`` and ``_sum`` per server and second."""
    return count_rows_per_second(
        samples,
        *(F.count(only(metric)).alias(f"{metric}_values") for metric in CPU_MEM),
        *(F.sum(only(metric)).alias(f"{metric}_sum") for metric in CPU_MEM),
    )


def merge_partial_aggregates(per_second_df: DataFrame) -> DataFrame:
    """Sum the partial aggregates for each server and second."""
    agg_cols = [name for name in per_second_df.columns if name not in SERVER_SECOND_KEY]
    return per_second_df.groupBy(*SERVER_SECOND_KEY).agg(
        *(F.sum(name).alias(name) for name in agg_cols)
    )


def filter_paired_seconds(per_second_df: DataFrame) -> DataFrame:
    """Keep the seconds that have both CPU and memory rows."""
    return per_second_df.filter("cpu_rows > 0 AND mem_rows > 0")


def pair_count() -> Column:
    """Count the pairs from per-second aggregates."""
    return F.sum(F.col("cpu_rows") * F.col("mem_rows"))


def pair_mean(metric: str) -> Column:
    """Average a metric's non-null values over all pairs, using per-second aggregates."""
    pair_weight = F.col(f"{_PAIRED_METRIC[metric]}_rows").cast("double")
    return F.try_divide(
        F.sum(F.col(f"{metric}_sum") * pair_weight),
        F.sum(F.col(f"{metric}_values") * pair_weight),
    )
