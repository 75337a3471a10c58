"""Alignment of each server's metrics by timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import CPU_MEM, METRICS, NET_DISK, WIDE_COLUMN, only
from rackpulse.operators.readings import load_samples, parse_samples, pivot_metrics
from rackpulse.operators.series import time_bucket_window, bucket_with_overlap
from rackpulse.sources.samples import load_landed


def align_net_disk(landed: DataFrame) -> DataFrame:
    """Deduplicate network and disk rows and full outer join them on server and second.

    A single aggregation performs both steps. Rows with a null server ID or an invalid timestamp
    must stay unmatched, so their metric and raw timestamp are added to the grouping key.
    """
    has_null_key = F.col("server_id").isNull() | F.col("ts_sec").isNull()
    fallback_keys = [
        F.when(has_null_key, F.col(name)) for name in ("metric", "time_text")
    ]
    value_columns = [WIDE_COLUMN[metric] for metric in NET_DISK]
    return (
        parse_samples(landed)
        .groupBy("server_id", "ts_sec", *fallback_keys)
        .agg(*(F.max(only(metric)).alias(WIDE_COLUMN[metric]) for metric in NET_DISK))
        .select("server_id", "ts_sec", *value_columns)
    )


def rebuild_wide(samples: DataFrame) -> DataFrame:
    """Pivot metrics into one row per server and second, with a count of non-null metrics."""
    non_null_count = sum(F.col(metric).isNotNull().cast("int") for metric in METRICS)
    wide = pivot_metrics(samples).withColumn("metrics_present", non_null_count)
    return wide.withColumnsRenamed(WIDE_COLUMN)


def join_cpu_mem_as_of(samples: DataFrame, tolerance: int = 30) -> DataFrame:
    """Join each CPU reading to the latest memory reading at most ``tolerance`` seconds earlier."""
    bucketed = bucket_with_overlap(pivot_metrics(samples, CPU_MEM), behind=tolerance)
    running_window = time_bucket_window(["server_id"]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_mem_ts = F.max(F.when(F.col("mem").isNotNull(), F.col("ts_sec")))
    forward_filled = bucketed.withColumns(
        {
            "mem_ts_sec": latest_mem_ts.over(running_window),
            "mem_pct": F.last("mem", True).over(running_window),
        }
    )
    within_tolerance = F.col("ts_sec") - F.col("mem_ts_sec") <= tolerance
    return forward_filled.filter("NOT borrowed AND cpu IS NOT NULL").select(
        "server_id",
        "ts_sec",
        F.col("cpu").alias("cpu_pct"),
        *(
            F.when(within_tolerance, F.col(name)).alias(name)
            for name in ("mem_ts_sec", "mem_pct")
        ),
    )


@named_query
def net_disk_aligned_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align network and disk samples by server and second, including unmatched samples."""
    return align_net_disk(load_landed(spark, data_dir, NET_DISK))


@named_query
def wide_sample_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild wide-format samples from the four landed tables."""
    return rebuild_wide(load_samples(spark, data_dir))


@named_query
def cpu_mem_asof_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join CPU and memory readings, including pairs an exact timestamp join would miss."""
    return join_cpu_mem_as_of(load_samples(spark, data_dir, CPU_MEM))
