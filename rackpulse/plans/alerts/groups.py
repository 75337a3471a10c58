"""Group servers with co-occurring alerts, which may indicate a shared target or shared hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import NET_DISK, Thresholds
from rackpulse.operators.similar_sets import group_similar_sets
from rackpulse.plans.reports.net_disk import NetDiskReportInput
from rackpulse.sources.samples import load_landed


def group_co_alerting(
    traffic: NetDiskReportInput,
    thresholds: Thresholds = Thresholds(),
    min_similarity: float = 0.25,
) -> DataFrame:
    """Group servers into connected components by the similarity of their alerting windows.

    Two servers are connected if their Jaccard similarity is at least ``min_similarity``.
    """
    alert_windows = traffic.alerting_windows(thresholds)
    window_index = (F.col("win_start") / traffic.grid.slide).cast("long")
    members = alert_windows.select(
        F.col("server_id").alias("owner"), window_index.alias("item")
    )
    groups = group_similar_sets(members, min_similarity)
    return groups.withColumnsRenamed({"owner": "server_id", "size": "alert_windows"})


@named_query
def co_alerting_server_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers that raise network or disk alerts in the same windows."""
    return group_co_alerting(
        NetDiskReportInput.of(load_landed(spark, data_dir, NET_DISK))
    )
