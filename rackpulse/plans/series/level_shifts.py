"""Change point detection for server CPU load, using binary segmentation of per-minute means.

Each segment is split at the point that minimises the squared error around the two means. If the
means differ enough, the split is accepted and both sides are processed recursively. Segments known
to fit in one task are processed locally; longer ones are first split by distributed passes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import DAY, floor_to_multiple
from rackpulse.operators.readings import load_readings
from rackpulse.operators.series import time_bucket_window, split_by_length
from rackpulse.operators.shipping import register_module_by_value
from rackpulse.operators.summaries import summarise_by_minute
from rackpulse.sources.scratch import materialize

register_module_by_value(__name__)

_SEGMENT_KEY = ["server_id", "segment", "depth"]
_CHANGE_POINTS_SCHEMA = "server_id string, shift_at bigint, depth int, mean_before double, mean_after double"

# Splits whose gains differ only by floating-point error are tied; the earliest one is chosen.
_TIE_TOLERANCE_FACTOR = 1 - 1e-12


def find_level_shifts(
    readings: DataFrame,
    min_points: int = 5,
    min_shift: float = 10.0,
    task_limit: int = 500_000,
) -> DataFrame:
    """Find mean shifts larger than ``min_shift`` with at least ``min_points`` minutes on each side."""
    points = summarise_by_minute(readings).select(
        "server_id",
        F.lit("").alias("segment"),
        F.lit(1).alias("depth"),
        "minute_start",
        F.col("mean_value").alias("level"),
    )

    def detect_in_segment(segment: pd.DataFrame) -> pd.DataFrame:
        return _find_change_points_local(
            segment.sort_values("minute_start"), min_points, min_shift
        )

    change_point_dfs = []
    while True:
        short_segments, long_segments = split_by_length(
            materialize(points, "segments"), _SEGMENT_KEY, task_limit
        )
        change_point_dfs.append(
            short_segments.groupBy(*_SEGMENT_KEY).applyInPandas(
                detect_in_segment, _CHANGE_POINTS_SCHEMA
            )
        )
        if long_segments is None:
            return reduce(DataFrame.unionByName, change_point_dfs)
        shift = F.abs(F.col("mean_after") - F.col("mean_before"))
        splits = materialize(
            _find_best_splits(long_segments, min_points).where(shift > min_shift),
            "cuts",
        )
        change_point_dfs.append(splits.drop("segment"))
        side = F.when(F.col("minute_start") < F.col("shift_at"), "<").otherwise(">")
        child_key_cols = {
            "segment": F.concat("segment", side),
            "depth": F.col("depth") + 1,
        }
        points = (
            long_segments.join(splits, _SEGMENT_KEY)
            .withColumns(child_key_cols)
            .select(*points.columns)
        )


def _find_change_points_local(
    segment: pd.DataFrame, min_points: int, min_shift: float
) -> pd.DataFrame:
    server_id, initial_depth = segment[["server_id", "depth"]].iloc[0]
    minutes = segment["minute_start"].to_numpy()
    levels = segment["level"].to_numpy()
    change_points = []
    stack = [(0, len(levels), initial_depth)]
    while stack:
        start, stop, depth = stack.pop()
        count = stop - start
        if count < 2 * min_points:
            continue
        left_counts = np.arange(min_points, count - min_points + 1)
        cusum = np.cumsum(levels[start:stop] - levels[start:stop].mean())[
            left_counts - 1
        ]
        gain = cusum**2 / (left_counts * (count - left_counts))
        split_index = (
            start + left_counts[np.argmax(gain >= gain.max() * _TIE_TOLERANCE_FACTOR)]
        )
        mean_before = levels[start:split_index].mean()
        mean_after = levels[split_index:stop].mean()
        if abs(mean_after - mean_before) > min_shift:
            change_points.append(
                (server_id, minutes[split_index], depth, mean_before, mean_after)
            )
            stack += [(start, split_index, depth + 1), (split_index, stop, depth + 1)]
    return pd.DataFrame(change_points)


def _find_best_splits(points: DataFrame, min_points: int) -> DataFrame:
    """Find the highest-gain split of each segment, using running totals bucketed by day."""
    bucketed = points.withColumn("slab", floor_to_multiple("minute_start", DAY))
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    bucket_totals = bucketed.groupBy(*_SEGMENT_KEY, "slab").agg(
        F.count("*").alias("count"), F.sum("level").alias("sum")
    )
    total_cols = ("count", "sum")
    cumulative_window = segment_window.orderBy("slab")
    offsets = bucket_totals.select(
        *_SEGMENT_KEY,
        "slab",
        *(F.sum(name).over(segment_window).alias(f"all_{name}") for name in total_cols),
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(name)
            for name in total_cols
        ),
    )
    bucket_window = time_bucket_window(_SEGMENT_KEY, "minute_start")
    running_totals = bucketed.join(offsets, [*_SEGMENT_KEY, "slab"]).withColumns(
        {
            "count": F.col("count") + F.row_number().over(bucket_window) - 1,
            "sum": F.col("sum") + F.sum("level").over(bucket_window) - F.col("level"),
        }
    )
    left_count = F.col("count")
    right_count = F.col("all_count") - F.col("count")
    mean_before = F.col("sum") / left_count
    mean_after = (F.col("all_sum") - F.col("sum")) / right_count
    candidates = running_totals.where(
        (left_count >= min_points) & (right_count >= min_points)
    ).select(
        *_SEGMENT_KEY,
        F.col("minute_start").alias("shift_at"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        ((mean_after - mean_before) ** 2 * left_count * right_count).alias("gain"),
    )
    candidates = materialize(candidates, "cut-options")
    max_gains = candidates.groupBy(*_SEGMENT_KEY).agg(F.max("gain").alias("best"))
    tied = candidates.join(max_gains, _SEGMENT_KEY).where(
        F.col("gain") >= F.col("best") * _TIE_TOLERANCE_FACTOR
    )
    earliest_split = F.min(F.struct("shift_at", "mean_before", "mean_after")).alias(
        "cut"
    )
    return (
        tied.groupBy(*_SEGMENT_KEY).agg(earliest_split).select(*_SEGMENT_KEY, "cut.*")
    )


@named_query
def cpu_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each server's CPU load."""
    return find_level_shifts(load_readings(spark, data_dir, ["cpu"]))
