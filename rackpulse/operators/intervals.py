"""Range joins on half-open time intervals, implemented as equi-joins on key and time bucket.

Joining on the key alone would produce a Cartesian product over each key's entire history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackpulse.functions.clock import MINUTE, floor_to_multiple

Bounds = tuple[str, str]

_BUCKET_SECONDS = 10 * MINUTE


def join_points_in_intervals(
    intervals: DataFrame,
    bounds: Bounds,
    points: DataFrame,
    time_col: str,
    join_keys: Sequence[str],
    width: int = _BUCKET_SECONDS,
) -> DataFrame:
    """Join each interval to the points that match its join keys and fall within its bounds."""
    start, end = map(F.col, bounds)
    bucketed_points = points.withColumn("bucket", floor_to_multiple(time_col, width))
    joined = _explode_buckets(intervals, bounds, width).join(
        bucketed_points, [*join_keys, "bucket"]
    )
    return joined.filter((start <= F.col(time_col)) & (F.col(time_col) < end)).drop(
        "bucket"
    )


def join_overlapping_intervals(
    left: DataFrame,
    left_bounds: Bounds,
    right: DataFrame,
    right_bounds: Bounds,
    join_keys: Sequence[str],
    width: int = _BUCKET_SECONDS,
) -> DataFrame:
    """Join overlapping intervals on ``join_keys`` and add the ``overlap`` duration.

    A pair can match in several buckets. To avoid duplicates, it is kept only in the bucket where
    the overlap starts.
    """
    overlap_start = F.greatest(left_bounds[0], right_bounds[0])
    overlap_end = F.least(left_bounds[1], right_bounds[1])
    return (
        _explode_buckets(left, left_bounds, width)
        .join(_explode_buckets(right, right_bounds, width), [*join_keys, "bucket"])
        .filter(
            (overlap_start < overlap_end)
            & (floor_to_multiple(overlap_start, width) == F.col("bucket"))
        )
        .withColumn("overlap", overlap_end - overlap_start)
        .drop("bucket")
    )


def _explode_buckets(intervals: DataFrame, bounds: Bounds, width: int) -> DataFrame:
    start, end = map(F.col, bounds)
    buckets = F.sequence(
        floor_to_multiple(start, width), floor_to_multiple(end - 1, width), F.lit(width)
    )
    return intervals.withColumn("bucket", F.explode(buckets))
