"""Window operations on long time series, without sending a whole series to one task.

A window partitioned only by series grows with the history. These operators partition by series and
fixed-width time bucket (the ``slab`` column), then handle the bucket boundaries. They assume at
most a few rows per series and position, so that the bucket width bounds the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.sources.scratch import materialize
from rackpulse.sources.splits import repartition_by_source_size

TIME_BUCKET_SECONDS = 4 * HOUR


def time_bucket_window(keys: Sequence[str], position: str = "ts_sec") -> WindowSpec:
    """Return a window partitioned by series and time bucket, ordered by ``position``."""
    return Window.partitionBy(*keys, "slab").orderBy(position)


def bucket_with_overlap(
    df: DataFrame,
    behind: int,
    ahead: int = 0,
    position: str = "ts_sec",
    width: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Assign rows to time buckets, replicating rows near a boundary into neighbouring buckets.

    A frame over :func:`time_bucket_window` extending at most ``behind`` back and ``ahead`` forward
    is then complete for every original row. Replicas are flagged as ``borrowed`` and should be
    filtered out afterwards.
    """
    position_col = F.col(position)
    target_buckets = F.sequence(
        floor_to_multiple(position_col - ahead, width),
        floor_to_multiple(position_col + behind, width),
        F.lit(width),
    )
    bucketed_df = df.withColumn("slab", F.explode(target_buckets))
    return bucketed_df.withColumn(
        "borrowed", F.col("slab") != floor_to_multiple(position_col, width)
    )


def with_next_position(
    df: DataFrame,
    keys: Sequence[str],
    position: str = "ts_sec",
    width: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``next_<position>``: the next position in the series regardless of the gap, or null.

    Each time bucket receives a copy of the first row of the next non-empty bucket.
    """
    position_col = F.col(position)
    bucketed_df = df.withColumn("slab", floor_to_multiple(position_col, width))
    # Copy whole rows so that both branches read the same columns and can reuse their input.
    first_row_aggs = [
        F.min_by(name, position_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    lookahead_df = (
        bucketed_df.groupBy(*keys, "slab")
        .agg(*first_row_aggs)
        .withColumn(
            "slab", F.lag("slab").over(Window.partitionBy(*keys).orderBy("slab"))
        )
        .filter(F.col("slab").isNotNull())
    )
    return (
        bucketed_df.withColumn("borrowed", F.lit(False))
        .unionByName(lookahead_df.withColumn("borrowed", F.lit(True)))
        .withColumn(
            f"next_{position}",
            F.lead(position_col).over(time_bucket_window(keys, position)),
        )
        .filter("NOT borrowed")
        .drop("slab", "borrowed")
    )


def trailing_mean(column: Column, window: WindowSpec, window_size: int) -> Column:
    """Return the mean over the last ``window_size`` positions, including the current one.

    Spark recomputes a sliding frame for every row. Subtracting two running totals takes constant
    time instead, and is accurate for values of bounded magnitude, such as percentages.
    """
    cumulative_frame = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    excluded_frame = window.rangeBetween(Window.unboundedPreceding, -window_size)
    trailing_sum = F.sum(column).over(cumulative_frame) - F.coalesce(
        F.sum(column).over(excluded_frame), F.lit(0)
    )
    return trailing_sum / (
        F.count("*").over(cumulative_frame) - F.count("*").over(excluded_frame)
    )


def split_by_length(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into series that fit in one task and longer ones, if any. ``df`` is scanned twice."""
    long_keys = (
        df.groupBy(*keys).count().filter(F.col("count") > max_rows).drop("count")
    )
    if long_keys.isEmpty():
        return df, None
    long_keys = materialize(long_keys, "long-series")
    join_keys = list(keys)
    return df.join(long_keys, join_keys, "left_anti"), df.join(
        long_keys, join_keys, "left_semi"
    )


def split_at_bucket_boundaries(
    intervals: DataFrame, since: int, width: int = TIME_BUCKET_SECONDS
) -> DataFrame:
    """Split ``start``-``end`` intervals at each bucket boundary, from the bucket of ``since`` on.

    The ``part`` column holds each segment's 0-based index within its interval.
    """
    start = F.col("start")
    end = F.col("end")
    segment_starts = F.col("starts")
    first_boundary = F.greatest(
        floor_to_multiple(start, width) + width, F.lit(since - since % width)
    )
    boundaries = F.when(
        first_boundary <= end, F.sequence(first_boundary, end, F.lit(width))
    )
    next_start = F.get(segment_starts, F.col("part") + 1)
    return (
        intervals.withColumn(
            "starts", F.array_prepend(boundaries.otherwise(F.array()), start)
        )
        .select("*", F.posexplode(segment_starts).alias("part", "cut"))
        .withColumns({"start": F.col("cut"), "end": F.coalesce(next_start - 1, end)})
        .drop("starts", "cut")
    )


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    max_gap: int | None = None,
    same: Sequence[str] = (),
    keep: Column | None = None,
    width: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Merge each series' consecutive intervals into maximal runs (gaps and islands).

    An interval spans ``start`` to ``end``. It extends the previous run if it starts at most
    ``max_gap`` after that run's end and matches it on the ``same`` columns. Intervals may overlap
    only if they start in the same time bucket, which :func:`split_at_bucket_boundaries` ensures.

    ``aggs`` must aggregate the other columns under their original names, as it is applied twice:
    within each bucket, then to each bucket's first and last runs, the only ones that can cross a
    boundary. Only runs that satisfy ``keep`` are returned.
    """
    keep = F.lit(True) if keep is None else keep
    aggs = [*aggs, *(F.first(name).alias(name) for name in same)]

    def continues_run(window: WindowSpec) -> Column:
        condition = F.lit(True)
        if max_gap is not None:
            max_preceding_end = F.max("end").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            condition &= F.col("start") - max_preceding_end <= max_gap
        for name in same:
            condition &= F.col(name) == F.lag(name).over(window)
        return condition

    bucket_window = time_bucket_window(keys, "start")
    bucketed_df = intervals.withColumn("slab", floor_to_multiple("start", width))
    flagged_df = repartition_by_source_size(bucketed_df, [*keys, "slab"]).withColumns(
        {
            "opens_slab": F.lag("start").over(bucket_window).isNull(),
            "closes_slab": F.lead("start").over(bucket_window).isNull(),
        }
    )
    boundary_aggs = [F.max(flag).alias(flag) for flag in ("opens_slab", "closes_slab")]
    partial_runs = _merge_consecutive_intervals(
        flagged_df,
        [*keys, "slab"],
        bucket_window,
        continues_run(bucket_window),
        [*aggs, *boundary_aggs],
    )

    is_boundary_run = F.col("opens_slab") | F.col("closes_slab")
    regrouped_df = partial_runs.filter(is_boundary_run | keep).withColumn(
        "slab", F.when(~is_boundary_run, F.col("slab"))
    )
    crosses_boundary = F.col("opens_slab") & continues_run(bucket_window)
    return (
        _merge_consecutive_intervals(
            regrouped_df, [*keys, "slab"], bucket_window, crosses_boundary, aggs
        )
        .drop("slab")
        .filter(keep)
    )


def _merge_consecutive_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    window: WindowSpec,
    continues_run: Column,
    aggs: Sequence[Column],
) -> DataFrame:
    flagged_df = intervals.withColumn(
        "breaks", ~F.coalesce(continues_run, F.lit(False))
    )
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged_df.withColumn("run", F.count_if("breaks").over(cumulative_frame))
        .groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggs)
        .drop("run")
    )
