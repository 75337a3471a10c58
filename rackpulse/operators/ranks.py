"""Exact order statistics for groups of any size, without sorting a whole group in one task.

A histogram of the values identifies the bucket that contains the target rank. That bucket is
subdivided until it is small enough, and only its remaining values are sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackpulse.sources.scratch import materialize

# Initial buckets are about 3% wide on a log scale, so fewer than 46,000 cover all doubles.
_BUCKETS_PER_LOG_UNIT = 32
_SUBDIVISIONS = 1024


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    targets: Sequence[int],
    rank_fn: Callable[[Column, Column], Column],
    sort_limit: int = 1_000_000,
) -> DataFrame:
    """Return the value at the 1-based rank ``rank_fn(target, total)`` for each group and target.

    ``df`` must have non-null keys, a finite ``value`` and a ``weight`` giving the value's
    frequency. It is scanned more than once, so it should be materialized. The result has the
    keys, ``target``, the group's ``total`` weight, the ``value`` and the weight ``above`` it.
    """
    value = F.col("value")
    bucketed_df = df.withColumn(
        "bucket",
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT),
    )
    initial_buckets = (
        _aggregate_bucket_stats(bucketed_df, [*keys, "bucket"])
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*keys)))
        .withColumn("target", F.explode(F.lit(list(targets))))
        .withColumns(
            {"rank": rank_fn(F.col("target"), F.col("total")), "below": F.lit(0)}
        )
    )
    target_buckets = _filter_buckets_containing_rank(initial_buckets, keys)
    search_cols = [*keys, "bucket", "target", "total", "rank", "below"]

    has_oversized_bucket = True
    while has_oversized_bucket:
        target_buckets = materialize(target_buckets, "rank-buckets")
        has_oversized_bucket = not target_buckets.filter(
            (F.col("rows") > sort_limit) & F.expr("low < high")
        ).isEmpty()
        sub_bucket = (
            F.width_bucket(value, "low", "high", _SUBDIVISIONS)
            if has_oversized_bucket
            else value
        )
        candidates = bucketed_df.join(
            target_buckets.select(*search_cols, "low", "high"), [*keys, "bucket"]
        )
        subdivided_df = candidates.filter("value BETWEEN low AND high").withColumn(
            "part", sub_bucket
        )
        target_buckets = _filter_buckets_containing_rank(
            _aggregate_bucket_stats(subdivided_df, [*search_cols, "part"]), keys
        )

    weight_above = F.col("total") - F.col("below") - F.col("weight")
    return target_buckets.select(
        *keys,
        "target",
        "total",
        F.col("low").alias("value"),
        weight_above.alias("above"),
    )


def _aggregate_bucket_stats(df: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*bucket_keys).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _filter_buckets_containing_rank(
    buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys, "target").orderBy("low")
    weight_below = (
        F.col("below") + F.sum("weight").over(cumulative_window) - F.col("weight")
    )
    return buckets.withColumn("below", weight_below).filter(
        "below < rank AND rank <= below + weight"
    )
