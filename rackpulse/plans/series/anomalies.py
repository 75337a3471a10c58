"""Per-series anomaly detection using rolling z-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import floor_to_multiple
from rackpulse.operators.readings import SERIES_KEY, load_readings
from rackpulse.operators.series import bucket_with_overlap
from rackpulse.sources.splits import repartition_by_source_size


def with_baselines(readings: DataFrame, lookback: int) -> DataFrame:
    """Add the count, mean and standard deviation over the ``lookback`` seconds before each reading.

    Spark would recompute a sliding frame for every row, and differences of running sums lose all
    precision after one huge value. Instead, time is split into tumbling intervals of ``lookback``
    seconds (the ``lap`` column). Each baseline covers a prefix of the current interval and a suffix
    of the previous one. These are computed as forward and backward running aggregates, whose
    moments are then combined.
    """
    ts_sec = F.col("ts_sec")
    interval_start = floor_to_multiple("ts_sec", lookback)
    exploded = (
        repartition_by_source_size(
            bucket_with_overlap(readings, behind=lookback), [*SERIES_KEY, "slab"]
        )
        .withColumn(
            "lap", F.explode(F.array(interval_start, interval_start + lookback))
        )
        .withColumns(
            {"phase": ts_sec - interval_start, "in_lap": ts_sec >= F.col("lap")}
        )
    )
    interval_window = Window.partitionBy(*SERIES_KEY, "slab", "lap")
    frame_start = Window.unboundedPreceding

    def build_moment_columns(
        prefix: str, condition: str, frame: WindowSpec
    ) -> dict[str, Column]:
        value = F.when(F.expr(condition), F.col("value"))
        return {
            f"{prefix}_count": F.count(value).over(frame),
            f"{prefix}_mean": F.coalesce(F.avg(value).over(frame), F.lit(0.0)),
            f"{prefix}_variance": F.coalesce(F.var_pop(value).over(frame), F.lit(0.0)),
            f"{prefix}_value": F.max(value).over(frame),
        }

    partial_moments = exploded.withColumns(
        {
            **build_moment_columns(
                "new",
                "in_lap",
                interval_window.orderBy("phase").rangeBetween(frame_start, -1),
            ),
            **build_moment_columns(
                "old",
                "NOT in_lap",
                interval_window.orderBy(F.desc("phase")).rangeBetween(frame_start, 0),
            ),
        }
    )
    variance = F.expr("""
        CASE WHEN new_variance + old_variance = 0 AND (new_value = old_value) IS NOT FALSE THEN 0
        ELSE (new_count * new_variance + old_count * old_variance) / baseline_count
            + new_count * old_count * pow((new_mean - old_mean) / baseline_count, 2) END
        """)
    mean = F.expr(
        "try_divide(new_count * new_mean + old_count * old_mean, baseline_count)"
    )
    return (
        partial_moments.filter("in_lap AND NOT borrowed")
        .withColumn("baseline_count", F.expr("new_count + old_count"))
        .withColumns({"baseline_mean": mean, "baseline_std": F.sqrt(variance)})
        .select(*readings.columns, "baseline_count", "baseline_mean", "baseline_std")
    )


def find_anomalies(
    readings: DataFrame,
    lookback: int = 300,
    min_baseline_count: int = 20,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return readings whose absolute z-score exceeds ``z_threshold``.

    Each reading is scored against the preceding ``lookback`` seconds of its series.
    """
    eligible_readings = with_baselines(readings, lookback).filter(
        F.col("baseline_count") >= min_baseline_count
    )
    z_score = F.try_divide(
        F.col("value") - F.col("baseline_mean"), F.col("baseline_std")
    )
    return eligible_readings.withColumn("z_score", z_score).filter(
        F.abs("z_score") > z_threshold
    )


@named_query
def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against a five-minute rolling baseline, regardless of alert thresholds."""
    return find_anomalies(load_readings(spark, data_dir))
