"""Linear memory trends and lagged correlations between inbound traffic and load, per server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import has_multiple_values
from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.operators.readings import load_readings, load_samples, pivot_metrics
from rackpulse.operators.series import time_bucket_window, bucket_with_overlap

_RESPONSE_METRICS = ["cpu", "mem", "disk"]


def fit_memory_trends(
    readings: DataFrame, min_readings: int = 10, min_slope: float = 1.0
) -> DataFrame:
    """Fit a least-squares line per server and hour; above ``min_slope``, estimate hours to 100%."""
    hour_fraction = F.pmod("ts_sec", F.lit(HOUR)) / HOUR
    slope = F.when(
        has_multiple_values("value"), F.regr_slope("value", hour_fraction)
    ).otherwise(0.0)
    fitted_last = F.avg("value") + slope * (F.max(hour_fraction) - F.avg(hour_fraction))
    trends = readings.groupBy(
        "server_id", floor_to_multiple("ts_sec", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        slope.alias("slope_per_hour"),
        fitted_last.alias("fitted_last"),
    )
    rate = F.col("slope_per_hour")
    hours_to_full = F.when(
        rate > min_slope, F.greatest((100 - F.col("fitted_last")) / rate, F.lit(0.0))
    )
    return trends.filter(F.col("readings") >= min_readings).withColumn(
        "hours_to_full", hours_to_full
    )


def compute_lag_correlations(
    samples: DataFrame, step: int = 10, max_lag: int = 60, min_pairs: int = 10
) -> DataFrame:
    """Compute Pearson's r of per-step peaks and lagged inbound traffic, by server, metric and lag."""
    bucket_window = time_bucket_window(["server_id"])
    lagged_net = [
        F.max("net").over(bucket_window.rangeBetween(-lag, -lag))
        for lag in range(0, max_lag + 1, step)
    ]
    pairs = (
        bucket_with_overlap(pivot_metrics(samples, step=step), behind=max_lag)
        .withColumn("earlier_net", F.array(*lagged_net))
        .filter("NOT borrowed")
        .select(
            "server_id",
            *_RESPONSE_METRICS,
            F.posexplode("earlier_net").alias("steps", "net"),
        )
        .filter(F.col("net").isNotNull())
    )

    def correlate_with_net(metric: str) -> Column:
        value = F.col(metric)
        net = F.when(value.isNotNull(), F.col("net"))
        pearson = F.try_divide(
            F.covar_pop(net, value), F.stddev_pop(net) * F.stddev_pop(value)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            (F.col("steps") * step).alias("lag_seconds"),
            F.count(value).alias("pairs"),
            F.when(
                has_multiple_values(net) & has_multiple_values(value), pearson
            ).alias("correlation"),
        )

    correlations = F.array(*map(correlate_with_net, _RESPONSE_METRICS)).alias(
        "relations"
    )
    per_lag = pairs.groupBy("server_id", "steps").agg(correlations)
    return per_lag.select("server_id", F.inline("relations")).filter(
        F.col("pairs") >= min_pairs
    )


@named_query
def memory_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each server's hourly memory growth and time to exhaustion, to detect leaks."""
    return fit_memory_trends(load_readings(spark, data_dir, ["mem"]))


@named_query
def net_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate CPU, memory and disk with inbound traffic over a range of lags."""
    return compute_lag_correlations(load_samples(spark, data_dir))
