"""Alert episodes (consecutive alerting windows on one server), their recurrence and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.alerts import LABELS, NETWORK_AND_DISK, NETWORK_ONLY
from rackpulse.operators.bitmaps import bit_mask
from rackpulse.operators.intervals import join_overlapping_intervals
from rackpulse.operators.series import (
    merge_runs,
    time_bucket_window,
    bucket_with_overlap,
)
from rackpulse.plans.alerts.history import REPORT_SERVER_KEY, AlertHistory, load_history
from rackpulse.sources.scratch import materialize

EPISODE_BOUNDS = ("episode_start", "episode_end")


def merge_episodes(alert_windows: DataFrame, slide: int) -> DataFrame:
    """Merge consecutive windows into episodes, each ending one slide after its last window start."""
    start, alert = F.col("win_start"), F.col("alert")
    intervals = alert_windows.select(
        *REPORT_SERVER_KEY,
        start.alias("start"),
        start.alias("end"),
        alert.alias("first_alert"),
        alert.alias("last_alert"),
        bit_mask(F.array_position(F.lit(list(LABELS)), alert)).alias("labels"),
    )
    aggregates = [
        F.min_by("first_alert", "start").alias("first_alert"),
        F.max_by("last_alert", "end").alias("last_alert"),
        F.bit_or("labels").alias("labels"),
    ]
    end = F.col("end") + slide
    return merge_runs(intervals, REPORT_SERVER_KEY, aggregates, max_gap=slide).select(
        *REPORT_SERVER_KEY,
        F.col("start").alias("episode_start"),
        end.alias("episode_end"),
        ((end - F.col("start")) / slide).cast("long").alias("windows"),
        "first_alert",
        "last_alert",
        F.bit_count("labels").alias("distinct_alerts"),
    )


def find_episodes(history: AlertHistory) -> DataFrame:
    """Return the alert episodes from both reports."""
    return merge_episodes(history.alerting(), history.slide)


def compute_recovery_times(episodes: DataFrame) -> DataFrame:
    """Compute duration statistics and the mean time between episodes per report and server."""
    duration = F.col("episode_end") - F.col("episode_start")
    total_gap = F.max("episode_end") - F.min("episode_start") - F.sum(duration)
    return episodes.groupBy(*REPORT_SERVER_KEY).agg(
        F.count("*").alias("episodes"),
        F.sum(duration).alias("total_seconds"),
        F.avg(duration).alias("mean_seconds"),
        # The median buffers distinct durations: under 2,600 per year, since episodes don't overlap.
        F.median(duration).alias("median_seconds"),
        F.max(duration).alias("max_seconds"),
        F.try_divide(total_gap, F.count("*") - 1).alias("mean_quiet_seconds"),
    )


def find_flapping(
    episodes: DataFrame, lookback: int = 600, min_episodes: int = 3
) -> DataFrame:
    """Return episodes with at least ``min_episodes`` starts in the trailing ``lookback`` seconds.

    The count includes the episode's own start.
    """
    window_spec = time_bucket_window(REPORT_SERVER_KEY, "episode_start")
    rolling_counts = bucket_with_overlap(
        episodes, behind=lookback, position="episode_start"
    ).select(
        *REPORT_SERVER_KEY,
        "episode_start",
        F.count("*")
        .over(window_spec.rangeBetween(-lookback, 0))
        .alias("recent_episodes"),
        (F.col("episode_start") - F.lag("episode_end").over(window_spec)).alias(
            "quiet_seconds"
        ),
        "borrowed",
    )
    is_flapping = ~F.col("borrowed") & (F.col("recent_episodes") >= min_episodes)
    return rolling_counts.filter(is_flapping).drop("borrowed")


def find_stress_during_floods(history: AlertHistory) -> DataFrame:
    """Summarise the CPU and memory episodes that overlap each network flood on the same server."""
    is_stress = F.col("report") == "cpu_mem"
    is_stress_or_flood = is_stress | F.col("alert").isin(NETWORK_ONLY, NETWORK_AND_DISK)
    episodes = merge_episodes(
        history.alerting().filter(is_stress_or_flood), history.slide
    )
    episodes = materialize(
        episodes.select(*REPORT_SERVER_KEY, *EPISODE_BOUNDS), "episodes"
    )

    flood_bounds = ("flood_start", "flood_end")
    floods = episodes.filter(~is_stress).drop("report").toDF("server_id", *flood_bounds)
    overlaps = join_overlapping_intervals(
        floods, flood_bounds, episodes.filter(is_stress), EPISODE_BOUNDS, ["server_id"]
    )
    stress_stats = overlaps.groupBy(*floods.columns).agg(
        F.count("*").alias("stress_episodes"),
        F.sum("overlap").alias("overlap_seconds"),
        (F.min("episode_start") - F.col("flood_start")).alias("stress_lag"),
    )
    joined = floods.join(stress_stats, floods.columns, "left")
    return joined.fillna(0, ["stress_episodes", "overlap_seconds"])


@named_query
def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerting windows from both reports into one row per episode."""
    return find_episodes(load_history(spark, data_dir))


@named_query
def alert_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's alert durations and mean time between alerts."""
    return compute_recovery_times(alert_episodes(spark, data_dir))


@named_query
def flapping_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that keep clearing and firing again on the same server."""
    return find_flapping(alert_episodes(spark, data_dir))


@named_query
def flood_load_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap and lag between each network flood and its server's CPU or memory stress."""
    return find_stress_during_floods(load_history(spark, data_dir))
