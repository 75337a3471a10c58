"""Detect multi-server incidents and rank their likely root causes.

In a large fleet some server is always alerting, so merging on overlap alone would chain everything
into one incident. An *incident* is instead a burst: an interval in which far more servers start
alerting than the daily baseline. Bursts are detected in two kinds of *scope*: the whole fleet, and
each group of co-alerting servers, whose bursts would be masked by fleet-wide background noise.

Root cause candidates are the metrics that were above their baseline during the incident, on any
server alerting at the time. They are ranked by lead time and deviation from the baseline. The
ranking reflects temporal correlation and does not prove causation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import DAY, MINUTE, floor_to_multiple
from rackpulse.metrics import METRICS, Thresholds
from rackpulse.operators.concurrency import run_concurrently
from rackpulse.operators.intervals import join_overlapping_intervals
from rackpulse.operators.readings import SERIES_KEY, load_samples, pivot_metrics
from rackpulse.operators.series import merge_runs
from rackpulse.operators.windows import (
    TimeSpan,
    WindowGrid,
    explode_windows,
    assign_window_ranges,
)
from rackpulse.plans.alerts.episodes import find_episodes
from rackpulse.plans.alerts.groups import group_co_alerting
from rackpulse.plans.alerts.history import AlertHistory, load_history
from rackpulse.sources.scratch import materialize

FLEET = "fleet"

_STEP_SECONDS = 10
_BURST_GRID = WindowGrid(size=MINUTE, slide=_STEP_SECONDS)
_BURST_SIGMAS = 5
# The lead time that scores highest. Earlier rises are increasingly likely to be unrelated.
_SIGNIFICANT_LEAD_SECONDS = 30 * MINUTE
_ELEVATED_SIGMAS = 3
# Lower bound on the spread, as a fraction of the metric's threshold. Without it, minor noise in a
# near-constant series would produce large z-scores.
_MIN_SPREAD = 0.02

# All servers in a fleet-wide flood share one scope and time, so joins are salted to avoid skew.
_SALT_BUCKETS = 64

_INCIDENT_COLUMNS = ["scope", "incident_start", "incident_end", "servers"]


def find_onsets_by_scope(history: AlertHistory, min_servers: int) -> DataFrame:
    """Return each episode's onset and end, once for the fleet and once for its server's group."""
    groups = group_co_alerting(history.traffic, history.thresholds)
    scopes = F.array_compact(
        F.array(F.lit(FLEET), F.concat(F.lit("group of "), "group_id"))
    )
    return (
        find_episodes(history)
        .join(groups.filter(F.col("group_size") >= min_servers), "server_id", "left")
        .withColumn("scope", F.explode(scopes))
        .select(
            "scope",
            "server_id",
            floor_to_multiple("episode_start", _STEP_SECONDS).alias("ts_sec"),
            "episode_end",
        )
    )


def find_bursts(onsets: DataFrame, span: TimeSpan, min_servers: int) -> DataFrame:
    """Find intervals (``start``, ``end``) in which unusually many servers in a scope start alerting.

    The required count is capped at half of the scope's servers, so bursts are still detected on
    days with a high baseline. It is never less than ``min_servers``.
    """
    exploded = explode_windows(assign_window_ranges(onsets, _BURST_GRID), _BURST_GRID)
    windows = exploded.groupBy("scope", "win_start").agg(
        F.count_distinct("server_id").alias("count")
    )

    start = F.col("win_start")
    earliest = F.lit(span.earliest)
    latest = F.lit(span.latest)
    day_start = floor_to_multiple(F.greatest(start, earliest), DAY)
    observed_seconds = F.least(day_start + DAY, latest) - F.greatest(
        day_start, earliest
    )
    day_window_count = F.greatest(observed_seconds / _STEP_SECONDS, F.lit(1))
    baseline = (
        F.sum("count").over(Window.partitionBy("scope", day_start)) / day_window_count
    )
    # Independent onsets approximate a Poisson process, whose variance equals its mean.
    burst_threshold = baseline + _BURST_SIGMAS * F.sqrt(baseline)
    min_count = F.greatest(
        F.least(burst_threshold, F.col("size") / 2), F.lit(min_servers)
    )
    scope_sizes = onsets.groupBy("scope").agg(
        F.count_distinct("server_id").alias("size")
    )
    burst_windows = (
        windows.join(scope_sizes, "scope")
        .withColumn("needed", min_count)
        .filter("count >= needed")
    )
    intervals = burst_windows.select("scope", start.alias("start"), start.alias("end"))
    bursts = merge_runs(intervals, ["scope"], [], max_gap=_BURST_GRID.size)
    return bursts.withColumn("end", F.col("end") + _BURST_GRID.size)


def find_incident_members(bursts: DataFrame, onsets: DataFrame) -> DataFrame:
    """Return one row per incident and alerting server, including servers already alerting before it.

    ``incident_start`` and ``incident_end`` are the first and last onset within the burst, and
    ``servers`` counts the servers with an onset within it.
    """
    burst_key = ["scope", "start"]
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    salted_onsets = onsets.withColumn(
        "lane", F.pmod(F.hash("server_id"), F.lit(_SALT_BUCKETS))
    )
    overlaps = join_overlapping_intervals(
        bursts.withColumn("lane", all_salts),
        ("start", "end"),
        salted_onsets,
        ("ts_sec", "episode_end"),
        ["scope", "lane"],
    )
    onset = F.when(F.col("ts_sec") >= F.col("start"), F.col("ts_sec"))
    members = overlaps.groupBy(*burst_key, "lane", "server_id").agg(
        F.min(onset).alias("first"), F.max(onset).alias("last")
    )
    incidents = members.groupBy(*burst_key).agg(
        F.min("first").alias("incident_start"),
        F.max("last").alias("incident_end"),
        F.count("first").alias("servers"),
    )
    joined = members.join(incidents.withColumn("lane", all_salts), [*burst_key, "lane"])
    return joined.select(*_INCIDENT_COLUMNS, "server_id")


def find_elevated_runs(peaks: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Find contiguous runs of any length in which a series is elevated above its daily baseline.

    ``peaks`` holds maxima per server and 10-second bucket. A run spans ``rose_at`` to ``fell_at``.
    """
    day_window = Window.partitionBy("server_id", floor_to_multiple("ts_sec", DAY))

    def robust_z_score(metric: str) -> Column:
        # A spike would inflate the mean and standard deviation. It barely affects the median or the
        # 16th percentile, which is one standard deviation below it in a normal distribution.
        p16, median = (
            F.percentile(metric, quantile).over(day_window) for quantile in (0.16, 0.5)
        )
        spread = F.greatest(
            median - p16, F.lit(getattr(thresholds, metric) * _MIN_SPREAD)
        )
        return F.try_divide(F.col(metric) - median, spread).alias(metric)

    intervals = (
        peaks.select(
            "server_id", F.col("ts_sec").alias("start"), *map(robust_z_score, METRICS)
        )
        .unpivot(["server_id", "start"], list(METRICS), "metric", "peak_sigmas")
        .dropna()
        .withColumns(
            {
                "end": F.col("start") + _STEP_SECONDS,
                "raised": F.col("peak_sigmas") > _ELEVATED_SIGMAS,
            }
        )
    )
    max_z_score = F.max("peak_sigmas").alias("peak_sigmas")
    runs = merge_runs(
        intervals, SERIES_KEY, [max_z_score], same=["raised"], keep=F.col("raised")
    )
    return runs.withColumnsRenamed({"start": "rose_at", "end": "fell_at"}).drop(
        "raised"
    )


def score_root_cause_candidates(
    members: DataFrame, peaks: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Score each member's metrics by their highest elevated run that overlaps the incident.

    Runs that ended before the incident are excluded. In ``score``, a one-minute lead over the first
    alert weighs about as much as a tenfold increase in ``peak_sigmas``. Very long leads are
    down-weighted but remain in the output.
    """
    member_intervals = members.withColumn("until", F.col("incident_end") + MINUTE)
    runs = find_elevated_runs(peaks, thresholds)
    overlaps = join_overlapping_intervals(
        member_intervals,
        ("incident_start", "until"),
        runs,
        ("rose_at", "fell_at"),
        ["server_id"],
    )
    lead_time = F.col("lead_seconds")
    decay = F.exp(-F.greatest(lead_time, F.lit(0)) / _SIGNIFICANT_LEAD_SECONDS)
    return (
        overlaps.groupBy(*_INCIDENT_COLUMNS, "server_id", "metric")
        .agg(F.max(F.struct("peak_sigmas", "rose_at")).alias("run"))
        .select(
            *_INCIDENT_COLUMNS, "server_id", "metric", "run.rose_at", "run.peak_sigmas"
        )
        .withColumn("lead_seconds", F.col("incident_start") - F.col("rose_at"))
        .withColumn("score", decay * lead_time / MINUTE + F.log10("peak_sigmas"))
    )


def rank_root_causes(
    history: AlertHistory, samples: DataFrame, min_servers: int = 3, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` candidates, by ``place``, per incident of ``min_servers`` or more servers."""
    peaks, onsets = run_concurrently(
        samples.sparkSession,
        lambda: materialize(pivot_metrics(samples, step=_STEP_SECONDS), "steps"),
        lambda: materialize(find_onsets_by_scope(history, min_servers), "onsets"),
    )
    bursts = materialize(find_bursts(onsets, TimeSpan.of(peaks), min_servers), "bursts")
    candidates = score_root_cause_candidates(
        find_incident_members(bursts, onsets), peaks, history.thresholds
    )
    rank_window = Window.partitionBy(*_INCIDENT_COLUMNS).orderBy(
        F.desc("score"), "server_id", "metric"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_n)


@named_query
def incident_root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most likely root causes (server and metric) of each multi-server incident."""
    return rank_root_causes(
        load_history(spark, data_dir), load_samples(spark, data_dir)
    )
