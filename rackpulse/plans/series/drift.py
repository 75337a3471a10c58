"""Distribution drift between each series' past and present readings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.operators.readings import SERIES_KEY, load_readings, deduplicate_samples
from rackpulse.operators.running_totals import with_exclusive_prefix_sums
from rackpulse.plans.store.backfill import extract_archived_samples
from rackpulse.plans.store.sample_files import parse_lines
from rackpulse.sources.archives import read_archive
from rackpulse.sources.samples import table_path
from rackpulse.sources.scratch import materialize

_PERIODS = ("past", "present")


def measure_drift(
    past: DataFrame,
    present: DataFrame,
    max_distance: float = 0.25,
    min_readings: int = 20,
) -> DataFrame:
    """Compute each series' count and exact median per period, drift ``distance`` and ``status``.

    The distance is the two-sample Kolmogorov-Smirnov statistic: the maximum difference between the
    empirical CDFs. The status is ``new`` or ``gone`` if a period is empty, ``too_few`` if one has
    fewer than ``min_readings``, ``drifted`` above ``max_distance``, and ``stable`` otherwise.

    Values are aggregated into counts before sorting, and a long series is sorted across many tasks.
    """
    labeled = past.select(*SERIES_KEY, "value", F.lit("past").alias("side")).union(
        present.select(*SERIES_KEY, "value", F.lit("present"))
    )
    count_aggs = (F.count_if(F.col("side") == side).alias(side) for side in _PERIODS)
    counts = materialize(
        labeled.groupBy(*SERIES_KEY, "value").agg(*count_aggs), "value-counts"
    )
    total_aggs = (F.sum(side).alias(f"{side}_readings") for side in _PERIODS)
    totals = materialize(counts.groupBy(*SERIES_KEY).agg(*total_aggs), "series-sizes")
    sum_cols = {f"{side}_below": F.col(side) for side in _PERIODS}
    cumulative = with_exclusive_prefix_sums(
        counts, ["value"], sum_cols, within=SERIES_KEY
    ).join(totals, list(SERIES_KEY))

    # Scale both CDFs to a common denominator so that they compare exactly as integers.
    scaled_cdf_diff = F.expr(
        "abs((past_below + past) * present_readings - (present_below + present) * past_readings)"
    )
    denominator = F.col("past_readings") * F.col("present_readings")
    stats = cumulative.groupBy(*totals.columns).agg(
        *map(_median, _PERIODS), F.max(scaled_cdf_diff).alias("gap")
    )
    status = (
        F.when(F.col("past_readings") == 0, "new")
        .when(F.col("present_readings") == 0, "gone")
        .when(F.least("past_readings", "present_readings") < min_readings, "too_few")
        .when(
            _ratio_exceeds(F.col("gap"), denominator, Fraction(str(max_distance))),
            "drifted",
        )
        .otherwise("stable")
    )
    result_cols = {"distance": F.try_divide("gap", denominator), "status": status}
    return stats.withColumns(result_cols).drop("gap")


def _median(side: str) -> Column:
    twice_cum_count = 2 * (F.col(f"{side}_below") + F.col(side))
    total_count = F.col(f"{side}_readings")
    lower = F.min(F.when(twice_cum_count >= total_count, F.col("value")))
    upper = F.min(F.when(twice_cum_count > total_count, F.col("value")))
    return (lower / 2 + upper / 2).alias(f"{side}_median")


def _ratio_exceeds(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    numerator, denominator = (
        operand.cast("decimal(19,0)") for operand in (numerator, denominator)
    )
    return numerator * threshold.denominator > denominator * threshold.numerator


@named_query
def load_drift_report(
    spark: SparkSession, data_dir: str, max_distance: float = 0.25
) -> DataFrame:
    """Report whether each server's load distribution has drifted from the archived baseline."""
    lines = read_archive(spark, table_path(spark, data_dir, "sample_file_lines"))
    past = deduplicate_samples(extract_archived_samples(parse_lines(lines)))
    return measure_drift(past, load_readings(spark, data_dir), max_distance)
