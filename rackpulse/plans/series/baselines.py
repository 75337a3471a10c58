"""Per-series baselines estimated by sigma clipping.

Outliers are removed and the mean and standard deviation recomputed iteratively, so that incidents
do not inflate the baseline. Series known to fit in a single task are clipped in memory. Longer
series are clipped in distributed passes that keep only summary statistics per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import population_std
from rackpulse.operators.readings import SERIES_KEY, load_readings
from rackpulse.operators.series import split_by_length
from rackpulse.operators.shipping import register_module_by_value
from rackpulse.sources.scratch import materialize

register_module_by_value(__name__)

_BASELINE_SCHEMA = "readings bigint, kept bigint, rounds int, baseline_mean double, baseline_std double"

# Retain values exactly at the clipping limit despite floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-12


def sigma_clip_series(
    readings: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 20,
    task_limit: int = 1_000_000,
) -> DataFrame:
    """Compute the sigma-clipped mean, standard deviation and upper limit of each series."""
    values = materialize(readings.select(*SERIES_KEY, "value"), "series-values")
    short_series, long_series = split_by_length(values, SERIES_KEY, task_limit)

    def clip_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _sigma_clip_local(series, sigmas * _TOLERANCE_FACTOR, max_passes)
                for series in batch
            ]
        )

    value_arrays = short_series.groupBy(*SERIES_KEY).agg(
        F.collect_list("value").alias("values")
    )
    clip_result = F.pandas_udf(clip_batch, _BASELINE_SCHEMA)("values").alias("outcome")
    baselines = value_arrays.select(*SERIES_KEY, clip_result).select(
        *SERIES_KEY, "outcome.*"
    )
    if long_series is not None:
        baselines = baselines.unionByName(
            _sigma_clip_distributed(long_series, sigmas * _TOLERANCE_FACTOR, max_passes)
        )
    upper_limit = F.col("baseline_mean") + sigmas * F.col("baseline_std")
    return baselines.withColumn("upper_limit", upper_limit)


def _sigma_clip_local(values: np.ndarray, sigmas: float, max_passes: int) -> tuple:
    inliers, passes = np.sort(values), 0
    while inliers[0] < inliers[-1] and passes < max_passes:
        inlier_mask = np.abs(inliers - inliers.mean()) <= sigmas * inliers.std()
        if inlier_mask.all():
            break
        inliers, passes = inliers[inlier_mask], passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        inliers.mean(),
        inliers.std() if inliers[0] < inliers[-1] else 0.0,
    )


def _sigma_clip_distributed(
    values: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip each series using iterative Spark aggregations.

    The inliers always form an interval, so its bounds capture the effect of all earlier passes.
    """
    summary_aggs = [
        F.count("*").alias("kept"),
        F.avg("value").alias("baseline_mean"),
        population_std("value").alias("baseline_std"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]

    def is_inlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("baseline_mean")) <= sigmas * F.col(
            "baseline_std"
        )

    has_converged = (F.col("low") == F.col("high")) | (
        is_inlier("low") & is_inlier("high")
    )
    initial_aggs = [F.count("*").alias("readings"), F.lit(0).alias("rounds")]
    state = values.groupBy(*SERIES_KEY).agg(*initial_aggs, *summary_aggs)
    for _ in range(max_passes):
        state = materialize(state, "clipping")
        unconverged = state.where(~has_converged).withColumn(
            "rounds", F.col("rounds") + 1
        )
        if unconverged.isEmpty():
            break
        inliers = values.join(unconverged, list(SERIES_KEY)).where(
            "value BETWEEN low AND high"
        )
        clipped = inliers.where(is_inlier("value")).groupBy(
            *SERIES_KEY, "readings", "rounds"
        )
        state = state.where(has_converged).unionByName(clipped.agg(*summary_aggs))
    return state.drop("low", "high")


@named_query
def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline and alert threshold per server and metric, excluding outliers."""
    return sigma_clip_series(load_readings(spark, data_dir))
