"""Exponential moving average (EMA) of load for irregularly spaced readings.

The EMA starts at a series' first value. At each later reading, the previous EMA has the weight
``exp(-seconds since the previous reading / T)`` and the new value has the remaining weight.

The recurrence is linear, so it needs no sequential pass over the whole series. Each time bucket
(``slab``) is smoothed independently with a running sum, then corrected by the difference between
the true EMA before the bucket and the bucket's first value. The correction decays at the same rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import floor_to_multiple
from rackpulse.operators.readings import READING_KEY, SERIES_KEY, load_readings
from rackpulse.operators.series import time_bucket_window

TIME_CONSTANTS = {"load_1m": 60, "load_5m": 300}

# The smallest weight within a bucket is exp(-240), well within the range of a double.
_TIME_CONSTANTS_PER_BUCKET = 240
# exp(-746) underflows to 0 as a double, so older readings cannot affect the result.
_TIME_CONSTANTS_TO_UNDERFLOW = 746


def smooth(
    readings: DataFrame, time_constants: Mapping[str, int] = TIME_CONSTANTS
) -> DataFrame:
    """Add an EMA column for each name and time constant (in seconds) in ``time_constants``."""
    bucket_seconds = _TIME_CONSTANTS_PER_BUCKET * min(time_constants.values())
    local_emas = _smooth_within_buckets(readings, time_constants, bucket_seconds)
    initial_states = _compute_bucket_initial_states(
        local_emas, time_constants, bucket_seconds
    )

    def correct_ema(name: str) -> Column:
        initial_state, first_value, ts = map(
            F.col, (f"before_{name}", "opening", "ts_sec")
        )
        corrected = F.col(name) + _boundary_correction(
            initial_state, first_value, ts, time_constants[name]
        )
        # Clamp the result so that rounding cannot push a weighted mean outside its input range.
        lower_clamped = F.greatest(corrected, F.least("lowest", "lowest_before"))
        return F.least(lower_clamped, F.greatest("highest", "highest_before")).alias(
            name
        )

    joined = local_emas.join(initial_states, [*SERIES_KEY, "slab"], "left")
    return joined.select(*READING_KEY, "value", *map(correct_ema, time_constants))


def _smooth_within_buckets(
    readings: DataFrame, time_constants: Mapping[str, int], bucket_seconds: int
) -> DataFrame:
    """Compute each bucket's local EMA: the value plus all decayed (previous - current) deltas."""
    bucket_window = time_bucket_window(SERIES_KEY)
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value = F.col("value")

    def compute_local_ema(time_constant: int) -> Column:
        def decay_weight(ts_col: str) -> Column:
            return F.exp(
                (F.col(ts_col) - F.col("slab") - bucket_seconds) / time_constant
            )

        weighted_delta_sum = F.sum(F.col("drop") * decay_weight("dropped_after")).over(
            cumulative_window
        )
        return value + F.coalesce(
            weighted_delta_sum / decay_weight("ts_sec"), F.lit(0.0)
        )

    with_deltas = readings.withColumn(
        "slab", floor_to_multiple("ts_sec", bucket_seconds)
    ).withColumns(
        {
            "drop": F.lag(value).over(bucket_window) - value,
            "dropped_after": F.lag("ts_sec").over(bucket_window),
        }
    )
    return with_deltas.withColumns(
        {
            "opening": F.first(value).over(cumulative_window),
            "lowest": F.min(value).over(cumulative_window),
            "highest": F.max(value).over(cumulative_window),
            **{
                name: compute_local_ema(time_constant)
                for name, time_constant in time_constants.items()
            },
        }
    )


def _compute_bucket_initial_states(
    local_emas: DataFrame, time_constants: Mapping[str, int], bucket_seconds: int
) -> DataFrame:
    """Compute the true EMAs and the running min and max as of the last reading before each bucket."""
    columns = ("ts_sec", "opening", "lowest", "highest", *time_constants)
    bucket_ends = local_emas.groupBy(*SERIES_KEY, "slab").agg(
        *(F.max_by(name, "ts_sec").alias(name) for name in columns)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slab")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_state(name: str, time_constant: int) -> Column:
        def update_state(state: Column, bucket: Column) -> Column:
            ema = bucket[name] + _boundary_correction(
                state, bucket["opening"], bucket["ts_sec"], time_constant
            )
            return F.struct(bucket["ts_sec"].alias("ts_sec"), ema.alias("load"))

        lookback = (
            math.ceil(_TIME_CONSTANTS_TO_UNDERFLOW * time_constant / bucket_seconds) + 1
        )
        recent_buckets = F.collect_list(F.struct("ts_sec", "opening", name))
        null_state = F.lit(None).cast("struct<ts_sec: bigint, load: double>")
        return F.aggregate(
            recent_buckets.over(series_window.rowsBetween(-lookback, -1)),
            null_state,
            update_state,
        )

    return bucket_ends.select(
        *SERIES_KEY,
        "slab",
        F.min("lowest").over(preceding_window).alias("lowest_before"),
        F.max("highest").over(preceding_window).alias("highest_before"),
        *(
            compute_state(name, time_constant).alias(f"before_{name}")
            for name, time_constant in time_constants.items()
        ),
    )


def _boundary_correction(
    initial_state: Column, first_value: Column, ts: Column, time_constant: int
) -> Column:
    decayed_offset = (initial_state["load"] - first_value) * F.exp(
        (initial_state["ts_sec"] - ts) / time_constant
    )
    return F.coalesce(decayed_offset, F.lit(0.0))


@named_query
def smoothed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed one-minute and five-minute load of each series."""
    return smooth(load_readings(spark, data_dir))
