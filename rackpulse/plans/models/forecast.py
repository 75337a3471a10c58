"""Forecast each server's mean CPU load two minutes ahead.

Load tends to revert to a server's recent mean, and spikes end faster than dips. A single fleet-wide
ridge regression learns the strength of this reversion from features expressed as differences from
the current minute's mean.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import has_multiple_values
from rackpulse.functions.clock import MINUTE
from rackpulse.operators.readings import load_readings
from rackpulse.operators.series import (
    time_bucket_window,
    trailing_mean,
    bucket_with_overlap,
)
from rackpulse.operators.summaries import summarise_by_minute
from rackpulse.operators.windows import TimeSpan
from rackpulse.plans.models.training import (
    clamp_percentage,
    get_holdout_start,
    linear_score,
    store_model,
)
from rackpulse.sources.scratch import materialize, create_scratch_folder

HORIZON = 2 * MINUTE

_LOOKBACK_SECONDS = (2 * MINUTE, 5 * MINUTE, 15 * MINUTE, 60 * MINUTE)


def forecast_cases(readings: DataFrame) -> DataFrame:
    """Build one example per server and minute: ``features`` through that minute, and the target."""
    minute_stats = summarise_by_minute(
        readings,
        F.max_by("value", "ts_sec").alias("last_value"),
        F.min("ts_sec").alias("first_sec"),
        F.max("ts_sec").alias("last_sec"),
    )
    window = time_bucket_window(["server_id"], "minute_start")
    current = clamp_percentage("mean_value")
    minute_deltas = [
        clamp_percentage(name) - current
        for name in ("last_value", "min_value", "max_value")
    ]
    trailing_deltas = [
        trailing_mean(current, window, lookback) - current
        for lookback in _LOOKBACK_SECONDS
    ]
    spike_delta = F.least(trailing_deltas[-1], F.lit(0.0))
    examples = bucket_with_overlap(
        minute_stats, max(_LOOKBACK_SECONDS), HORIZON, "minute_start"
    ).select(
        "server_id",
        "minute_start",
        "first_sec",
        "last_sec",
        F.col("mean_value").alias("current_cpu"),
        F.max("mean_value")
        .over(window.rangeBetween(HORIZON, HORIZON))
        .alias("actual_cpu"),
        F.array(*minute_deltas, *trailing_deltas, spike_delta).alias("features"),
        "borrowed",
    )
    return examples.filter("NOT borrowed").drop("borrowed")


def predict(model: LinearRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add ``predicted_cpu``, falling back to the current load if there is no model."""
    predicted_delta = F.lit(0.0) if model is None else linear_score(model)
    return examples.withColumn("predicted_cpu", F.col("current_cpu") + predicted_delta)


def run_cpu_forecast(readings: DataFrame, output_path: str) -> DataFrame:
    """Train on the first 80% of the time range, save the model and forecast the holdout set."""
    examples = materialize(forecast_cases(readings), "forecast-cases")
    holdout_start = get_holdout_start(TimeSpan.of(examples, "first_sec", "last_sec"))
    labelled = examples.filter(F.col("actual_cpu").isNotNull())
    train_df = labelled.filter(F.col("minute_start") + HORIZON < holdout_start).select(
        array_to_vector("features").alias("features"),
        (clamp_percentage("actual_cpu") - clamp_percentage("current_cpu")).alias(
            "label"
        ),
    )
    can_train = train_df.agg(has_multiple_values("label")).first()[0]
    model = (
        LinearRegression(solver="normal", regParam=0.05).fit(train_df)
        if can_train
        else None
    )

    forecasts = predict(model, labelled.filter(F.col("minute_start") >= holdout_start))
    rmse_exprs = (
        F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_cpu")) ** 2)).alias(name)
        for name, prediction_col in {
            "rmse": "predicted_cpu",
            "no_change_rmse": "current_cpu",
        }.items()
    )
    scores = forecasts.agg(F.count("*").alias("cases"), *rmse_exprs).first().asDict()
    store_model(readings.sparkSession, model, scores, output_path)
    return forecasts.drop("first_sec", "last_sec", "features")


@named_query
def cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each server's CPU load two minutes ahead, for the 20% holdout period."""
    readings = load_readings(spark, data_dir, ["cpu"])
    return run_cpu_forecast(readings, create_scratch_folder(spark, "forecast"))
