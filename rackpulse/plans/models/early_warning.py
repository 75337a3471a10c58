"""Predict whether a server's CPU load will exceed its threshold within a minute.

A single fleet-wide logistic regression uses how close a server is to the threshold, whether its
load is rising, and its recent breach rate.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import has_multiple_values
from rackpulse.metrics import Thresholds
from rackpulse.operators.readings import load_readings
from rackpulse.operators.series import (
    time_bucket_window,
    trailing_mean,
    bucket_with_overlap,
)
from rackpulse.operators.windows import TimeSpan
from rackpulse.plans.models.training import (
    clamp_percentage,
    get_holdout_start,
    linear_score,
    store_model,
)
from rackpulse.sources.scratch import materialize, create_scratch_folder

HORIZON = 60

_LOOKBACK_SECONDS = {"quarter": 15, "minute": 60, "lately": 600}


def warning_cases(readings: DataFrame, threshold: float) -> DataFrame:
    """Build one example per reading, with rolling load statistics and whether a breach followed."""
    window = time_bucket_window(["server_id"])
    level, is_high = F.col("level"), F.col("is_high")
    flagged = readings.withColumns(
        {
            "level": clamp_percentage("value"),
            "is_high": (F.col("value") > threshold).cast("int"),
        }
    )
    examples = bucket_with_overlap(
        flagged, max(_LOOKBACK_SECONDS.values()), HORIZON
    ).select(
        "server_id",
        "ts_sec",
        F.col("value").alias("cpu_pct"),
        *(
            trailing_mean(level, window, lookback).alias(name)
            for name, lookback in _LOOKBACK_SECONDS.items()
        ),
        trailing_mean(is_high, window, _LOOKBACK_SECONDS["lately"]).alias("high_share"),
        F.lag("value").over(window).eqNullSafe(F.col("value")).alias("frozen"),
        F.max(is_high)
        .over(window.rangeBetween(1, HORIZON))
        .eqNullSafe(1)
        .alias("breached"),
        "borrowed",
    )
    return examples.filter("NOT borrowed").drop("borrowed")


def features() -> Column:
    """Build the feature array. The fourth-power term lets risk rise steeply near 100% load."""
    current, mean_15s, mean_1m, mean_10m = clamp_percentage("cpu_pct"), *map(
        F.col, _LOOKBACK_SECONDS
    )
    deltas = (current - mean_15s, mean_15s - mean_1m, mean_15s - mean_10m)
    return F.array(
        current,
        (current / 100) ** 4,
        *_LOOKBACK_SECONDS,
        *(F.greatest(delta, F.lit(0.0)) for delta in deltas),
        "high_share",
        F.col("frozen").cast("double"),
    )


def predict_breach_risk(
    model: LogisticRegressionModel | None, examples: DataFrame
) -> DataFrame:
    """Add the breach probability as ``risk``; without a model, use the load scaled to [0, 1]."""
    if model is None:
        return examples.withColumn("risk", clamp_percentage("cpu_pct") / 100)
    risk = 1 / (1 + F.exp(-linear_score(model)))
    return (
        examples.withColumn("features", features())
        .withColumn("risk", risk)
        .drop("features")
    )


def run_early_warning(
    readings: DataFrame, output_path: str, threshold: float = Thresholds().cpu
) -> DataFrame:
    """Train on the first 80% of the time range, save the model and score the holdout set.

    Only readings at or below the threshold whose outcome is known are used as examples.
    """
    all_examples = materialize(warning_cases(readings, threshold), "warning-cases")
    span = TimeSpan.of(all_examples)
    holdout_start = get_holdout_start(span)
    horizon_end = F.col("ts_sec") + HORIZON
    examples = all_examples.filter(
        (F.col("cpu_pct") <= threshold) & (horizon_end <= span.latest)
    )
    examples = examples.withColumn("label", F.col("breached").cast("double"))

    train_df = examples.filter(horizon_end < holdout_start).withColumn(
        "features", array_to_vector(features())
    )
    estimator = LogisticRegression(
        regParam=0.01, maxIter=15, tol=1e-4, family="binomial"
    )
    model = (
        estimator.fit(train_df)
        if train_df.agg(has_multiple_values("label")).first()[0]
        else None
    )

    predictions = predict_breach_risk(
        model, examples.filter(F.col("ts_sec") >= holdout_start)
    )
    example_count, breach_count = predictions.agg(
        F.count("*"), F.count_if("breached")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(predictions) if 0 < breach_count < example_count else None
    scores = {"cases": example_count, "breaches": breach_count, "area_under_roc": auc}
    store_model(readings.sparkSession, model, scores, output_path)
    return predictions.select("server_id", "ts_sec", "cpu_pct", "breached", "risk")


@named_query
def cpu_breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a CPU threshold breach within a minute, for the 20% holdout period."""
    readings = load_readings(spark, data_dir, ["cpu"])
    return run_early_warning(readings, create_scratch_folder(spark, "early-warning"))
