"""Shared model utilities: time-based holdout split, preprocessing, scoring and persistence."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rackpulse.functions.clock import MINUTE
from rackpulse.operators.windows import TimeSpan

log = logging.getLogger(__name__)

LinearModel = LinearRegressionModel | LogisticRegressionModel


def get_holdout_start(span: TimeSpan) -> int:
    """Return the start of the minute 80% through a span. Models train only on earlier data."""
    if span.is_empty:
        return 0
    return (span.earliest + (span.latest - span.earliest) * 4 // 5) // MINUTE * MINUTE


def clamp_percentage(value: Column | str) -> Column:
    """Clamp a reading to [0, 100] so that a faulty sensor cannot dominate a fit."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))


def linear_score(model: LinearModel) -> Column:
    """Return the model's linear predictor over ``features`` as a native Spark expression."""
    weights = enumerate(model.coefficients.toArray().tolist())
    terms = (F.col("features")[index] * weight for index, weight in weights)
    return sum(terms, F.lit(model.intercept))


def store_model(
    spark: SparkSession,
    model: LinearModel | None,
    scores: dict[str, float | None],
    output_path: str,
) -> None:
    """Overwrite ``model`` (if trained) and the ``evaluation`` scores under ``output_path``."""
    if model is not None:
        model.write().overwrite().save(f"{output_path}/model")
    score_columns = (
        F.lit(score).cast("double").alias(name) for name, score in scores.items()
    )
    evaluation = spark.range(1, numPartitions=1).select(
        F.lit(model is not None).alias("trained"), *score_columns
    )
    evaluation.write.json(
        f"{output_path}/evaluation", mode="overwrite", ignoreNullFields=False
    )
    log.info("held-out scores of the model in %s: %s", output_path, scores)
