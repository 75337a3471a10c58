"""Multivariate anomaly detection over each server's four metrics.

Each server's model is the mean and covariance of its earlier samples, and a later sample's score is
its squared Mahalanobis distance. This flags unusual combinations, such as high CPU load without the
usual network traffic, even when each value is normal on its own.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.metrics import METRICS
from rackpulse.operators.readings import load_samples, pivot_metrics
from rackpulse.operators.windows import TimeSpan
from rackpulse.plans.models.training import get_holdout_start
from rackpulse.sources.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 18.47


def fit_server_models(
    points: DataFrame, min_points: int = 30, ridge: float = 0.01
) -> DataFrame:
    """Fit per-server means (``mean_<a>``) and covariances after Gaussian elimination (``<a>_<b>``).

    After elimination, ``<a>_<a>`` holds a metric's residual variance given the preceding metrics,
    and ``<a>_<b>`` holds the covariance of that residual with a later metric. The ``ridge`` term
    keeps the variances positive even for stuck sensors.
    """
    covariances = (
        (F.covar_pop(a, b) + (ridge if a == b else 0)).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(METRICS, 2)
    )
    models = points.groupBy("server_id").agg(
        F.count("*").alias("training_points"),
        *(F.avg(metric).alias(f"mean_{metric}") for metric in METRICS),
        *covariances,
    )
    for index, pivot in enumerate(METRICS[:-1]):
        later_metrics = METRICS[index + 1 :]
        slopes = {
            b: F.try_divide(f"{pivot}_{b}", f"{pivot}_{pivot}") for b in later_metrics
        }
        models = models.withColumns(
            {
                f"{a}_{b}": F.col(f"{a}_{b}") - F.col(f"{pivot}_{a}") * slopes[b]
                for a, b in combinations_with_replacement(later_metrics, 2)
            }
        )
    return models.filter(F.col("training_points") >= min_points)


def score_points(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute the squared Mahalanobis distance from each metric's conditional residual."""
    residuals = {metric: F.col(metric) - F.col(f"mean_{metric}") for metric in METRICS}
    score = F.lit(0.0)
    for index, pivot in enumerate(METRICS):
        scaled_residual = F.try_divide(residuals[pivot], F.col(f"{pivot}_{pivot}"))
        score += residuals[pivot] * scaled_residual
        for later_metric in METRICS[index + 1 :]:
            residuals[later_metric] -= (
                F.col(f"{pivot}_{later_metric}") * scaled_residual
            )
    joined = points.join(models, "server_id")
    return joined.select("server_id", "ts_sec", "training_points", score.alias("score"))


def score_holdout_samples(
    samples: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Train on the first 80% of the time range and score holdout rows that have all metrics."""
    pivoted = materialize(pivot_metrics(samples), "seconds")
    is_training = F.col("ts_sec") < get_holdout_start(TimeSpan.of(pivoted))
    points = pivoted.dropna()
    models = materialize(fit_server_models(points.filter(is_training)), "server-models")
    scores = score_points(points.filter(~is_training), models)
    return scores.withColumn("is_anomaly", F.col("score") > threshold)


@named_query
def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score holdout samples by how anomalous their combination of metrics is for their server."""
    return score_holdout_samples(load_samples(spark, data_dir))
