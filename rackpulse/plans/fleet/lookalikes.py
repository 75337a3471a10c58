"""Find servers with correlated CPU load.

A server's *profile* is its mean-centred series of per-minute averages, with 0 for minutes that
have no readings. Profiles are compared by cosine similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.operators.neighbours import nearest_neighbours
from rackpulse.operators.readings import load_readings
from rackpulse.operators.summaries import summarise_by_minute
from rackpulse.sources.scratch import materialize


def build_normalized_profiles(
    readings: DataFrame, min_minutes: int = 10, min_range: float = 0.01
) -> DataFrame:
    """Build L2-normalized profiles with one ``weight`` per minute, excluding short or flat series."""
    mean_value = F.col("mean_value")
    minute_means = summarise_by_minute(readings).select(
        "server_id", "minute_start", mean_value
    )
    minute_means = materialize(minute_means, "minute-means")
    server_stats = minute_means.groupBy("server_id").agg(
        F.avg(mean_value).alias("average"),
        F.sqrt(F.var_pop(mean_value) * F.count("*")).alias("length"),
        (
            (F.count("*") >= min_minutes)
            & (F.max(mean_value) - F.min(mean_value) > min_range)
        ).alias("varied"),
    )
    weight = ((mean_value - F.col("average")) / F.col("length")).alias("weight")
    joined = minute_means.join(server_stats.where("varied"), "server_id")
    return joined.select("server_id", "minute_start", weight)


def profile_vectors(profiles: DataFrame) -> DataFrame:
    """Convert profiles to dense vectors, with one dimension per minute present in any profile."""
    # Safe to collect to the driver: one value per distinct minute, regardless of fleet size.
    minutes = np.sort(
        profiles.select("minute_start").distinct().toArrow()[0].to_numpy()
    )

    @F.pandas_udf("array<double>")
    def to_dense(minute_starts: pd.Series, weights: pd.Series) -> pd.Series:
        indices = map(minutes.searchsorted, minute_starts)
        return pd.Series(
            [np.bincount(*entries, len(minutes)) for entries in zip(indices, weights)]
        )

    entries = F.collect_list(F.struct("minute_start", "weight")).alias("at")
    sparse = profiles.groupBy(F.col("server_id").alias("id")).agg(entries)
    return sparse.select("id", to_dense("at.minute_start", "at.weight").alias("vector"))


def find_similar_servers(
    readings: DataFrame, num_neighbours: int = 3, tolerance: float = 0.008
) -> DataFrame:
    """Find each server's ``num_neighbours`` approximate nearest neighbours.

    A missed neighbour's similarity exceeds that of a returned one by at most ``tolerance``.
    """
    profiles = materialize(build_normalized_profiles(readings), "profiles")
    vectors = materialize(profile_vectors(profiles), "profile-vectors")
    neighbours = nearest_neighbours(vectors, num_neighbours, tolerance)
    return neighbours.withColumnsRenamed({"id": "server_id", "peer": "peer_id"})


@named_query
def approx_similar_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each server, find the three servers with the most similar CPU load profile."""
    return find_similar_servers(load_readings(spark, data_dir, ["cpu"]))
