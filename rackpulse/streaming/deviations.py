"""Detect anomalies in streaming messages by z-score against each server's typical-day baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import population_std
from rackpulse.functions.clock import utc_day
from rackpulse.operators.messages import filter_valid_messages, unpivot_metrics
from rackpulse.operators.readings import READING_KEY, SERIES_KEY
from rackpulse.sources.samples import read_table, table_path
from rackpulse.sources.schemas import RECORD_KEY, WIDE_SAMPLES_SCHEMA
from rackpulse.sources.scratch import cached, materialize
from rackpulse.sources.tables import Table
from rackpulse.streaming.consumer import StreamConfig, consume, replay

_DEVIATIONS_SCHEMA = """
    topic string, partition_id bigint, msg_offset bigint, metric string, server_id string,
    ts_sec bigint, value double, z_score double, day date
"""


def compute_series_baselines(wide_df: DataFrame, min_samples: int = 20) -> DataFrame:
    """Compute ``mean`` and ``std`` for each series with enough samples and nonzero variance."""
    return (
        unpivot_metrics(wide_df, ["server_id"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("value").alias("values"),
            F.avg("value").alias("mean"),
            population_std("value").alias("std"),
        )
        .filter((F.col("values") >= min_samples) & (F.col("std") > 0))
        .drop("values")
    )


def find_anomalous_messages(
    messages_df: DataFrame, baselines_df: DataFrame, limit: float
) -> DataFrame:
    """Return messages more than ``limit`` standard deviations from their series' mean."""
    z_score = ((F.col("value") - F.col("mean")) / F.col("std")).alias("z_score")
    scored_df = messages_df.join(baselines_df, list(SERIES_KEY)).select(
        *RECORD_KEY, *READING_KEY, "value", z_score
    )
    return scored_df.filter(F.abs("z_score") > limit)


def run_baseline_deviations(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    baseline_path: str,
    limit: float = 4.0,
) -> DataFrame:
    """Idempotently append records that deviate from the wide sample baselines to ``output``."""
    table = Table(spark, output, _DEVIATIONS_SCHEMA, ["day"])
    # Materializing gives the baselines a known size, so they are broadcast only when small.
    # Otherwise they are shuffled, and AQE splits the skewed partitions of busy servers.
    wide_df = read_table(spark, baseline_path, WIDE_SAMPLES_SCHEMA)
    baselines_df = materialize(compute_series_baselines(wide_df), "baselines")

    def score_batch(batch_df: DataFrame, batch_name: str) -> None:
        anomalies_df = find_anomalous_messages(
            filter_valid_messages(batch_df), baselines_df, limit
        )
        with cached(anomalies_df.withColumn("day", utc_day("ts_sec"))) as output_df:
            table.append_missing(output_df, RECORD_KEY, ordered_by="ts_sec")

    consume(spark, subscription, score_batch)
    return table.read().drop("day")


@named_query
def baseline_deviation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages over four standard deviations from their series' wide sample mean."""
    baseline_path = table_path(spark, data_dir, "wide_samples")
    return run_baseline_deviations(spark, *replay(spark, data_dir), baseline_path)
