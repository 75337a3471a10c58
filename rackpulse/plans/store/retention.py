"""Retention: keep recent readings at full resolution and roll up older ones by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import MINUTE, floor_to_multiple
from rackpulse.operators.readings import SERIES_KEY
from rackpulse.operators.summaries import summary_rollup_aggs
from rackpulse.operators.windows import TimeSpan
from rackpulse.plans.store.build import run_store_build
from rackpulse.plans.store.layout import is_reading
from rackpulse.sources.samples import landed_paths
from rackpulse.sources.scratch import create_scratch_folder
from rackpulse.sources.tables import Table


def as_summaries(stored_rows: DataFrame) -> DataFrame:
    """Convert store rows to a common summary schema, treating a reading as a one-second summary."""
    return stored_rows.select(
        *SERIES_KEY,
        F.col("ts_sec").alias("bucket_start"),
        F.when(is_reading(), 1).otherwise(MINUTE).alias("resolution"),
        F.coalesce("summarised", F.lit(1)).alias("readings"),
        F.coalesce("min_value", "value").alias("min_value"),
        F.coalesce("max_value", "value").alias("max_value"),
        F.col("value").alias("mean_value"),
        "day",
    )


def apply_retention(store: Table, keep_seconds: int) -> None:
    """Summarise the whole minutes that end at least ``keep_seconds`` before the latest reading.

    Readings and their summaries share a partition, so they are swapped in one step, and days
    without expired readings are not rewritten. A summarised minute is final and its late-arriving
    values are quarantined, so retain readings for as long as corrections need to be applied.
    """
    store.recover()
    span = TimeSpan.of(store.read().filter(is_reading()))
    if span.is_empty:
        return
    is_expired = F.col("ts_sec") < (span.latest - keep_seconds) // MINUTE * MINUTE

    def summarise_expired(stored_rows: DataFrame) -> DataFrame:
        minute_summaries = (
            as_summaries(stored_rows.filter(is_expired))
            .groupBy(
                *SERIES_KEY,
                "day",
                floor_to_multiple("bucket_start", MINUTE).alias("ts_sec"),
            )
            .agg(*summary_rollup_aggs())
            .withColumnsRenamed({"readings": "summarised", "mean_value": "value"})
        )
        return stored_rows.filter(~is_expired).unionByName(
            minute_summaries, allowMissingColumns=True
        )

    store.rewrite(
        store.partitions_of(store.read().filter(is_expired & is_reading())),
        summarise_expired,
    )


@named_query
def metric_store_retention(
    spark: SparkSession, data_dir: str, keep_seconds: int = 600
) -> DataFrame:
    """Build the store and summarise by minute all but the latest readings (ten minutes by default)."""
    store_path = f"{create_scratch_folder(spark, 'retention')}/store"
    store = run_store_build(spark, landed_paths(spark, data_dir), store_path)
    apply_retention(store, keep_seconds)
    return as_summaries(store.read()).drop("day")
