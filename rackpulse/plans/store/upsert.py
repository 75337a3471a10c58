"""Upsert new, late and corrected messages into the metric store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import MINUTE, floor_to_multiple, utc_day
from rackpulse.operators.messages import ARRIVAL_ORDER, filter_valid_messages
from rackpulse.operators.readings import READING_KEY
from rackpulse.plans.store.build import run_store_build
from rackpulse.plans.store.layout import admit, is_reading
from rackpulse.sources.samples import landed_paths
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.tables import Table
from rackpulse.sources.topics import load_records

_BUCKET_SECONDS = 10 * MINUTE


def last_words(records_df: DataFrame) -> DataFrame:
    """Return the value of the latest valid message, by arrival order, per series and second."""
    latest_value = F.max(F.struct(*ARRIVAL_ORDER, "value"))["value"].alias("value")
    latest_df = (
        filter_valid_messages(records_df).groupBy(*READING_KEY).agg(latest_value)
    )
    return latest_df.withColumn("day", utc_day("ts_sec"))


def upsert_messages(store: Table, records_df: DataFrame) -> None:
    """Upsert the latest message for each series and second into the store.

    Only the affected day partitions are rewritten, and only readings in ten-minute buckets that
    contain a message are joined. The upsert is idempotent, so an interrupted run can be retried.
    Messages for minutes that have already been rolled up are quarantined.
    """
    store.recover()
    updates_df = admit(store, materialize(last_words(records_df), "last-words"))
    updates_df = updates_df.withColumnRenamed("value", "sent")
    time_bucket = floor_to_multiple("ts_sec", _BUCKET_SECONDS).alias("stretch")
    # Small enough to broadcast: at most 144 rows per metric and day.
    buckets_df = F.broadcast(
        updates_df.select("metric", time_bucket, F.lit(1).alias("touched")).distinct()
    )

    def merge_updates(stored_df: DataFrame) -> DataFrame:
        merged_value = F.coalesce("sent", "value")
        original_value = F.coalesce("corrected_from", "value")
        flagged_df = stored_df.select("*", time_bucket).join(
            buckets_df, ["metric", "stretch"], "left"
        )
        is_affected = is_reading() & F.col("touched").isNotNull()
        affected_df, unaffected_df = (
            flagged_df.filter(condition).select(stored_df.columns)
            for condition in (is_affected, ~is_affected)
        )
        joined_df = affected_df.join(updates_df, [*READING_KEY, "day"], "full")
        merged_df = joined_df.withColumns(
            {
                "value": merged_value,
                "copies": F.coalesce("copies", F.lit(0)),
                "corrected_from": F.when(
                    original_value != merged_value, original_value
                ),
            }
        )
        return merged_df.drop("sent").unionByName(unaffected_df)

    store.rewrite(store.partitions_of(updates_df), merge_updates)


@named_query
def metric_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after upserting the retained messages, with the action for each reading."""
    store_path = f"{create_scratch_folder(spark, 'upsert')}/store"
    store = run_store_build(spark, landed_paths(spark, data_dir), store_path)
    upsert_messages(store, load_records(spark, data_dir))
    action = (
        F.when(F.col("copies") == 0, "inserted")
        .when(F.col("corrected_from").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return store.read().select(*READING_KEY, "value", action.alias("action"))
