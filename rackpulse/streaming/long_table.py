"""Ingest all topics into one typed table, deduplicating retries and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import utc_day
from rackpulse.operators.messages import validate_records
from rackpulse.operators.readings import READING_KEY
from rackpulse.sources.schemas import RECORD_KEY
from rackpulse.sources.scratch import cached
from rackpulse.sources.tables import Table
from rackpulse.streaming.consumer import (
    StreamConfig,
    consume,
    replay,
    write_batch_folder,
)

_VALUES_SCHEMA = (
    "metric string, server_id string, ts_sec bigint, value double, day date"
)


def run_long_table(
    spark: SparkSession, subscription: StreamConfig, output: str
) -> DataFrame:
    """Append readings to ``output/values``, deduplicated by series, second and value.

    Each batch is deduplicated against the table itself, so duplicates are dropped no matter how
    late they arrive. Invalid records go to ``output/quarantine`` with their rejection reason.
    """
    table = Table(spark, f"{output}/values", _VALUES_SCHEMA, ["metric", "day"])
    dedup_key = [*READING_KEY, "value"]

    def process_batch(records: DataFrame, batch_name: str) -> None:
        error_details = F.when(
            F.col("reason").isNotNull(), F.struct(*RECORD_KEY, "reason", "payload")
        )
        with cached(
            validate_records(records).select(*dedup_key, error_details.alias("fault"))
        ) as validated:
            valid_records = validated.filter("fault IS NULL").select(
                *dedup_key, utc_day("ts_sec").alias("day")
            )
            table.append_missing(valid_records, dedup_key, ordered_by="ts_sec")
            invalid_records = validated.filter("fault IS NOT NULL").select("fault.*")
            write_batch_folder(invalid_records, f"{output}/quarantine", batch_name)

    consume(spark, subscription, process_batch)
    return table.read()


@named_query
def metric_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid messages as typed rows, deduplicated by series, second and value."""
    return run_long_table(spark, *replay(spark, data_dir))
