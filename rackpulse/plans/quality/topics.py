"""Audit the topics for invalid records, misrouting, late messages and offset gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.operators.bitmaps import bit_mask, word_start
from rackpulse.operators.messages import (
    decode,
    delay_seconds,
    filter_valid_messages,
    validate_records,
)
from rackpulse.operators.readings import SERIES_KEY
from rackpulse.operators.routing import CONSUMERS
from rackpulse.operators.series import with_next_position
from rackpulse.sources.schemas import RECORD_KEY
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.tables import Table
from rackpulse.sources.topics import load_records

WATERMARK_DELAYS = (5, 10, 30, 60, 300, 900, 3600)

_QUARANTINE_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, reason string, payload string"
_PARTITION_KEY = ("topic", "partition_id")
_OFFSETS_PER_BUCKET = 1 << 22


def open_quarantine(spark: SparkSession, path: str) -> Table:
    """Open a table of invalid records and their payloads, partitioned by rejection reason."""
    return Table(spark, path, _QUARANTINE_SCHEMA, ["reason"])


def run_message_quarantine(records: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the quarantine table at ``output_path`` with the deduplicated invalid records."""
    table = open_quarantine(records.sparkSession, output_path)
    invalid_records = validate_records(records).filter(F.col("reason").isNotNull())
    table.overwrite(invalid_records.select(*table.schema.names).distinct())
    return table.read()


def audit_routing(records: DataFrame) -> DataFrame:
    """Count deliveries per topic, metric and destination, with their share of the topic total."""
    by_consumer = [
        F.when(F.col("topic").isin(consumer.topics), consumer.destination())
        for consumer in CONSUMERS
    ]
    destination = F.coalesce(*by_consumer, F.lit("unread")).alias("destination")
    routes = decode(records).groupBy("topic", "metric", destination)
    counts = materialize(routes.agg(F.count("*").alias("messages")), "routes")
    with_totals = counts.join(
        counts.groupBy("topic").agg(F.sum("messages").alias("count")), "topic"
    )
    return with_totals.withColumn(
        "topic_share", F.col("messages") / F.col("count")
    ).drop("count")


def measure_lateness(
    records: DataFrame, watermark_delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Count late messages and affected servers per metric and candidate watermark delay."""
    delays = filter_valid_messages(records).select(
        *RECORD_KEY, *SERIES_KEY, delay_seconds().alias("delay")
    )
    late_counts = F.array(
        *(F.count_if(F.col("delay") > threshold) for threshold in watermark_delays)
    )
    per_server = (
        delays.distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("sent"),
            F.max("delay").alias("delay"),
            late_counts.alias("late"),
        )
    )
    by_watermark = F.explode(
        F.map_from_arrays(F.lit(list(watermark_delays)), "late")
    ).alias("wait_seconds", "late")
    return (
        per_server.select("metric", "sent", "delay", by_watermark)
        .groupBy("metric", "wait_seconds")
        .agg(
            F.sum("sent").alias("messages"),
            F.sum("late").alias("late_messages"),
            (F.sum("late") / F.sum("sent")).alias("late_share"),
            F.count_if(F.col("late") > 0).alias("late_servers"),
            F.max("delay").alias("max_delay"),
        )
    )


def audit_offsets(
    records: DataFrame, bucket_size: int = _OFFSETS_PER_BUCKET
) -> DataFrame:
    """Count redeliveries and offset gaps in each topic partition.

    Offsets are packed into 64-bit bitmap words. A gap is then either a run of zeros between set
    bits within a word, or the range between a word's last offset and the next word's first.
    """
    words = records.groupBy(
        *_PARTITION_KEY, word_start("msg_offset").alias("word")
    ).agg(
        F.count("*").alias("deliveries"),
        F.bit_or(bit_mask("msg_offset")).alias("bits"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    zero_runs = F.regexp_extract_all(F.bin("bits"), F.lit("(0+)1"))
    gaps_in_word = F.transform(zero_runs, lambda zeros: F.length(zeros).cast("long"))
    gap_to_next_word = F.col("next_first") - F.col("last") - 1
    gaps = F.filter(
        F.array_append(gaps_in_word, gap_to_next_word), lambda length: length > 0
    )
    record_count = F.sum(F.bit_count("bits"))
    return (
        with_next_position(words.drop("word"), _PARTITION_KEY, "first", bucket_size)
        .withColumn("holes", gaps)
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            record_count.alias("records"),
            (F.sum("deliveries") - record_count).alias("redelivered"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            total(F.size("holes")).alias("holes"),
            (F.max("last") - F.min("first") - record_count + 1).alias(
                "missing_offsets"
            ),
            F.coalesce(F.max(F.array_max("holes")), F.lit(0)).alias("largest_hole"),
        )
    )


@named_query
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that fails message schema validation, with its first rejection reason."""
    output_path = f"{create_scratch_folder(spark, 'faults')}/quarantine"
    return run_message_quarantine(load_records(spark, data_dir), output_path)


@named_query
def message_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where consumers route each message type, to expose silent drops and misrouting."""
    return audit_routing(load_records(spark, data_dir))


@named_query
def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness to help choose a watermark delay for streaming reports."""
    return measure_lateness(load_records(spark, data_dir))


@named_query
def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped and redelivered records in each topic partition."""
    return audit_offsets(load_records(spark, data_dir))
