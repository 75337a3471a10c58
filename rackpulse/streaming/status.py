"""Streaming fleet status: each server's latest readings and reporting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import floor_to_multiple, utc_day
from rackpulse.metrics import Thresholds
from rackpulse.operators.messages import ARRIVAL_ORDER, filter_valid_messages
from rackpulse.operators.readings import SERIES_KEY
from rackpulse.operators.series import split_at_bucket_boundaries, merge_runs
from rackpulse.operators.windows import TimeSpan
from rackpulse.sources.scratch import cached
from rackpulse.sources.tables import Table, mark_withdrawn
from rackpulse.streaming.consumer import StreamConfig, consume, replay

_STATUS_SCHEMA = """
    server_id string, metric string, ts_sec bigint, value double, above_threshold boolean,
    appended_at timestamp, topic string, partition_id bigint, msg_offset bigint
"""
_SESSION_COLUMNS = ("server_id", "session_start", "session_end", "messages")
_SESSIONS_SCHEMA = """
    server_id string, session_start bigint, session_end bigint, messages bigint,
    withdrawn boolean, end_day date
"""


def get_latest_per_series(messages: DataFrame) -> DataFrame:
    """Return the latest message per series by event time, breaking ties by latest arrival."""
    latest = F.max(F.struct("ts_sec", *ARRIVAL_ORDER, "value")).alias("newest")
    return messages.groupBy(*SERIES_KEY).agg(latest).select(*SERIES_KEY, "newest.*")


def run_latest_readings(
    spark: SparkSession,
    subscription: StreamConfig,
    output: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Upsert the latest reading per server and metric into the status table at ``output``.

    A correction overwrites the stored value; a late sample with an earlier event time does not.
    """
    table = Table(spark, output, _STATUS_SCHEMA, ["metric"])

    def process_batch(records: DataFrame, batch_name: str) -> None:
        delta = get_latest_per_series(filter_valid_messages(records))

        def merge(existing: DataFrame) -> DataFrame:
            latest = get_latest_per_series(
                delta.unionByName(existing.select(*delta.columns))
            )
            return latest.withColumn(
                "above_threshold", F.col("value") > thresholds.by_metric()
            )

        with cached(delta):
            table.rewrite(table.partitions_of(delta), merge, batch_name)

    consume(spark, subscription, process_batch)
    return table.read().drop(*ARRIVAL_ORDER)


def reporting_slots(messages: DataFrame, max_gap: int) -> DataFrame:
    """Compute ``start``, ``end`` and the message count per server and time slot.

    Slots are sized so that no gap within a slot can exceed ``max_gap``.
    """
    slots = messages.groupBy(
        "server_id", floor_to_multiple("ts_sec", max_gap + 1).alias("slot")
    ).agg(
        F.min("ts_sec").alias("start"),
        F.max("ts_sec").alias("end"),
        F.count("*").alias("messages"),
    )
    return slots.drop("slot")


def extend_sessions(
    sessions: DataFrame, slots: DataFrame, min_start: int, max_gap: int
) -> DataFrame:
    """Merge ``slots`` into the existing sessions. No slot may start before ``min_start``."""
    segments = split_at_bucket_boundaries(
        sessions.select(*_SESSION_COLUMNS).toDF(*slots.columns), min_start
    )
    counted_segments = segments.withColumn(
        "messages", F.expr("if(part = 0, messages, 0)")
    ).drop("part")
    message_count = F.sum("messages").alias("messages")
    return merge_runs(
        slots.union(counted_segments), ["server_id"], [message_count], max_gap
    ).toDF(*_SESSION_COLUMNS)


def run_server_sessions(
    spark: SparkSession, subscription: StreamConfig, output: str, max_gap: int = 30
) -> DataFrame:
    """Incrementally sessionize each server's messages into the table at ``output``.

    New messages extend a session, and late messages may merge two. Sessions are partitioned by end
    date, so those that ended before a batch's time range can be pruned. Rows that were merged into
    another session or moved to a later partition are flagged as ``withdrawn``.
    """
    table = Table(spark, output, _SESSIONS_SCHEMA, ["end_day"])
    subscription.check_continues(table)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        def merge(existing: DataFrame) -> DataFrame:
            valid_sessions = existing.filter(~F.col("withdrawn"))
            sessions = extend_sessions(valid_sessions, slots, span.earliest, max_gap)
            updated_sessions = sessions.withColumn("end_day", utc_day("session_end"))
            return mark_withdrawn(
                valid_sessions,
                updated_sessions,
                ["server_id", "session_start", "end_day"],
            )

        with cached(reporting_slots(filter_valid_messages(records), max_gap)) as slots:
            span = TimeSpan.of(slots, "start", "end")
            if not span.is_empty:
                partition_filter = F.col("end_day") >= utc_day(
                    F.lit(span.earliest - max_gap)
                )
                table.rewrite(partition_filter, merge, batch_name)

    consume(spark, subscription, process_batch)
    return table.read().filter(~F.col("withdrawn")).select(*_SESSION_COLUMNS)


@named_query
def latest_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per server and metric, and whether it exceeds its threshold."""
    return run_latest_readings(spark, *replay(spark, data_dir))


@named_query
def server_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's reporting sessions; gaps between them indicate outages or restarts."""
    return run_server_sessions(spark, *replay(spark, data_dir))
