"""Topic throughput monitoring: message volume, payload size and decoding failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import HOUR, MINUTE, floor_to_multiple
from rackpulse.operators.messages import decode
from rackpulse.sources.scratch import cached
from rackpulse.streaming.consumer import StreamConfig, consume, replay
from rackpulse.streaming.live_tables import LiveTable

_TRAFFIC_KEY = ("topic", "partition_id", "minute_start")
_TRAFFIC_SCHEMA = """
    topic string, partition_id bigint, minute_start bigint, deliveries bigint,
    payload_bytes bigint, largest_payload bigint, undecodable bigint, hour_start bigint
"""


def compute_traffic_per_minute(records: DataFrame) -> DataFrame:
    """Aggregate traffic per topic partition and arrival minute, including redeliveries."""
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")
    deliveries = decode(records).withColumns(
        {
            "minute_start": floor_to_multiple(F.unix_seconds("appended_at"), MINUTE),
            "deliveries": F.lit(1),
            "payload_bytes": payload_size,
            "largest_payload": payload_size,
            "undecodable": (~F.col("decodes")).cast("long"),
        }
    )
    return _aggregate_traffic(deliveries)


def run_topic_throughput(
    spark: SparkSession, subscription: StreamConfig, output: str
) -> DataFrame:
    """Upsert traffic totals per topic partition and minute into the live table at ``output``."""
    table = LiveTable(spark, output, _TRAFFIC_SCHEMA, _TRAFFIC_KEY)
    subscription.check_continues(table)

    def process_batch(records: DataFrame, batch_name: str) -> None:
        with cached(compute_traffic_per_minute(records)) as delta:
            batch_hours = delta.agg(F.collect_set("hour_start")).first()[0]
            existing = table.begin(batch_name).filter(
                F.col("hour_start").isin(batch_hours)
            )
            batch_keys = delta.select(F.struct(*_TRAFFIC_KEY).alias("touched"))
            matched = existing.join(
                batch_keys, F.struct(*_TRAFFIC_KEY) == F.col("touched"), "left_semi"
            )
            table.write(_aggregate_traffic(delta.unionByName(matched)), batch_name)

    consume(spark, subscription, process_batch)
    return table.read().drop("hour_start")


def _aggregate_traffic(traffic: DataFrame) -> DataFrame:
    totals = traffic.groupBy(*_TRAFFIC_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("deliveries", "payload_bytes", "undecodable")
        ),
        F.max("largest_payload").alias("largest_payload"),
    )
    return totals.withColumn("hour_start", floor_to_multiple("minute_start", HOUR))


@named_query
def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, bytes and undecodable payloads per topic partition and minute."""
    return run_topic_throughput(spark, *replay(spark, data_dir))
