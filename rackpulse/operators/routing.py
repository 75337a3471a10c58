"""Topic subscriptions and message routing rules for the two consumers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.metrics import CPU_MEM, NET_DISK, TOPIC
from rackpulse.operators.messages import decode

QUARANTINE = "quarantine"
DROPPED = "dropped"


@dataclass(frozen=True)
class Consumer:
    """A consumer that reads two metric topics and routes records to a landing table per metric."""

    name: str
    metrics: tuple[str, str]
    destination: Callable[[], Column]

    @property
    def topics(self) -> list[str]:
        return [TOPIC[metric] for metric in self.metrics]

    def route(self, records: DataFrame) -> DataFrame:
        """Decode the records from this consumer's topics and add their ``destination``."""
        subscribed_df = records.filter(F.col("topic").isin(self.topics))
        return decode(subscribed_df).withColumn("destination", self.destination())

    def landed_rows(self, records: DataFrame) -> DataFrame:
        """Return the rows that landing ``records`` would append, in the landed read schema."""
        return (
            self.route(records)
            .filter(F.col("destination").isin(*self.metrics))
            .select(
                F.col("destination").alias("metric"),
                F.col("metric").alias("claimed_metric"),
                "server_id",
                F.col("timestamp").alias("time_text"),
                F.col("value").cast("string").alias("value_text"),
            )
        )


def _route_cpu_mem() -> Column:
    metric = F.col("metric")
    return (
        F.when(~F.col("decodes"), QUARANTINE)
        .when(metric.isin(*CPU_MEM), metric)
        .otherwise(DROPPED)
    )


def _route_net_disk() -> Column:
    metric = F.col("metric")
    return (
        F.when(metric.isNull(), QUARANTINE)
        .when(metric == "net", "net")
        .otherwise("disk")
    )


CPU_MEM_CONSUMER = Consumer("cpu_mem", CPU_MEM, _route_cpu_mem)
NET_DISK_CONSUMER = Consumer("net_disk", NET_DISK, _route_net_disk)
CONSUMERS = (CPU_MEM_CONSUMER, NET_DISK_CONSUMER)
