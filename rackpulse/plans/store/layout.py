"""Schema and helpers for the table shared by all store jobs, partitioned by metric and day.

Each row is either a reading or, after retention, a summary of one minute's readings:

* ``copies``: the number of landed rows or file lines for the reading; 0 if it came only by message;
* ``corrected_from``: the originally stored value, if a message has since changed it;
* ``summarised``: null for a reading. For a summary, its reading count; ``ts_sec`` is then the
  minute's start, ``value`` the mean, and ``min_value`` and ``max_value`` the extremes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.functions.clock import MINUTE, floor_to_multiple, utc_day
from rackpulse.functions.parsing import with_columns_evaluated_once
from rackpulse.operators.readings import READING_KEY, SERIES_KEY
from rackpulse.sources.scratch import materialize
from rackpulse.sources.tables import Table

_STORE_SCHEMA = """
    metric string, server_id string, ts_sec bigint, day date, value double, copies bigint,
    corrected_from double, summarised bigint, min_value double, max_value double
"""
_LATE_VALUES_SCHEMA = (
    "metric string, server_id string, ts_sec bigint, value double, day date"
)


def open_store(spark: SparkSession, path: str) -> Table:
    sort_cols = ["server_id", "ts_sec"]
    return Table(
        spark,
        path,
        _STORE_SCHEMA,
        ["metric", "day"],
        sort_by=sort_cols,
        compression="zstd",
    )


def is_reading() -> Column:
    return F.col("summarised").isNull()


def load_stored_readings(store: Table) -> DataFrame:
    """Load the store's readings for use in any analysis that takes readings or samples."""
    return store.read().filter(is_reading()).select(*READING_KEY, "value")


def to_store_rows(samples: DataFrame) -> DataFrame:
    """Deduplicate valid samples into store rows, with the maximum value and sample count per key.

    Sorting within partitions halves the compressed size of the readings in later shuffles.
    """
    readings = samples.groupBy(*READING_KEY).agg(
        F.max("value").alias("value"), F.count("*").alias("copies")
    )
    # Catalyst eliminates a sort followed by a shuffle unless there is a generator between them.
    return with_columns_evaluated_once(
        readings.sortWithinPartitions(*READING_KEY), day=utc_day("ts_sec")
    )


def open_late_value_quarantine(store: Table) -> Table:
    """Open the quarantine table for values that arrived after retention summarised their minute."""
    return Table(
        store.spark,
        f"{store.folder.path}/_refused/values",
        _LATE_VALUES_SCHEMA,
        ["day"],
    )


def admit(store: Table, incoming: DataFrame) -> DataFrame:
    """Quarantine late values for minutes that are already summarised and return the rest.

    ``incoming`` must have a ``day`` column. Summaries are never updated, because a new late value
    cannot be distinguished from a duplicate of one that was already aggregated.
    """
    summaries = store.read().filter(store.partitions_of(incoming) & ~is_reading())
    if summaries.isEmpty():
        return incoming
    join_keys = [*SERIES_KEY, "minute"]
    summarised_minutes = summaries.select(*SERIES_KEY, F.col("ts_sec").alias("minute"))
    bucketed = incoming.withColumn("minute", floor_to_multiple("ts_sec", MINUTE))
    quarantine = open_late_value_quarantine(store)
    late_values = bucketed.join(summarised_minutes, join_keys, "left_semi").select(
        *quarantine.schema.names
    )
    quarantine.append_missing(late_values, [*READING_KEY, "value"], ordered_by="ts_sec")
    return materialize(
        bucketed.join(summarised_minutes, join_keys, "left_anti").drop("minute"),
        "admitted",
    )
