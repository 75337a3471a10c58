"""Find records lost or duplicated between a sample file, the topics and the landed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import timestamp_string_between
from rackpulse.functions.parsing import concat_date_time
from rackpulse.metrics import METRICS
from rackpulse.operators.bitmaps import bit_mask, word_start
from rackpulse.operators.messages import filter_valid_messages
from rackpulse.operators.readings import READING_KEY, SERIES_KEY, parse_timestamps
from rackpulse.operators.windows import TimeSpan
from rackpulse.sources.samples import WIDE_SAMPLES_DATE, load_landed, load_wide_samples
from rackpulse.sources.schemas import RECORD_KEY
from rackpulse.sources.scratch import materialize
from rackpulse.sources.topics import load_records


def reconcile(wide_samples: DataFrame, landed: DataFrame, run_date: date) -> DataFrame:
    """Count a day's sent, landed, lost and surplus rows per metric and server, matching by second.

    Every wide row should land once in each table. One row per server and second holds all five
    counts, which avoids unpivoting or joining the wide file.
    """
    day = run_date.isoformat()
    time_text = concat_date_time(F.lit(day), F.col("ts")).alias("time_text")
    sent = wide_samples.select(F.lit("sent").alias("metric"), "server_id", time_text)
    received = landed.filter(F.col("time_text").startswith(day)).select(*sent.columns)
    counts_per_second = (
        parse_timestamps(sent.union(received))
        .filter("server_id IS NOT NULL AND ts_sec IS NOT NULL")
        .groupBy("server_id", "ts_sec")
        .agg(
            *(
                F.count_if(F.col("metric") == name).alias(name)
                for name in ("sent", *METRICS)
            )
        )
    )

    def summarise_metric(metric: str) -> Column:
        count_diff = F.col("sent") - F.col(metric)
        return F.struct(
            F.lit(metric).alias("metric"),
            "server_id",
            F.sum("sent").alias("sent"),
            F.sum(metric).alias("landed"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("lost"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )

    summaries = counts_per_second.groupBy("server_id").agg(
        F.array(*map(summarise_metric, METRICS)).alias("balances")
    )
    return summaries.select(F.inline("balances")).filter("sent > 0 OR landed > 0")


def find_unlanded_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Return valid records that have no landed row with the same metric, server and timestamp.

    Topics retain only recent messages, so only that time range of the landed tables is read. It is
    encoded as a bitmap with one bit per second, which greatly shrinks that side of the join.
    """
    columns = [*RECORD_KEY, *READING_KEY, "value"]
    messages = materialize(filter_valid_messages(records).select(*columns), "messages")
    span = TimeSpan.of(messages)
    if span.is_empty:
        return messages
    word = word_start("ts_sec").alias("word")
    bits = F.bit_or(bit_mask("ts_sec")).alias("bits")
    recent_landed = landed.filter(
        timestamp_string_between(F.col("time_text"), span.earliest, span.latest)
    )
    landed_bitmaps = (
        parse_timestamps(recent_landed).groupBy(*SERIES_KEY, word).agg(bits)
    )
    # Materializing both sides of the join lets AQE split a high-volume server's skewed partition.
    joined = messages.select("*", word).join(
        materialize(landed_bitmaps, "landed-seconds"), [*SERIES_KEY, "word"], "left"
    )
    is_missing = F.coalesce(F.col("bits").bitwiseAND(bit_mask("ts_sec")), F.lit(0)) == 0
    return joined.filter(is_missing).select(*columns).distinct()


@named_query
def delivery_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = WIDE_SAMPLES_DATE
) -> DataFrame:
    """Count the rows lost or duplicated between a day's sample file and the landed tables."""
    return reconcile(
        load_wide_samples(spark, data_dir), load_landed(spark, data_dir), run_date
    )


@named_query
def unlanded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained messages that are missing from the landed tables, for replay."""
    return find_unlanded_records(
        load_records(spark, data_dir), load_landed(spark, data_dir)
    )
