"""Audit data quality defects in the landed tables and their impact on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.aggregates import total
from rackpulse.metrics import CPU_MEM, Thresholds
from rackpulse.operators.pairing import count_rows_per_second, pair_count
from rackpulse.operators.readings import (
    READING_KEY,
    SERIES_KEY,
    load_samples,
    parse_samples,
    parse_timestamps,
)
from rackpulse.sources.samples import load_landed


def count_defects(landed: DataFrame) -> DataFrame:
    """Count rows with each type of defect per metric and server; a row may have several."""
    value = F.col("value")
    raw_value = F.col("value_text")
    checks = {
        "total_rows": F.lit(True),
        "bad_times": F.col("ts_sec").isNull(),
        "missing_values": raw_value.isNull(),
        "bad_values": raw_value.isNotNull() & value.isNull(),
        "out_of_range": (value < 0) | (F.col("metric").isin(*CPU_MEM) & (value > 100)),
        "stray_metrics": ~F.col("claimed_metric").eqNullSafe(F.col("metric")),
    }
    per_timestamp = (
        parse_samples(landed)
        .groupBy(*SERIES_KEY, "time_text")
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
    )
    return per_timestamp.groupBy(*SERIES_KEY).agg(
        *(F.sum(name).alias(name) for name in checks),
        (F.sum("total_rows") - F.count("*")).alias("repeats"),
    )


def find_conflicts(
    samples: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find conflicting values per series and second, and flag those straddling the threshold."""
    per_value = samples.groupBy(*READING_KEY, "value").count()
    per_second = per_value.groupBy(*READING_KEY).agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    threshold = thresholds.by_metric()
    straddles = (F.col("min_value") <= threshold) & (F.col("max_value") > threshold)
    return per_second.filter("distinct_values > 1").withColumn(
        "straddles_threshold", straddles
    )


def audit_pairing(landed: DataFrame) -> DataFrame:
    """Count CPU and memory rows, unmatched rows and joined pairs per server."""
    cpu_rows = F.col("cpu_rows")
    mem_rows = F.col("mem_rows")
    return (
        count_rows_per_second(parse_timestamps(landed))
        .groupBy("server_id")
        .agg(
            F.sum(cpu_rows).alias("cpu_rows"),
            F.sum(mem_rows).alias("mem_rows"),
            total(F.when(mem_rows == 0, cpu_rows)).alias("cpu_unpaired"),
            total(F.when(cpu_rows == 0, mem_rows)).alias("mem_unpaired"),
            F.count_if((cpu_rows > 0) & (mem_rows > 0)).alias("paired_seconds"),
            pair_count().alias("pairs"),
        )
    )


def find_id_variants(landed: DataFrame) -> DataFrame:
    """Find IDs that differ only in case or padding from the most frequent form, ``usual_id``."""
    id_counts = (
        landed.filter(F.col("server_id").isNotNull())
        .groupBy("server_id")
        .agg(F.count("*").alias("variant_rows"))
        .withColumn("folded", F.lower(F.trim("server_id")))
    )
    most_frequent = F.min(
        F.struct((-F.col("variant_rows")).alias("negated"), "server_id")
    )
    canonical_ids = id_counts.groupBy("folded").agg(
        most_frequent["server_id"].alias("usual_id"),
        F.max("variant_rows").alias("usual_rows"),
    )
    return (
        id_counts.join(canonical_ids, "folded")
        .filter("server_id != usual_id")
        .drop("folded")
    )


@named_query
def server_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID variants that split a server's samples and appear as extra servers in the reports."""
    return find_id_variants(load_landed(spark, data_dir))


@named_query
def sample_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of defect in the landed tables per metric and server."""
    return count_defects(load_landed(spark, data_dir))


@named_query
def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting values per series and second, and flag those that could change an alert."""
    return find_conflicts(load_samples(spark, data_dir))


@named_query
def cpu_mem_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per server that the CPU and memory join drops or duplicates."""
    return audit_pairing(load_landed(spark, data_dir, CPU_MEM))
