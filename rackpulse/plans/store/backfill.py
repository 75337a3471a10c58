"""Backfill of the metric store from archived sample files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.clock import utc_day
from rackpulse.functions.parsing import concat_date_time
from rackpulse.operators.messages import unpivot_metrics
from rackpulse.operators.readings import READING_KEY, parse_timestamps
from rackpulse.plans.store.layout import admit, is_reading, open_store, to_store_rows
from rackpulse.plans.store.sample_files import (
    LINE_KEY,
    REJECTED_LINES_SCHEMA,
    file_date,
    parse_lines,
)
from rackpulse.sources.archives import read_archive
from rackpulse.sources.samples import table_path
from rackpulse.sources.scratch import cached, create_scratch_folder
from rackpulse.sources.tables import Table


def extract_archived_samples(parsed_lines: DataFrame) -> DataFrame:
    """Unpivot valid lines into non-null samples, taking the date from each line's file name."""
    time_text = concat_date_time(file_date(), F.col("ts"))
    timestamped = parse_timestamps(
        parsed_lines.filter("status = 'ok'").withColumn("time_text", time_text)
    )
    return unpivot_metrics(timestamped, ["server_id", "ts_sec"]).dropna()


def run_backfill(
    spark: SparkSession, archive_path: str, store_path: str, quarantine_path: str
) -> Table:
    """Upsert archived samples into the store, keeping the maximum value per series and second.

    Other days are left untouched and rejected lines are appended to ``quarantine_path``. The load
    is idempotent and files may be loaded in any order or across runs, so an interrupted load can be
    rerun. Values for minutes that are already summarised go to the store's late-value quarantine.
    """
    store = open_store(spark, store_path)
    store.recover()
    with cached(parse_lines(read_archive(spark, archive_path))) as parsed_lines:
        rejected_lines = parsed_lines.filter("status != 'ok'").select(
            *LINE_KEY, "line_text", "status"
        )
        quarantine = Table(spark, quarantine_path, REJECTED_LINES_SCHEMA, ["status"])
        quarantine.append_missing(rejected_lines, LINE_KEY, ordered_by="file_name")
        samples = admit(
            store,
            extract_archived_samples(parsed_lines).withColumn("day", utc_day("ts_sec")),
        )

        def upsert_samples(stored_rows: DataFrame) -> DataFrame:
            max_aggs = (
                F.max(name).alias(name)
                for name in ("value", "copies", "corrected_from")
            )
            readings = (
                to_store_rows(samples)
                .unionByName(stored_rows.filter(is_reading()), allowMissingColumns=True)
                .groupBy(*READING_KEY, "day")
                .agg(*max_aggs)
            )
            return readings.unionByName(
                stored_rows.filter(~is_reading()), allowMissingColumns=True
            )

        store.rewrite(store.partitions_of(samples), upsert_samples)
    return store


@named_query
def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new store from the archived sample files, taking dates from the file names."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    archive_path = table_path(spark, data_dir, "sample_file_lines")
    store = run_backfill(
        spark, archive_path, f"{scratch_dir}/store", f"{scratch_dir}/quarantine"
    )
    return store.read().select(*READING_KEY, "day", "value")
