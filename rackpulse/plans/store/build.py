"""Full load of the metric store from the landed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.operators.concurrency import run_concurrently
from rackpulse.operators.readings import READING_KEY, parse_samples
from rackpulse.plans.store.layout import open_store, to_store_rows
from rackpulse.sources.csv_files import read_fragments
from rackpulse.sources.samples import is_parquet, landed_paths, read_landed
from rackpulse.sources.schemas import LANDED_SCHEMAS
from rackpulse.sources.scratch import cached, create_scratch_folder
from rackpulse.sources.tables import Table

_RAW_TEXT_COLUMNS = ("time_text", "value_text")
_QUARANTINE_SCHEMA = "metric string, server_id string, time_text string, value_text string, reason string"


def classify_landed_rows(landed_rows: DataFrame) -> DataFrame:
    """Parse and validate rows. Invalid rows keep their raw text and get the first failure ``reason``."""
    reason = (
        F.when(F.col("server_id").isNull(), "no_server")
        .when(F.col("ts_sec").isNull(), "bad_time")
        .when(F.col("value").isNull(), "bad_value")
    )
    raw_text_cols = (
        F.when(reason.isNotNull(), F.col(name)).alias(name)
        for name in _RAW_TEXT_COLUMNS
    )
    return parse_samples(landed_rows).select(
        *READING_KEY, "value", *raw_text_cols, reason.alias("reason")
    )


def run_store_build(
    spark: SparkSession,
    paths_by_metric: Mapping[str, str],
    store_path: str,
    quarantine_path: str | None = None,
) -> Table:
    """Overwrite the store with readings from the landed tables in ``paths_by_metric``.

    If ``quarantine_path`` is set, that table is overwritten with all rejected rows. These include
    the fragments of malformed CSV records, with each line stored in ``value_text``.
    """
    store = open_store(spark, store_path)
    classified_rows = classify_landed_rows(read_landed(spark, paths_by_metric))

    def write_store() -> None:
        store.overwrite(to_store_rows(classified_rows.filter("reason IS NULL")))

    def write_quarantine() -> None:
        rejected_rows = classified_rows.filter("reason IS NOT NULL")
        for metric, path in paths_by_metric.items():
            if not is_parquet(path):
                fragments = read_fragments(spark, path, LANDED_SCHEMAS[metric]).toDF(
                    "value_text"
                )
                fragments = fragments.withColumns(
                    {"metric": F.lit(metric), "reason": F.lit("bad_shape")}
                )
                rejected_rows = rejected_rows.unionByName(
                    fragments, allowMissingColumns=True
                )
        Table(spark, quarantine_path, _QUARANTINE_SCHEMA, ["reason"]).overwrite(
            rejected_rows
        )

    if quarantine_path:
        with cached(classified_rows):
            run_concurrently(spark, write_store, write_quarantine)
    else:
        write_store()
    return store


@named_query
def metric_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the four landed tables into one typed long-format table."""
    scratch_dir = create_scratch_folder(spark, "store")
    paths_by_metric = landed_paths(spark, data_dir)
    store = run_store_build(
        spark, paths_by_metric, f"{scratch_dir}/store", f"{scratch_dir}/quarantine"
    )
    return store.read().select(*READING_KEY, "day", "value", "copies")
