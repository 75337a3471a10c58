"""Readers for the telemetry tables.

Paths ending in ``.parquet`` are read as Parquet, and all others as CSV with a header. A *data
folder* contains tables under their standard names, such as ``cpu_samples.parquet``,
``cpu_samples.csv`` or the ``cpu_samples`` folder landed by a consumer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rackpulse.metrics import METRICS
from rackpulse.sources import schemas
from rackpulse.sources.csv_files import read_csv
from rackpulse.sources.files import HadoopPath

# Wide sample files contain only the time of day. Named queries use this date by default.
WIDE_SAMPLES_DATE = date(2025, 3, 9)


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet or CSV table with the given schema."""
    if is_parquet(path):
        return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)
    return read_csv(spark, path, schema)


def read_landed(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union the landed tables of several metrics without parsing their values.

    ``metric`` identifies the source table; ``claimed_metric`` is the metric declared in the row
    itself. The other columns are ``server_id``, ``time_text`` and ``value_text``.
    """

    def read_metric(metric: str) -> DataFrame:
        schema = schemas.LANDED_SCHEMAS[metric]
        time_col, *other_cols, value_col = schema.names
        claimed_metric_expr = "metric" if "metric" in other_cols else f"'{metric}'"
        return read_table(spark, paths[metric], schema).selectExpr(
            f"'{metric}' AS metric",
            f"{claimed_metric_expr} AS claimed_metric",
            "server_id",
            f"{time_col} AS time_text",
            f"{value_col} AS value_text",
        )

    return reduce(DataFrame.unionByName, map(read_metric, paths))


def table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Resolve the path of a table in a data folder."""
    for suffix in (".parquet", ".csv", ""):
        path = f"{data_dir}/{table_name}{suffix}"
        if HadoopPath(spark, path).exists():
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {table_name}")


def landed_name(metric: str) -> str:
    """Return the name of a metric's landed table in a data folder."""
    return f"{metric}_samples"


def landed_paths(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> dict[str, str]:
    """Map each metric to the path of its landed table in a data folder."""
    return {
        metric: table_path(spark, data_dir, landed_name(metric)) for metric in metrics
    }


def load_landed(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Load the landed tables from a data folder using :func:`read_landed`."""
    return read_landed(spark, landed_paths(spark, data_dir, metrics))


def load_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide sample file from a data folder: one row per time of day and server."""
    return read_table(
        spark, table_path(spark, data_dir, "wide_samples"), schemas.WIDE_SAMPLES_SCHEMA
    )
