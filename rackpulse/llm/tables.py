"""Read corpus tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rackpulse.sources.samples import table_path
from rackpulse.sources.splits import ensure_parallelism

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def prepare_for_python_udfs(df: DataFrame) -> DataFrame:
    """Prepare a newly read DataFrame for expensive UDFs: use all cores and small Arrow batches.

    Spark's default batch of 10,000 rows uses too much memory when each row is a document.
    A batch byte limit already set on the session is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return ensure_parallelism(df)
