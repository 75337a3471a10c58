"""Read archived sample files as numbered lines: ``file_name``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.sources.samples import is_parquet, read_table
from rackpulse.sources.schemas import SAMPLE_FILE_LINES_SCHEMA
from rackpulse.sources.scratch import materialize

_SPLIT_KEY = ["file_name", "split_start"]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the files in ``path/<yyyy-MM-dd>/`` or a Parquet table of lines.

    A large file is read in multiple input splits. Each task numbers its own lines, and the numbers
    are then offset by the line count of the preceding splits.
    """
    if is_parquet(path):
        return read_table(spark, path, SAMPLE_FILE_LINES_SCHEMA)
    raw_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.substring_index("_metadata.file_path", "/", -2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("counter"),
        F.col("value").alias("line_text"),
    )
    # Materialize so that both sides of the join below see the same counter values.
    raw_df = materialize(raw_df, "archive-lines")
    split_stats_df = raw_df.groupBy(*_SPLIT_KEY).agg(
        F.max("counter").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *_SPLIT_KEY, (cumulative_lines - F.col("last")).alias("shift")
    )
    line_no = (F.col("counter") + F.col("shift")).alias("line_no")
    return raw_df.join(offsets_df, _SPLIT_KEY).select("file_name", line_no, "line_text")
