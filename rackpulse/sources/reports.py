"""Write alert reports as CSV and read them back."""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from rackpulse.sources.csv_files import csv_writer, own_csv_reader
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.scratch import cache_until_release

REPORT_ORDER = ("server_id", "win_start")

_PART_FILE_GLOB = "part-*.csv"


@dataclass(frozen=True)
class WrittenReport:
    """A report's rows, including ``win_start``, and its output folder."""

    rows: DataFrame
    path: str

    @property
    def file_schema(self) -> StructType:
        return self.rows.drop("win_start").schema

    def read_back(self, file_name: str = "") -> DataFrame:
        """Read the written report, or a single part file if ``file_name`` is given."""
        return own_csv_reader(self.rows.sparkSession, self.file_schema).load(
            f"{self.path}/{file_name}"
        )

    @cached_property
    def row_count(self) -> int:
        return self.rows.count()

    def preview(self, limit: int = 10) -> list[Row]:
        """Return the first ``limit`` rows in report order, opening only the part files needed."""
        preview_rows: list[Row] = []
        for part_file in fnmatch.filter(
            HadoopPath(self.rows.sparkSession, self.path).names(), _PART_FILE_GLOB
        ):
            preview_rows += self.read_back(part_file).take(limit - len(preview_rows))
            if len(preview_rows) == limit:
                break
        return preview_rows


def write_report(
    sorted_df: DataFrame, path: str, single_file: bool = False
) -> WrittenReport:
    """Write rows already sorted by ``REPORT_ORDER`` to a folder, overwriting any previous report.

    Reading the part files in name order preserves the sort order. Single-file output is opt-in
    because it runs in one task. The rows are cached so that the write and any later actions on
    the result compute them only once.
    """
    HadoopPath(sorted_df.sparkSession, path).check_replaceable(_PART_FILE_GLOB)
    sorted_df = cache_until_release(sorted_df)
    output_df = (
        sorted_df.repartition(1).sortWithinPartitions(*REPORT_ORDER)
        if single_file
        else sorted_df
    )
    csv_writer(output_df.drop("win_start")).mode("overwrite").save(path)
    return WrittenReport(sorted_df, path)
