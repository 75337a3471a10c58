"""Parsing of archived wide-format sample files, handling varying column order and malformed lines.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.catalog import named_query
from rackpulse.functions.csv_cells import split_csv_line, unquote
from rackpulse.functions.parsing import (
    parse_decimal,
    finite_or_null,
    with_columns_evaluated_once,
)
from rackpulse.metrics import WIDE_COLUMN
from rackpulse.sources.archives import read_archive
from rackpulse.sources.samples import table_path
from rackpulse.sources.schemas import WIDE_SAMPLES_SCHEMA
from rackpulse.sources.scratch import cached, materialize, create_scratch_folder
from rackpulse.sources.splits import ensure_parallelism
from rackpulse.sources.tables import Table

LINE_KEY = ("file_name", "line_no")
REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line_text string, status string"
)

_VALID_LINES_SCHEMA = """
    file_name string, line_no bigint, ts string, server_id string, cpu_pct double, mem_pct double,
    net_in double, disk_io double, file_date string
"""


def file_date() -> Column:
    """Extract the sample date from the ``yyyy-MM-dd`` prefix of the file name."""
    return F.left("file_name", F.lit(10))


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header (its first line) with the ``positions`` of the sample columns.

    ``positions`` is null unless the header contains each sample column exactly once.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("line_text", "line_no").alias("header_text"),
    )
    header_names = F.col("names")
    required_names = F.lit(WIDE_SAMPLES_SCHEMA.names)
    expected_remaining = F.size(header_names) - 1
    is_valid = F.forall(
        required_names,
        lambda name: F.size(F.array_remove(header_names, name)) == expected_remaining,
    )
    positions = F.transform(
        required_names,
        lambda name: F.array_position(header_names, name).cast("int") - 1,
    )
    return (
        first_lines.withColumn(
            "names", F.transform(split_csv_line(F.col("header_text")), unquote)
        )
        .withColumns(
            {
                "cell_count": F.size(header_names),
                "positions": F.when(is_valid, positions),
            }
        )
        .drop("names")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header and assign it a validation ``status``.

    Lines with status 'ok' have their sample columns populated; the rest keep ``line_text`` instead.
    """
    # Materialize the headers so that Spark knows their size and broadcasts them only when small.
    # Otherwise they are shuffled, and AQE splits the skewed partitions of very long files.
    headers = materialize(file_headers(lines), "file-headers")
    text, cells = F.col("line_text"), F.col("cells")
    data_lines = (
        ensure_parallelism(lines)
        .join(headers, "file_name")
        .filter("line_no != header_no")
    )
    status = (
        F.when(F.col("positions").isNull(), "bad_header")
        .when(text == F.col("header_text"), "repeated_header")
        .when(cells.isNull() | (F.size(cells) != F.col("cell_count")), "bad_shape")
        .otherwise("ok")
    )
    split_lines = with_columns_evaluated_once(
        data_lines.filter(text != ""), cells=split_csv_line(text)
    )
    validated = split_lines.withColumn("status", status)
    is_ok = F.col("status") == "ok"

    def extract_cell(index: int) -> Column:
        return F.when(is_ok, unquote(F.get(cells, F.col("positions")[index])))

    raw_samples = validated.withColumns(
        {name: extract_cell(i) for i, name in enumerate(WIDE_SAMPLES_SCHEMA.names)}
    )
    metric_cols = WIDE_COLUMN.values()
    return (
        raw_samples.withColumns(
            {name: parse_decimal(F.col(name)) for name in metric_cols}
        )
        .withColumns({name: finite_or_null(F.col(name)) for name in metric_cols})
        .select(
            *LINE_KEY,
            "status",
            *WIDE_SAMPLES_SCHEMA.names,
            F.when(~is_ok, text).alias("line_text"),
        )
    )


def run_sample_file_load(
    spark: SparkSession, archive_path: str, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir/samples`` with valid rows and ``output_dir/quarantine`` with the rest.

    Returns the union of both tables, without the raw text of the rejected lines.
    """
    samples = Table(spark, f"{output_dir}/samples", _VALID_LINES_SCHEMA, ["file_date"])
    quarantine = Table(
        spark, f"{output_dir}/quarantine", REJECTED_LINES_SCHEMA, ["status"]
    )
    with cached(parse_lines(read_archive(spark, archive_path))) as parsed_lines:
        samples.overwrite(
            parsed_lines.filter("status = 'ok'").withColumn("file_date", file_date())
        )
        quarantine.overwrite(parsed_lines.filter("status != 'ok'"))
    valid_rows = samples.read().selectExpr(
        *LINE_KEY, "'ok' AS status", *WIDE_SAMPLES_SCHEMA.names
    )
    return valid_rows.unionByName(
        quarantine.read().drop("line_text"), allowMissingColumns=True
    )


@named_query
def sample_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived CSV lines into typed rows using each file's header, flagging malformed lines."""
    archive_path = table_path(spark, data_dir, "sample_file_lines")
    return run_sample_file_load(
        spark, archive_path, create_scratch_folder(spark, "sample-files")
    )
