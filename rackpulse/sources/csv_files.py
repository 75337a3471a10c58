"""Read and write CSV with a header, preserving padding, quotes, line breaks and empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rackpulse.functions.parsing import parse_decimal
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.schemas import text_schema

# By default Spark reads "" as null, like an empty field, and drops NUL characters next to quotes.
# Setting nullValue and charToEscapeQuoteEscaping to a Unicode noncharacter preserves all real text.
_SENTINEL_CHAR = "\ufdd0"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
}
_FRAGMENT_COLUMN = "_fragment"

BATCH_FOLDER_PREFIX = "batch="


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header, RFC 4180 quoting and no whitespace trimming."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def own_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for :func:`csv_writer` output. Multiline mode makes files unsplittable."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_CSV_OPTIONS, nullValue=_SENTINEL_CHAR, multiLine=True, lineSep="\n")
        .option("recursiveFileLookup", True)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a CSV file or folder; malformed numbers become null.

    Tables landed by the consumers have bounded file sizes and a known layout. Other files can be
    arbitrarily large, so they are split at line boundaries and columns are matched by header name.
    Quoted line breaks would create spurious rows in that mode, so those lines are filtered out and
    returned by :func:`read_fragments` instead.
    """
    if HadoopPath(spark, path).holds_only(f"{BATCH_FOLDER_PREFIX}*"):
        raw_df = own_csv_reader(spark, text_schema(*schema.names)).load(path)
    else:
        raw_df = _read_lines(spark, path, schema).filter(
            F.col(_FRAGMENT_COLUMN).isNull()
        )
    numeric_cols = {
        field.name: parse_decimal(F.col(field.name), field.dataType.simpleString())
        for field in schema
        if field.dataType != StringType()
    }
    return raw_df.select(*schema.names).withColumns(numeric_cols)


def read_fragments(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return each ``line`` :func:`read_csv` skips for unbalanced quotes and a wrong field count."""
    if HadoopPath(spark, path).holds_only(f"{BATCH_FOLDER_PREFIX}*"):
        return spark.createDataFrame([], "line string")
    return (
        _read_lines(spark, path, schema)
        .select(F.col(_FRAGMENT_COLUMN).alias("line"))
        .dropna()
    )


def _read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns or schema.names
    missing_cols = [name for name in schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=_SENTINEL_CHAR, enforceSchema=False
    )
    lines_df = reader.csv(
        path,
        text_schema(*header, _FRAGMENT_COLUMN),
        columnNameOfCorruptRecord=_FRAGMENT_COLUMN,
    )
    # Prevent column pruning: Spark checks a line's field count only if every column is referenced.
    corrupt_record = F.element_at(F.array("*"), -1)
    has_unbalanced_quotes = F.regexp_count(corrupt_record, F.lit('"')) % 2 == 1
    return lines_df.withColumn(
        _FRAGMENT_COLUMN, F.when(has_unbalanced_quotes, corrupt_record)
    )
