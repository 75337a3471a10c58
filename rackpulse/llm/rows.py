"""Helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.llm.hashing import hash_columns


def pack(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so they cannot collide with working columns."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_with_results(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    names = packed.schema["row"].dataType.names
    input_cols = (
        F.col("row")[name].alias(name)
        for name in names
        if name.lower() not in result_cols
    )
    return packed.select(*input_cols, *result_cols)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even if ``doc_id`` is null or reused."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_documents_by_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly one document per distinct :func:`document_key` in ``keys.key``.

    Ties between rows with the same key are broken by a hash of the non-text columns, so the result
    is deterministic across runs.
    """
    metadata = F.col("row").dropFields("text")
    candidates = pack(documents, key=document_key())
    deduplicated = candidates.groupBy("key").agg(
        F.min_by("row", hash_columns(metadata)).alias("row")
    )
    # A semi join would be pushed below the aggregation, which would shuffle every duplicate row.
    return unpack_with_results(deduplicated.join(keys.select("key").distinct(), "key"))
