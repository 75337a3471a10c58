"""Incremental exact deduplication against all previously ingested documents.

The index is a Parquet table with one row per distinct text, bucketed and sorted by SHA-256. A new
batch is reduced to its distinct digests and sort-merge joined against the buckets, so only the
batch is shuffled, regardless of index size. New digests are then appended.

Texts are equal if they are identical after lowercasing A-Z; null text is treated as empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.rows import document_key, select_documents_by_key
from rackpulse.llm.tables import read_table
from rackpulse.llm.text import ascii_lower, null_to_empty
from rackpulse.sources.files import HadoopPath
from rackpulse.sources.scratch import materialize, create_scratch_folder
from rackpulse.sources.splits import ensure_parallelism
from rackpulse.sources.tables import unique_attempt_option

_LAYOUT_PREFIX = "buckets-"


class DigestIndex:
    """Index of text digests that persists across sessions. Supports one writer at a time.

    The number of buckets is fixed when the index is created and defaults to the session's number
    of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        root = HadoopPath(spark, path)
        root.check_replaceable(f"{_LAYOUT_PREFIX}*")
        layout_dirs = [name for name in root.names() if name.startswith(_LAYOUT_PREFIX)]
        stored_buckets = (
            int(layout_dirs[0].removeprefix(_LAYOUT_PREFIX)) if layout_dirs else None
        )
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"the index at {path} has {stored_buckets} buckets, not {buckets}"
            )
        self.buckets = (
            stored_buckets
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._folder = root / f"{_LAYOUT_PREFIX}{self.buckets}"
        self._folder.make_folder()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Open the index at ``path``, raising if it is missing so a typo cannot create one."""
        if not HadoopPath(spark, path).names():
            raise FileNotFoundError(f"there is no digest index at {path}")
        return cls(spark, path)

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index that is deleted when the application ends."""
        return cls(spark, create_scratch_folder(spark, "digest-index"))

    def entries(self) -> DataFrame:
        """Return a snapshot of each ``digest`` with its ``keep_id`` and originating ``batch``."""
        with self._table() as table_name:
            return self.spark.table(table_name).select("*")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return df.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def admit(self, documents_df: DataFrame, batch: str) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        The result has ``doc_id``, ``keep_id``, the ``group_size`` within this batch, ``kept`` and
        ``text_sha256``. If an earlier batch contained the text, its document is kept; otherwise the
        largest ``doc_id`` is. Rerunning a batch under the same name, e.g. after a crash, is
        idempotent: it appends only the missing digests and returns the same results.

        Null ids have the lowest priority. Rows with the same id and text get the same result.
        Other columns are ignored, and an empty batch is a no-op.
        """
        return self._verdicts(documents_df, batch).select(
            F.col("key.doc_id").alias("doc_id"),
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(self, documents_df: DataFrame, batch: str) -> DataFrame:
        """Like :meth:`admit`, but return exactly one row, with all columns, for each new text."""
        retained_df = self._verdicts(documents_df, batch).filter("kept")
        return select_documents_by_key(
            documents_df, retained_df.groupBy("digest").agg(F.max("key").alias("key"))
        )

    def compact_to(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy with one file per bucket. Increase ``buckets`` if they are large.

        Every batch adds a file to each bucket, so compact periodically and switch to the copy.
        The source index is not modified, and rerunning an interrupted compaction resumes it.
        """
        target_index = DigestIndex(self.spark, path, buckets or self.buckets)
        target_index._append(target_index.unseen(self.entries()))
        return target_index

    def _verdicts(self, documents_df: DataFrame, batch: str) -> DataFrame:
        digest = F.unhex(F.sha2(ascii_lower(null_to_empty("text")), 256))
        digests_df = documents_df.select(
            document_key().alias("key"), digest.alias("digest")
        )
        digests_df = materialize(digests_df, "digests")
        groups_df = digests_df.groupBy("digest").agg(
            F.max("key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize so the optimizer does not push the anti-join below the aggregation.
        groups_df = materialize(groups_df, "distinct-digests")
        self._append(self.unseen(groups_df).select("digest", "keep_id", F.lit(batch)))

        # Materializing this lets AQE split join partitions skewed by a heavily duplicated text.
        canonical_df = groups_df.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        is_kept = (F.col("batch") == batch) & F.col("key.doc_id").eqNullSafe(
            F.col("keep_id")
        )
        return digests_df.join(
            materialize(canonical_df, "owners"), "digest"
        ).withColumn("kept", is_kept)

    def _append(self, entries_df: DataFrame) -> None:
        with self._table() as table_name:
            # Repartition to match the bucketing, so a batch adds at most one file per bucket.
            entries_df.repartition(self.buckets, "digest").write.insertInto(table_name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = self._folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        option_key, attempt_id = unique_attempt_option()
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id long, batch string) USING parquet "
            f"OPTIONS ('{option_key}' '{attempt_id}') "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    documents_df = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return DigestIndex.temporary(spark).admit(documents_df, batch="documents")
