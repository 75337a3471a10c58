"""Audit replicas of WARC archives with Merkle trees.

A leaf hashes, in order, the records that start in one offset range, and an internal node hashes
its children. Replicas with matching roots contain the same bytes. Otherwise, the audit descends
only into mismatched branches and compares records only in the leaves that it reaches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackpulse.llm.warc import record_digests
from rackpulse.sources.scratch import materialize

_NODE_KEY = ["archive", "node"]
_REPLICA_KEY = ["archive", "replica"]


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per replica and archive, stored as one DataFrame per level, leaves first.

    Nodes are numbered by the offsets that they cover, so they align across replicas.
    """

    records: DataFrame
    levels: list[DataFrame]
    leaf_bytes: int
    fanout: int

    @classmethod
    def build(
        cls, records_df: DataFrame, leaf_bytes: int = 1 << 16, fanout: int = 16
    ) -> MerkleTrees:
        """Build the trees from :func:`record_digests` output, new or saved by an earlier audit."""
        if leaf_bytes < 1 or fanout < 2:
            raise ValueError("a leaf needs a byte, and a node two children")
        records_df = materialize(records_df, "warc-records")
        last_node = (records_df.agg(F.max("offset")).first()[0] or 0) // leaf_bytes
        levels = [_hash_level(records_df, "offset", leaf_bytes, height=0)]
        while last_node:
            levels.append(_hash_level(levels[-1], "node", fanout, height=len(levels)))
            last_node //= fanout
        return cls(records_df, levels, leaf_bytes, fanout)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` for each ``replica`` and ``archive``."""
        return self.levels[-1].drop("node")

    def suspect_records(self, replicas: Sequence[str]) -> DataFrame:
        """Return the records in leaves that do not match across all of ``replicas``."""
        is_compared = F.col("replica").isin(*replicas)
        all_match = (F.count("*") == len(set(replicas))) & (
            F.min("digest") == F.max("digest")
        )

        def find_mismatches(df: DataFrame) -> DataFrame:
            nodes_df = (
                df.filter(is_compared)
                .groupBy(*_NODE_KEY)
                .agg(all_match.alias("agreed"))
            )
            return materialize(
                nodes_df.filter("NOT agreed").select(*_NODE_KEY), "differing-nodes"
            )

        def get_children(
            parents_df: DataFrame, df: DataFrame, position_col: str, width: int
        ) -> DataFrame:
            keyed_df = df.withColumn("parent", F.expr(f"{position_col} DIV {width}"))
            children_df = keyed_df.join(
                parents_df.toDF("archive", "parent"), ["archive", "parent"], "semi"
            )
            return children_df.drop("parent")

        mismatches_df = find_mismatches(self.levels[-1])
        for level_df in reversed(self.levels[:-1]):
            mismatches_df = find_mismatches(
                get_children(mismatches_df, level_df, "node", self.fanout)
            )
        return get_children(
            mismatches_df, self.records.filter(is_compared), "offset", self.leaf_bytes
        )


def audit_replicas(
    archives_df: DataFrame,
    replicas: Sequence[str],
    leaf_bytes: int = 1 << 16,
    fanout: int = 16,
) -> DataFrame:
    """Run :func:`audit_records` on a DataFrame of whole archives.

    ``archives_df`` is parsed by :func:`record_digests`, so if an archive is null, empty or absent
    in a replica, all of its records count as missing from that replica.
    """
    return audit_records(record_digests(archives_df), replicas, leaf_bytes, fanout)


def audit_records(
    records_df: DataFrame,
    replicas: Sequence[str],
    leaf_bytes: int = 1 << 16,
    fanout: int = 16,
) -> DataFrame:
    """Return one row per ``archive``, ``offset`` and ``replica`` that differs from the majority.

    The ``finding`` is ``altered``, ``missing``, ``unexpected``, or ``moved`` for an intact record
    shifted to ``moved_to`` by corruption earlier in the file. If no version (counting absence as
    one) has a strict majority of ``replicas``, every replica is marked ``disputed``. ``length`` and
    ``target_uri`` describe the expected record, falling back to the record found.

    ``records_df`` is the output of :func:`record_digests` or ``scan_archives``. Records saved by an
    earlier audit under their own replica name vote as an additional replica. Duplicate rows count
    once, rows from unlisted replicas are ignored, and intact or empty input returns no rows.
    """
    trees = MerkleTrees.build(records_df, leaf_bytes, fanout)
    mismatches_df = materialize(
        _find_majority_mismatches(trees.suspect_records(replicas), replicas),
        "departures",
    )
    finding = (
        F.when(F.col("disputed"), "disputed")
        .when(F.col("moved_to").isNotNull(), "moved")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("found").isNull(), "missing")
        .otherwise("altered")
    )
    reported_record = F.coalesce("expected", "found")
    return _detect_moved_records(mismatches_df).select(
        "archive",
        "offset",
        "replica",
        finding.alias("finding"),
        reported_record["length"].alias("length"),
        reported_record["target_uri"].alias("target_uri"),
        F.lower(F.hex("expected.digest")).alias("expected_sha256"),
        F.lower(F.hex("found.digest")).alias("found_sha256"),
        "moved_to",
    )


def _hash_level(
    children_df: DataFrame, position_col: str, width: int, height: int
) -> DataFrame:
    """Hash every ``width`` positions into a parent, including ``height`` for domain separation."""
    children = F.sort_array(
        F.collect_set(F.struct(position_col, F.hex("digest").alias("hex")))
    )
    lines = F.transform(
        children, lambda child: F.concat_ws(" ", child[position_col], child["hex"])
    )
    digest = F.unhex(F.sha2(F.concat_ws("\n", F.lit(height), lines), 256))
    by_parent = children_df.groupBy(
        *_REPLICA_KEY, F.expr(f"{position_col} DIV {width}").alias("parent")
    )
    level_df = by_parent.agg(digest.alias("digest")).withColumnRenamed("parent", "node")
    return materialize(level_df, "merkle-level")


def _find_majority_mismatches(
    records_df: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Return rows where ``found`` differs from the majority's ``expected``, or no majority exists.

    A null record means that there is none at that offset.
    """
    names = sorted(set(replicas))
    record = F.struct("digest", "length", "target_uri")
    versions = (F.min(F.when(F.col("replica") == name, record)) for name in names)
    versions_df = records_df.groupBy("archive", "offset").agg(
        F.array(*versions).alias("versions")
    )

    def has_majority(version: Column) -> Column:
        return 2 * F.size(F.filter("versions", lambda x: x.eqNullSafe(version))) > len(
            names
        )

    votes_df = versions_df.withColumn(
        "majority", F.filter("versions", has_majority)
    ).select(
        "archive",
        "offset",
        F.get("majority", 0).alias("expected"),
        (F.size("majority") == 0).alias("disputed"),
        F.explode(F.map_from_arrays(F.lit(names), "versions")).alias(
            "replica", "found"
        ),
    )
    return votes_df.filter("disputed OR NOT found <=> expected")


def _detect_moved_records(mismatches_df: DataFrame) -> DataFrame:
    """Match records missing at one offset to records with the same digest at another."""

    def get_min_offsets(record_col: str, output_col: str) -> DataFrame:
        undisputed_df = mismatches_df.filter(
            f"NOT disputed AND {record_col} IS NOT NULL"
        )
        by_digest = undisputed_df.groupBy(
            *_REPLICA_KEY, F.col(f"{record_col}.digest").alias("digest")
        )
        return by_digest.agg(F.min("offset").alias(output_col))

    join_keys = [*_REPLICA_KEY, "digest"]
    joined_df = (
        mismatches_df.withColumn("digest", F.col("expected.digest"))
        .join(get_min_offsets("found", "moved_to"), join_keys, "left")
        .withColumn("digest", F.col("found.digest"))
        .join(get_min_offsets("expected", "moved_from"), join_keys, "left")
    )
    unmoved_record = F.when(
        F.col("moved_from").isNull() | F.col("disputed"), F.col("found")
    )
    is_reportable = "disputed OR expected IS NOT NULL OR found IS NOT NULL"
    return joined_df.withColumn("found", unmoved_record).filter(is_reportable)
