"""Exact clustering of integer sets by Jaccard similarity.

Each set is stored as a bitmap with one row per 64-bit word, so row size is independent of set size.
Candidate pairs are never materialized as rows, and few are compared:

* Identical sets are deduplicated before comparison, however many owners they have.
* Sets are sorted by size and split into chunks. Each pair of chunks is compared in one *tile*.
* Words are ranked by ascending frequency. Similar sets must share a word in both their prefixes
  (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006), so a set is compared only with chunks
  that have such a word in a set of compatible size. Words common to nearly all sets rank last.
* Each tile accumulates intersection sizes word by word. It returns each set's link count and a
  spanning forest of the links, both linear in the tile's number of sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackpulse.operators.bitmaps import bit_mask, word_start
from rackpulse.operators.components import (
    connected_components,
    local_connected_components,
)
from rackpulse.operators.shipping import register_module_by_value
from rackpulse.sources.scratch import materialize

register_module_by_value(__name__)

_SET_KEY = ["size", "digest"]
_TILE_KEY = ("low_chunk", "high_chunk")
_POSTING_COLUMNS = ("node", "bits", "size", "copies")


def group_similar_sets(
    members: DataFrame, threshold: float, tile_rows: int = 2048
) -> DataFrame:
    """Group owners by linking those whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` has a string ``owner`` and an ``item``. The result has one row per owner: its set
    ``size``, its number of direct ``links``, and the ``group_id`` (the minimum owner) and
    ``group_size`` of its connected component.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    grouped_by_word = members.groupBy("owner", word_start("item").alias("word"))
    words = materialize(
        grouped_by_word.agg(F.bit_or(bit_mask("item")).alias("bits")), "bitmap-words"
    )
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "word", "bits")) for salt in range(2))
    )
    size = F.sum(F.bit_count("bits"))
    owners = materialize(
        words.groupBy("owner").agg(size.alias("size"), digest.alias("digest")),
        "set-owners",
    )
    distinct_sets = owners.groupBy(*_SET_KEY).agg(
        F.min("owner").alias("owner"), F.count("*").alias("copies")
    )
    distinct_sets = distinct_sets.orderBy("size", "owner").withColumn(
        "node", F.monotonically_increasing_id()
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    postings = words.join(distinct_sets, "owner").select(
        "word", *_POSTING_COLUMNS, F.expr(f"node DIV {tile_rows}").alias("chunk")
    )
    tile_results = materialize(
        _compare_tiles(materialize(postings, "set-words"), threshold, tile_rows),
        "links",
    )
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(tile_results.select("node", "root"))

    grouped_sets = (
        distinct_sets.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("links", F.zeroifnull("links") + F.col("copies") - 1)
        .withColumn("root", F.coalesce("root", "node"))
    )
    grouped_sets = materialize(grouped_sets, "grouped-sets")
    groups = grouped_sets.groupBy("root").agg(
        F.min("owner").alias("group_id"), F.sum("copies").alias("group_size")
    )
    labelled_sets = grouped_sets.drop("owner").join(
        materialize(groups, "groups"), "root"
    )
    return owners.join(labelled_sets, _SET_KEY).select(
        "owner", "size", "links", "group_id", "group_size"
    )


def _find_candidate_chunks(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``node`` with every ``partner`` chunk that may contain a similar set."""
    word_frequencies = postings.groupBy("word").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "word")
    # If this is the rarest word two sets share, ``rest`` is an upper bound on their overlap.
    prefix_postings = (
        postings.join(materialize(word_frequencies, "shared-words"), "word")
        .withColumn("rest", F.sum(F.bit_count("bits")).over(frequency_window))
        .where(F.col("rest") >= threshold * F.col("size"))
    )
    prefix_postings = materialize(prefix_postings, "leading-words")
    chunk_bounds = prefix_postings.groupBy("word", F.col("chunk").alias("partner")).agg(
        F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
    )
    max_overlap = F.least("rest", "most_rest")
    is_candidate = max_overlap >= threshold * (
        F.col("size") + F.col("least_size") - max_overlap
    )
    candidates = prefix_postings.join(
        materialize(chunk_bounds, "chunk-words"), "word"
    ).where(is_candidate)
    return candidates.select("node", "partner").distinct()


def _compare_tiles(postings: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return ``node``, ``root`` and ``links`` rows for all tiles, streaming their posting lists."""
    chunk_pair = F.least("chunk", "partner"), F.greatest("chunk", "partner")
    tiled_postings = postings.join(
        _find_candidate_chunks(postings, threshold), "node"
    ).withColumns(dict(zip(_TILE_KEY, chunk_pair)))
    # An explicit partition count stops AQE from coalescing tiles that are small but compute-heavy.
    num_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_words = (
        tiled_postings.repartition(num_partitions, *_TILE_KEY)
        .groupBy(*_TILE_KEY, "word")
        .agg(F.collect_list(F.struct(*_POSTING_COLUMNS)).alias("holders"))
        .where(F.size("holders") > 1)
        .select(
            *_TILE_KEY,
            *(F.col("holders")[name].alias(name) for name in _POSTING_COLUMNS),
        )
    )

    def compare_tile(
        tile: tuple[int, int], batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        posting_lists = (
            row for batch in batches for row in batch[list(_POSTING_COLUMNS)].to_numpy()
        )
        yield _find_edges_in_tile(tile, posting_lists, threshold, tile_rows)

    return shared_words.groupBy(*_TILE_KEY).applyInPandas(
        compare_tile, "node long, root long, links long"
    )


def _find_edges_in_tile(
    tile: tuple[int, int],
    posting_lists: Iterable[np.ndarray],
    threshold: float,
    tile_rows: int,
) -> pd.DataFrame:
    """Return a self-loop with the link count of each linked set, plus a spanning forest."""
    overlaps = np.zeros((tile_rows, tile_rows), np.int32)
    sizes, copies = np.zeros((2, len(tile), tile_rows), np.int64)
    for nodes, bits, *set_stats in posting_lists:
        chunks, offsets = np.divmod(nodes, tile_rows)
        low_mask, high_mask = (chunks == chunk for chunk in tile)
        for side, mask in enumerate((low_mask, high_mask)):
            sizes[side, offsets[mask]], copies[side, offsets[mask]] = (
                stat[mask] for stat in set_stats
            )
        shared_bits = np.bitwise_and.outer(bits[low_mask], bits[high_mask]).view(
            np.uint64
        )
        overlaps[np.ix_(offsets[low_mask], offsets[high_mask])] += np.bitwise_count(
            shared_bits
        )

    nodes = np.array(tile)[:, None] * tile_rows + np.arange(tile_rows)
    low_idx, high_idx = np.nonzero(overlaps)
    intersection_sizes = overlaps[low_idx, high_idx]
    is_similar = intersection_sizes >= threshold * (
        sizes[0, low_idx] + sizes[1, high_idx] - intersection_sizes
    )
    is_edge = is_similar & (nodes[0, low_idx] < nodes[1, high_idx])
    low_idx = low_idx[is_edge]
    high_idx = high_idx[is_edge]

    link_counts = [
        np.bincount(low_idx, copies[1, high_idx], tile_rows),
        np.bincount(high_idx, copies[0, low_idx], tile_rows),
    ]
    counts_pdf = pd.DataFrame(
        {"node": nodes.ravel(), "root": nodes.ravel(), "links": np.ravel(link_counts)}
    )
    spanning_forest = local_connected_components(
        nodes[0, low_idx], nodes[1, high_idx]
    ).assign(links=0)
    return pd.concat(
        [counts_pdf[counts_pdf["links"] > 0].astype(np.int64), spanning_forest]
    )
