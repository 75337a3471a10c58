"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

Distinct shingle sets are the nodes of a graph, and sets that share an LSH bucket are candidates for
an edge. A bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Each set joins the *candidate groups* keyed by the minimum nodes (hubs) of two of its buckets.
   Edges within these groups are verified, which connects most of each cluster with linear work.
2. Buckets that still span multiple components are merged into one *neighbourhood* per main
   (largest) component, so that a pair is not compared once per band. Sketches are compared tile by
   tile to find sets that might connect two components, and those are verified too.

Every candidate pair is therefore either connected or compared. Edges are only ever created from the
full shingle sets, in batches of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rackpulse.llm.groups import map_groups
from rackpulse.llm.minhash import CirculantMinHash, SimilarityConfig
from rackpulse.llm.rows import document_key, select_documents_by_key
from rackpulse.llm.tables import prepare_for_python_udfs, read_table
from rackpulse.llm.text import null_to_empty
from rackpulse.operators.components import connected_components
from rackpulse.sources.scratch import materialize

# A shingle set occupies one batch slot per this many shingles.
_SHINGLES_PER_SLOT = 1000
_SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, sketch array<long>, buckets array<long>"
)
_CANDIDATE_COLUMNS = ("batch", "node", "component")


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    batch_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its minimum ``doc_id``, and that document is kept.
    ``batch_rows`` controls the work per task and does not affect the result.

    Null, empty or blank text has no shingles and forms a singleton component. Texts are never
    truncated. Rows are matched on text only, so rows with the same id and text get the same result.
    A null id identifies a component only if it has no other id. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    clustered = _with_canonical_keys(
        documents, CirculantMinHash(similarity, seed), batch_rows
    )
    doc_id = F.col("key.doc_id")
    component_id = F.col("keeper.doc_id")
    return clustered.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    batch_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` component."""
    clustered = _with_canonical_keys(
        documents, CirculantMinHash(similarity, seed), batch_rows
    )
    return select_documents_by_key(documents, clustered.filter("key = keeper"))


def _with_canonical_keys(
    documents: DataFrame, hasher: CirculantMinHash, batch_rows: int
) -> DataFrame:
    content = null_to_empty("text").cast("binary")
    contents = documents.select(document_key().alias("key"), content.alias("content"))
    signatures = materialize(_compute_signatures(contents, hasher), "signatures")
    shingle_sets = signatures.filter("n_shingles > 0").dropDuplicates(["digest"])
    shingle_sets = materialize(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )
    roots = _find_duplicate_components(shingle_sets, contents, hasher, batch_rows)

    nodes = signatures.select("key", "n_shingles", "digest").join(
        shingle_sets.select("digest", "node"), "digest", "left"
    )
    clustered = materialize(
        _with_component(nodes, roots).drop("digest", "node"), "placed-documents"
    )
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = (
        clustered.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(min_key.alias("keeper"))
    )
    joined = clustered.join(materialize(canonical_keys, "keepers"), "component", "left")
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def _find_duplicate_components(
    shingle_sets: DataFrame,
    contents: DataFrame,
    hasher: CirculantMinHash,
    batch_rows: int,
) -> DataFrame:
    """Compute connected components over all verified edges between candidates."""
    members = materialize(_find_bucket_collisions(shingle_sets), "shared-buckets")
    hub_pair = F.array(F.min("hub"), F.min_by("hub", F.xxhash64("node", "bucket")))
    num_slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(batch_rows)
    )
    candidate_nodes = shingle_sets.select(
        "node", "key", "sketch", num_slots.alias("places")
    ).join(members.groupBy("node").agg(hub_pair.alias("hubs")), "node")
    candidates = (
        candidate_nodes.join(contents, "key").drop("key").dropDuplicates(["node"])
    )
    candidates = materialize(candidates, "candidates")

    def verify_batches(batches: DataFrame) -> DataFrame:
        texts = batches.select("batch", "component", "content")
        return map_groups(
            texts,
            "batch",
            partial(_verify_candidates, hasher.similarity),
            "node",
            "root",
        )

    initial_batches = _batch_candidate_groups(candidates, batch_rows).withColumn(
        "component", F.col("node")
    )
    roots = connected_components(verify_batches(initial_batches))

    neighbours = _find_cross_component_members(_with_component(members, roots))
    neighbours = neighbours.join(candidates.select("node", "sketch", "places"), "node")
    tiles = _assign_tiles(materialize(neighbours, "neighbourhoods"), batch_rows)
    sketch_matches = map_groups(
        tiles, "batch", partial(_find_sketch_candidates, hasher), *_CANDIDATE_COLUMNS
    )
    cross_component_edges = verify_batches(
        sketch_matches.join(candidates.select("node", "content"), "node")
    )
    return connected_components(cross_component_edges.union(roots))


def _compute_signatures(contents: DataFrame, hasher: CirculantMinHash) -> DataFrame:
    def hash_content(content: pa.Scalar) -> tuple[int, bytes, np.ndarray]:
        hashes = hasher.similarity.shingle_hashes(content.as_py())
        return len(hashes), xxh3_128_digest(hashes), hasher.signature(hashes)

    @F.arrow_udf(_SIGNATURE_SCHEMA)
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            sizes, digests, signatures = zip(*map(hash_content, batch))
            sizes = np.array(sizes)
            signatures = np.stack(signatures)
            matrices = hasher.sketches(signatures, sizes), hasher.buckets(signatures)
            columns = [
                pa.array(sizes),
                pa.array(digests),
                *map(_to_list_array, matrices),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "sketch", "buckets"]
            )

    return contents.select("key", signature_udf("content").alias("signed")).select(
        "key", "signed.*"
    )


def _find_bucket_collisions(shingle_sets: DataFrame) -> DataFrame:
    """Return the members of each multi-member bucket, with its minimum node as ``hub``."""
    entries = shingle_sets.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    # Materializing this side lets adaptive query execution split skewed buckets in the join.
    return entries.join(
        materialize(bucket_stats.filter("size > 1").drop("size"), "hubs"), "bucket"
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _batch_candidate_groups(candidates: DataFrame, batch_rows: int) -> DataFrame:
    """Assign a ``batch`` per group. Large groups are salted twice so their sub-batches overlap."""
    members = candidates.select("*", F.posexplode("hubs").alias("deal", "hub"))
    batch_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("places") / batch_rows).alias("hands")
    )
    members = members.join(
        materialize(batch_counts.filter("hands > 1"), "large-circles"), "hub", "left"
    )
    salt = F.pmod(F.xxhash64("node", "deal"), "hands")
    deduplicated = members.filter("deal = 0 OR hub != hubs[0] OR hands > 1")
    return deduplicated.withColumn("batch", _batch_id("hub", salt))


def _batch_id(group_col: str, sub_batch: Column) -> Column:
    """Build a batch ID. A group's sub-batches get consecutive IDs to spread them across tasks."""
    return F.shiftright(F.xxhash64(group_col), 1) + F.zeroifnull(sub_batch)


def _find_cross_component_members(members: DataFrame) -> DataFrame:
    """Return the members of each multi-component bucket, with its largest component as ``main``."""
    members = materialize(members, "bucket-components")
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size")
    )
    largest = F.min(F.struct(-F.col("size"), "component"))["component"]
    buckets = component_sizes.groupBy("bucket").agg(
        largest.alias("main"), F.count("*").alias("parts")
    )
    mixed_buckets = materialize(buckets.filter("parts > 1"), "mixed-buckets")
    return (
        members.join(mixed_buckets, "bucket")
        .select("main", "node", "component")
        .distinct()
    )


def _assign_tiles(neighbours: DataFrame, batch_rows: int) -> DataFrame:
    """Assign a ``batch`` (tile) per neighbourhood, or per pair of chunks in a large one.

    Pairs in which both chunks belong to the main component are skipped.
    """
    is_main = F.col("component") == F.col("main")

    def count_chunks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("places"))) / batch_rows)

    chunk_counts = neighbours.groupBy("main").agg(
        count_chunks(is_main).alias("mains"),
        count_chunks(~is_main).alias("others"),
        (F.sum("places") > batch_rows).alias("large"),
    )
    joined = neighbours.join(
        materialize(chunk_counts.filter("large"), "large-hoods"), "main", "left"
    )

    node_hash = F.xxhash64("node")
    num_main = F.col("mains")
    num_other = F.col("others")
    chunk = F.when(is_main, num_other + F.pmod(node_hash, num_main)).otherwise(
        F.pmod(node_hash, num_other)
    )
    last_paired_chunk = F.when(is_main, num_other).otherwise(num_other + num_main) - 1
    paired_chunks = F.sequence(F.lit(0).cast("long"), F.zeroifnull(last_paired_chunk))
    replicated = joined.withColumn("chunk", F.zeroifnull(chunk)).withColumn(
        "to", F.explode(paired_chunks)
    )
    batch = _batch_id(
        "main", F.greatest("chunk", "to") * num_other + F.least("chunk", "to")
    )
    return replicated.select(
        batch.alias("batch"), "node", "component", "chunk", "sketch"
    )


def _find_sketch_candidates(hasher: CirculantMinHash, tile: pa.Table) -> np.ndarray:
    """Return the nodes whose sketches may match a node of another component in the same tile."""
    chunks = tile["chunk"].to_numpy()
    components = tile["component"].to_numpy()
    sketches = (
        tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left = np.flatnonzero(chunks == chunks.min())
    right = np.flatnonzero(chunks == chunks.max())
    pair_mask = hasher.may_link(sketches[left, None], sketches[right])
    pair_mask &= components[left, None] != components[right]
    candidate_rows = np.union1d(
        left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]
    )
    return np.column_stack(
        [tile[name].to_numpy()[candidate_rows] for name in _CANDIDATE_COLUMNS]
    )


def _verify_candidates(similarity: SimilarityConfig, batch: pa.Table) -> np.ndarray:
    """Merge the components in a batch using exact Jaccard similarity.

    Returns edges from each relabelled component to the minimum component it is connected to.
    """
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = [
        np.fromiter(map(shingle_ids.__getitem__, similarity.shingles(content)), np.intp)
        for content in batch["content"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    old_labels = batch["component"].to_numpy()
    labels = old_labels.copy()
    in_current_set = np.zeros(len(shingle_ids), bool)
    for i in range(1, len(shingle_sets)):
        others = np.flatnonzero(labels[:i] != labels[i])
        if not len(others):
            continue
        in_current_set[shingle_sets[i]] = True
        hits = in_current_set[np.concatenate([shingle_sets[j] for j in others])]
        in_current_set[shingle_sets[i]] = False
        overlap = np.add.reduceat(
            hits, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
        )
        matches = others[
            similarity.is_link(overlap, sizes[i] + sizes[others] - overlap)
        ]
        labels_to_merge = {labels[i], *labels[matches]}
        for component in labels_to_merge:
            labels[labels == component] = min(labels_to_merge)
    return np.column_stack([old_labels, labels])[old_labels != labels]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity, with a threshold of 80 percent."""
    documents = prepare_for_python_udfs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=2))
