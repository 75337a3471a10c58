"""Approximate maximum inner product search using a kd-tree over stable projections.

The top levels of the tree partition the index into cells, which Spark distributes; each search task
builds the subtree for its cell. A query probes its home cell (the one containing its projection)
first, then only the cells that the chi-square test cannot prune. The savings depend on the data:
close neighbours allow early termination, while unstructured vectors require verifying most of the
index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rackpulse.llm.kd_tree import KdTree
from rackpulse.llm.parameters import load_parameters, save_parameters
from rackpulse.llm.projections import ROUNDING_TOLERANCE, StableProjection, as_matrix
from rackpulse.llm.tables import read_table
from rackpulse.operators.tiles import compare_in_tiles
from rackpulse.sources.scratch import materialize

_LEAF_ROWS = 128
_MIN_CELLS = 8
_ROUTES_PER_STEP = 1 << 20
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index that stores each valid vector with its projection and kd-tree cell."""

    points: DataFrame
    projection: StableProjection
    cells: KdTree
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        dimensions: int = 8,
        confidence: float = 0.97,
        tile_rows: int = 16_384,
        sample_rows: int = 200_000,
        seed: int = 0,
    ) -> VectorIndex:
        """Index the ``embedding`` of every ``vec_id``; other columns are ignored.

        Each true neighbour is found with probability at least ``confidence``. Cell boundaries are
        fitted to the projections of at most ``sample_rows`` vectors. They only affect load
        balancing: a cell larger than ``tile_rows`` is split across several tasks.

        Rows with a null id are dropped, as are vectors that are null, zero or have a null or
        non-finite component. Rows are deduplicated by id, keeping the lexicographically greatest
        vector. Vectors of different lengths are zero-padded.
        """
        if not 0 < confidence < 1:
            raise ValueError("the confidence must lie between 0 and 1")
        valid_vectors = materialize(_prepare_vectors(vectors), "vectors")
        count, max_norm = valid_vectors.agg(F.count("*"), F.max("norm")).first()
        projection = StableProjection(max_norm or 1.0, dimensions, confidence, seed)

        @F.pandas_udf("array<double>")
        def project_vectors(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(projection.of_points(as_matrix(vectors))))

        points = valid_vectors.select(
            "id", "vector", project_vectors("vector").alias("projected")
        )
        is_sampled = (
            F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(count, 1))) < sample_rows
        )
        sample = (
            points.where(is_sampled).select("id", "projected").orderBy(F.xxhash64("id"))
        )
        sample = sample.limit(sample_rows).toArrow()["projected"].to_numpy()
        cell_count = max(_MIN_CELLS, min(1.25 * count / tile_rows, sample_rows / 8))
        cells = KdTree.fit(
            as_matrix(sample, dimensions), math.ceil(math.log2(cell_count))
        )

        @F.pandas_udf("long")
        def assign_cells(projections: pd.Series) -> pd.Series:
            return pd.Series(cells.leaf_of(as_matrix(projections)))

        points = materialize(
            points.withColumn("cell", assign_cells("projected")), "vector-index"
        )
        return cls(points, projection, cells, tile_rows)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by :meth:`save`."""
        projection = StableProjection(**load_parameters(spark, f"{path}/projection"))
        tree_params = load_parameters(spark, f"{path}/cells")
        tile_rows = tree_params.pop("tile_rows")
        return cls(
            spark.read.parquet(f"{path}/points"),
            projection,
            KdTree(**tree_params),
            tile_rows,
        )

    def save(self, path: str) -> None:
        """Save to a new directory so other applications can search without rebuilding the index."""
        spark = self.points.sparkSession
        self.points.write.parquet(f"{path}/points")
        save_parameters(spark, f"{path}/projection", **asdict(self.projection))
        save_parameters(
            spark, f"{path}/cells", **asdict(self.cells), tile_rows=self.tile_rows
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches (or all, if fewer), excluding its own id.

        ``queries`` is preprocessed like the indexed table. The result has ``query_id``, a 1-based
        ``rank``, ``vec_id`` and the exact double-precision inner product as ``score``. Ties are
        broken by ascending id. The result is empty if there are no valid queries or vectors.
        """
        if k < 1:
            raise ValueError("at least one neighbour must be asked for")
        valid_queries = materialize(_prepare_vectors(queries), "queries")
        unbounded = valid_queries.withColumn("to_beat", F.lit(-math.inf))
        home_matches = materialize(
            _select_top_k(self._matches(unbounded, k, home=True), k), "home-matches"
        )

        kth_scores = (
            home_matches.where(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "to_beat")
        )
        bounded = valid_queries.join(kth_scores, "id", "left").fillna(
            -math.inf, "to_beat"
        )
        return _select_top_k(
            home_matches.drop("rank").union(self._matches(bounded, k, home=False)), k
        )

    def _matches(self, queries: DataFrame, k: int, home: bool) -> DataFrame:
        """Search each query's home cell if ``home``, else all other cells in its search radius."""
        route = partial(_route_queries, self.projection, self.cells, home)
        schema = queries.withColumn("cells", F.lit(None).cast("array<long>")).schema
        routed = materialize(queries.mapInPandas(route, schema), "routed-queries")
        probes = routed.select(*queries.columns, F.explode("cells").alias("cell"))
        search = partial(_search_tile, self.projection, k)
        return compare_in_tiles(
            probes, self.points, search, _MATCH_SCHEMA, self.tile_rows
        )


class IncrementalSearch:
    """Nearest-first search of one kd-tree of projected vectors for a batch of queries."""

    def __init__(
        self,
        projection: StableProjection,
        k: int,
        queries: pd.DataFrame,
        points: pd.DataFrame,
    ):
        self.projection, self.k = projection, k
        width = max(pdf["vector"].map(len).max() for pdf in (queries, points))
        self.query_ids = queries["id"].to_numpy()
        self.norms = queries["norm"].to_numpy()
        self.queries = as_matrix(queries["vector"], width)
        self.origins = projection.of_queries(self.queries)
        self.ids = points["id"].to_numpy()
        self.vectors = as_matrix(points["vector"], width)
        self.projected = as_matrix(points["projected"])
        # Running top-k scores per query, with the lowest in the first column.
        self.best = np.repeat(queries[["to_beat"]].to_numpy(), k, axis=1)
        self.found = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        self.verified = 0

    def run(self) -> pd.DataFrame:
        tree = KdTree.fit(self.projected, (len(self.ids) // _LEAF_ROWS).bit_length())
        point_leaves = tree.leaf_of(self.projected)
        query_idx, leaves, distances = tree.leaves_within(
            self.origins, self._reach(slice(None))
        )
        # Probe 1, 2, 4, ... leaves per query per round, so queries on the same leaf can be batched.
        rounds = np.log2(1 + _positions_within_runs(query_idx)).astype(int)
        order = np.lexsort((leaves, rounds))
        boundaries = np.flatnonzero(np.diff(rounds[order]) | np.diff(leaves[order])) + 1
        for probes in np.split(order, boundaries):
            probes = probes[distances[probes] <= self._reach(query_idx[probes])]
            if len(probes):
                self._verify(
                    query_idx[probes], np.flatnonzero(point_leaves == leaves[probes[0]])
                )
        return self._exact_best()

    def _reach(self, query_idx: np.ndarray | slice) -> np.ndarray:
        return self.projection.reach(self.best[query_idx, 0], self.norms[query_idx])

    def _least_wanted(self, query_idx: np.ndarray) -> np.ndarray:
        return (
            self.best[query_idx, 0]
            - ROUNDING_TOLERANCE * self.norms[query_idx] * self.projection.max_norm
        )

    def _verify(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        """Score the points in a leaf that are not pruned by the early termination test."""
        query_proj = self.origins[query_idx]
        point_proj = self.projected[point_idx]
        thresholds = self._reach(query_idx) - (query_proj**2).sum(axis=1)
        is_candidate = (point_proj**2).sum(
            axis=1
        ) - 2 * query_proj @ point_proj.T <= thresholds[:, None]
        is_candidate &= self.query_ids[query_idx, None] != self.ids[point_idx]
        query_idx = query_idx[is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        self.verified += int(is_candidate.sum())

        scores = np.where(
            is_candidate, self.queries[query_idx] @ self.vectors[point_idx].T, -np.inf
        )
        partitioned = np.partition(
            np.hstack([self.best[query_idx], scores]), -self.k, axis=1
        )
        self.best[query_idx] = partitioned[:, -self.k :]
        rows, columns = np.nonzero(
            is_candidate & (scores >= self._least_wanted(query_idx)[:, None])
        )
        self.found.append((query_idx[rows], point_idx[columns], scores[rows, columns]))

    def _exact_best(self) -> pd.DataFrame:
        """Rescore the candidates and return the top k per query.

        Rounding in matrix products depends on position, so sum in a fixed order to give identical
        vectors identical scores.
        """
        query_idx, point_idx, approx_scores = map(np.concatenate, zip(*self.found))
        is_candidate = approx_scores >= self._least_wanted(query_idx)
        query_idx = query_idx[is_candidate]
        point_idx = point_idx[is_candidate]
        scores = np.zeros(len(query_idx))
        for query_axis, vector_axis in zip(self.queries.T, self.vectors.T):
            scores += query_axis[query_idx] * vector_axis[point_idx]
        order = np.lexsort((self.ids[point_idx], -scores, query_idx))
        top_k = order[_positions_within_runs(query_idx[order]) < self.k]
        ids = {
            "query_id": self.query_ids[query_idx[top_k]],
            "vec_id": self.ids[point_idx[top_k]],
        }
        return pd.DataFrame({**ids, "score": scores[top_k]})


def _search_tile(
    projection: StableProjection, k: int, queries: pd.DataFrame, points: pd.DataFrame
) -> pd.DataFrame:
    # Ties break by ascending id, so keep the first k copies of a vector plus one for a self-match.
    points = points.sort_values("id")
    duplicate_rank = points.groupby(
        points["vector"].map(np.ndarray.tobytes), sort=False
    ).cumcount()
    return IncrementalSearch(projection, k, queries, points[duplicate_rank <= k]).run()


def _route_queries(
    projection: StableProjection,
    cells: KdTree,
    home: bool,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    chunk_size = max(1, _ROUTES_PER_STEP >> cells.depth)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            queries = batch.iloc[start : start + chunk_size]
            query_proj = projection.of_queries(as_matrix(queries["vector"]))
            home_cells = cells.leaf_of(query_proj)
            if home:
                yield queries.assign(cells=list(home_cells[:, None]))
                continue
            distance_bounds = projection.reach(
                queries["to_beat"].to_numpy(), queries["norm"].to_numpy()
            )
            query_idx, leaves, _ = cells.leaves_within(query_proj, distance_bounds)
            is_other_cell = leaves != home_cells[query_idx]
            boundaries = np.searchsorted(
                query_idx[is_other_cell], np.arange(1, len(queries))
            )
            yield queries.assign(cells=np.split(leaves[is_other_cell], boundaries))


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    squares = F.transform("embedding", lambda x: x.cast("double") * x)
    norm = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    with_norms = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.struct(F.col("embedding").alias("vector"), norm.alias("norm")).alias(
            "measured"
        ),
    )
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    is_valid = F.expr(
        "id IS NOT NULL AND measured.norm > 0 AND measured.norm < double('inf')"
    )
    deduplicated = (
        with_norms.where(is_valid)
        .groupBy("id")
        .agg(F.max("measured").alias("measured"))
    )
    return deduplicated.select("id", "measured.*")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product, across all embeddings, for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )
