"""Cosine k-nearest-neighbour search over unit vectors, using one algorithm for all input sizes.

Points are partitioned into Voronoi cells around centroids fitted to the full dataset. Each point
searches its own cell, then probes only the cells whose boundary is close enough for them to contain
a better neighbour. The partitioning affects the cost of the search, not its correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackpulse.operators.shipping import register_module_by_value
from rackpulse.operators.tiles import compare_in_tiles
from rackpulse.sources.scratch import materialize

register_module_by_value(__name__)

_FITTING_PASSES = 3
# Maximum number of values a task holds in memory for one side of a tile, or for the centroids.
_MAX_VALUES_IN_MEMORY = 1 << 24
_TILE_ROWS = 2048
_ROUNDING_TOLERANCE = 1e-6
_MATCH_SCHEMA = "id string, peer string, similarity double"


def nearest_neighbours(points: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    """Return up to ``k`` rows of ``id``, ``place``, ``peer`` and ``similarity`` for each point.

    Each similarity is at most ``tolerance`` below the point's true ``k``-th best. ``points`` must
    be materialized, with a string ``id`` and a ``vector`` of norm at most one. If it has an
    ``order`` column, a point's neighbours are restricted to points with a lower value.
    """
    point_count, dimensions = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_vectors_in_memory = max(1, _MAX_VALUES_IN_MEMORY // (dimensions or 1))
    cell_count = min(1 + math.isqrt(point_count) // 4, max_vectors_in_memory)
    centroids = _fit_centroids(points, cell_count) if point_count else np.zeros((1, 1))
    assigned_df = materialize(
        points.withColumn("cell", _nearest_centroid(centroids)), "housed-points"
    )

    def find_matches(queries: DataFrame) -> DataFrame:
        tile_rows = min(_TILE_ROWS, max_vectors_in_memory)
        return compare_in_tiles(
            queries, assigned_df, partial(_top_k_in_tile, k=k), _MATCH_SCHEMA, tile_rows
        )

    @F.pandas_udf("array<int>")
    def find_cells_to_probe(
        vectors: pd.Series, assigned_cells: pd.Series, kth_similarities: pd.Series
    ) -> pd.Series:
        radii = np.sqrt(
            np.maximum(
                0, 2 - 2 * (kth_similarities.fillna(-np.inf).to_numpy() + tolerance)
            )
        )
        return _cells_within_radius(
            np.stack(vectors), assigned_cells.to_numpy(), radii, centroids
        )

    same_cell_matches = materialize(
        _select_top_k(find_matches(assigned_df), k), "home-matches"
    )
    kth_matches = same_cell_matches.where(F.col("place") == k).select(
        "id", "similarity"
    )
    probe_cells = find_cells_to_probe("vector", "cell", "similarity").alias("cells")
    probes = materialize(
        assigned_df.join(kth_matches, "id", "left").select(
            *points.columns, probe_cells
        ),
        "routes",
    )
    cross_cell_matches = find_matches(
        probes.select(*points.columns, F.explode("cells").alias("cell"))
    )
    return _select_top_k(same_cell_matches.drop("place").union(cross_cell_matches), k)


def _fit_centroids(points: DataFrame, cell_count: int) -> np.ndarray:
    """Fit up to ``cell_count`` centroids with spherical k-means, initialized by hashing the ids."""
    cell = F.pmod(F.xxhash64("id"), F.lit(cell_count)).cast("int")
    for _ in range(_FITTING_PASSES):
        assigned_df = points.select(
            cell.alias("cell"), F.col("vector").cast("array<double>")
        )
        partial_sums = assigned_df.mapInPandas(_sums_by_cell, assigned_df.schema)
        sums = (
            partial_sums.select("cell", F.posexplode("vector"))
            .groupBy("cell", "pos")
            .sum("col")
        )
        sum_matrix = (
            sums.toArrow().to_pandas().pivot(index="cell", columns="pos").to_numpy()
        )
        centroids = sum_matrix / np.maximum(
            np.linalg.norm(sum_matrix, axis=1, keepdims=True), _ROUNDING_TOLERANCE
        )
        cell = _nearest_centroid(centroids)
    return centroids


def _sums_by_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for cell, vectors in batch.groupby("cell")["vector"]:
            sums[cell] = sums.get(cell, 0) + np.stack(vectors.to_list()).sum(axis=0)
    if sums:
        yield pd.DataFrame({"cell": list(sums), "vector": list(sums.values())})


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return vectors @ centroids.T - (centroids**2).sum(axis=1) / 2


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(_centroid_scores(np.stack(vectors), centroids).argmax(axis=1))

    return assign_cell("vector")


def _cells_within_radius(
    vectors: np.ndarray,
    assigned_cells: np.ndarray,
    radii: np.ndarray,
    centroids: np.ndarray,
) -> pd.Series:
    """Return the other cells that may intersect each point's search radius.

    The distance to the hyperplane bisecting the two centroids is a lower bound on the distance to
    the other cell.
    """
    scores = _centroid_scores(vectors, centroids)
    within_radius = np.zeros(scores.shape, bool)
    for cell in np.unique(assigned_cells):
        row_mask = (assigned_cells == cell) & (radii > 0)
        centroid_distances = np.linalg.norm(centroids - centroids[cell], axis=1)
        score_margins = scores[row_mask, cell][:, None] - scores[row_mask]
        with np.errstate(invalid="ignore"):
            within_radius[row_mask] = ~(
                score_margins
                > np.outer(radii[row_mask], centroid_distances) + _ROUNDING_TOLERANCE
            )
        within_radius[row_mask, cell] = False
    return pd.Series(
        [np.flatnonzero(cell_mask).astype(np.int32) for cell_mask in within_radius]
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "peer")
    ranked_df = matches.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.where(F.col("place") <= k).select(
        "id", "place", "peer", "similarity"
    )


def _top_k_in_tile(
    seekers: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    # argmax returns the first maximum, so sorting by id breaks ties in favour of the lowest id.
    candidates = candidates.sort_values("id")
    query_ids = seekers["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_vectors, candidate_vectors = (
        np.stack(pdf["vector"].to_list(), dtype=float) for pdf in (seekers, candidates)
    )
    # Round so that floating-point error from the summation order cannot break ties.
    similarity = np.round(query_vectors @ candidate_vectors.T, 12)
    _, self_match_rows, self_match_cols = np.intersect1d(
        query_ids, candidate_ids, return_indices=True
    )
    similarity[self_match_rows, self_match_cols] = -np.inf
    if "order" in seekers:
        is_not_earlier = np.less_equal.outer(
            seekers["order"].to_numpy(), candidates["order"].to_numpy()
        )
        similarity[is_not_earlier] = -np.inf

    row_indices = np.arange(len(query_ids))
    matches_by_rank = []
    for _ in range(k):
        best_indices = similarity.argmax(axis=1)
        matches_by_rank.append(
            seekers[["id"]].assign(
                peer=candidate_ids[best_indices],
                similarity=similarity[row_indices, best_indices],
            )
        )
        similarity[row_indices, best_indices] = -np.inf
    matches = pd.concat(matches_by_rank)
    return matches[np.isfinite(matches["similarity"])]
