"""Test set grouping, connected components, neighbour search and clustering against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rackpulse.operators.clustering import NotConvergedError, fit_kmeans
from rackpulse.operators.components import (
    connected_components,
    local_connected_components,
)
from rackpulse.operators.neighbours import nearest_neighbours
from rackpulse.operators.similar_sets import group_similar_sets
from tests.builders import make_df, collect_sorted

POINTS_SCHEMA = "id string, vector array<double>"


def make_points_df(spark, vectors):
    return make_df(
        spark,
        ((str(n), list(vector)) for n, vector in enumerate(vectors)),
        POINTS_SCHEMA,
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [f"c{n:02}" for n in random.Random(6).sample(range(14), 14)]
    edges = [*zip(chain, chain[1:]), *((f"h{n}", "hub") for n in range(9))]
    edges += [("x", "x"), ("h1", "h2")]
    components_df = connected_components(make_df(spark, edges, "a string, b string"))
    star_nodes = ["hub", *(f"h{n}" for n in range(1, 9))]
    expected = [(node, "c00") for node in chain if node != "c00"] + [
        (n, "h0") for n in star_nodes
    ]
    assert collect_sorted(components_df) == sorted(expected)


def test_connected_components_matches_local_result_on_random_graph(spark):
    endpoints = np.random.default_rng(5).integers(400, size=(2, 330))
    edges_df = make_df(spark, endpoints.T.tolist(), "a long, b long")
    assert collect_sorted(connected_components(edges_df)) == sorted(
        map(tuple, local_connected_components(*endpoints).to_numpy())
    )


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.25, 12), (0.5, 2048)])
def test_group_similar_sets_matches_brute_force_jaccard(spark, threshold, tile_rows):
    rng = random.Random(7)
    events = [
        range(start, start + rng.randint(1, 90)) for start in range(-9000, 9000, 1100)
    ]
    sets = {}
    for index in range(90):
        sampled_events = rng.sample(events, rng.randint(1, 2))
        sets[f"s{index}"] = {
            0,
            *(n for event in sampled_events for n in event if rng.random() < 0.7),
        }
    sets.update({f"copy{index}": sets["s1"] for index in range(40)})

    def is_similar(a, b):
        return a != b and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])

    adjacency = {a: {b for b in sets if is_similar(a, b)} for a in sets}
    expected = []
    for owner in sorted(sets):
        component, frontier = set(), {owner}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        expected.append(
            (
                owner,
                len(sets[owner]),
                len(adjacency[owner]),
                min(component),
                len(component),
            )
        )

    members = [(owner, item) for owner, items in sets.items() for item in items]
    members_df = make_df(spark, members, "owner string, item bigint")
    assert (
        collect_sorted(group_similar_sets(members_df, threshold, tile_rows)) == expected
    )


def test_large_sets_are_compared_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    offsets = {"a": 0, "b": 600, "c": 1201}
    members = [
        (name, 64 * (offset + n) - 1)
        for name, offset in offsets.items()
        for n in range(1000)
    ]
    groups_df = group_similar_sets(
        make_df(session, members, "owner string, item bigint"), 0.25
    )
    expected = [("a", 1000, 1, "a", 2), ("b", 1000, 1, "a", 2), ("c", 1000, 0, "c", 1)]
    assert collect_sorted(groups_df) == expected


@pytest.mark.parametrize("noise", [0.3, 30.0])
def test_nearest_neighbours_is_exact_for_clustered_and_unclustered_data(spark, noise):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(12, 24)), 50, axis=0)
    vectors += rng.normal(scale=noise, size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -2)

    result_pdf = nearest_neighbours(make_points_df(spark, vectors), 3).toPandas()
    ids = result_pdf["id"].astype(int)
    neighbour_ids = result_pdf["peer"].astype(int)
    assert len(set(zip(ids, neighbour_ids))) == len(result_pdf) == 3 * len(vectors)
    assert np.allclose(result_pdf["similarity"], similarities[ids, neighbour_ids])
    assert (similarities[ids, neighbour_ids] >= np.sort(similarities)[ids, -3]).all()


def test_kmeans_raises_when_not_converged(spark):
    points_df = make_points_df(spark, np.random.default_rng(1).normal(size=(300, 2)))
    with pytest.raises(NotConvergedError):
        fit_kmeans(points_df, 4, max_passes=1)


def test_kmeans_converges_regardless_of_partitioning(spark):
    vectors = (
        np.random.default_rng(9).normal(size=(90, 2)) + np.arange(90)[:, None] % 3 * 4
    )
    points_df = make_points_df(spark, vectors)
    clustered_df, centroids = fit_kmeans(points_df, 3)
    rows = clustered_df.collect()
    for row in rows:
        distances = np.linalg.norm(centroids - row.vector, axis=1)
        assert row.cluster_id == distances.argmin()
        assert row.distance == pytest.approx(distances.min())
    clusters = [
        [row.vector for row in rows if row.cluster_id == index] for index in range(3)
    ]
    assert np.allclose(centroids, [np.mean(cluster, axis=0) for cluster in clusters])
    assert np.allclose(fit_kmeans(points_df.repartition(5), 3)[1], centroids)


def test_kmeans_assigns_remaining_clusters_to_rare_points(spark):
    points_df = make_points_df(spark, [[0.1]] * 50 + [[1.0], [2.0]])
    _, centroids = fit_kmeans(points_df, 5)
    assert sorted(centroids[:, 0]) == pytest.approx([0.1, 1.0, 2.0])
