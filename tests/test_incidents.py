"""Test that incident analyses detect incidents injected into a stable synthetic fleet."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rackpulse.metrics import METRICS, Thresholds
from rackpulse.operators.readings import load_samples
from rackpulse.plans.alerts.episodes import alert_episodes
from rackpulse.plans.alerts.root_causes import incident_root_cause_ranking
from rackpulse.plans.alerts.shapes import (
    cluster_episode_shapes,
    build_episode_curves,
    incident_shape_discovery,
)
from tests.builders import make_landed_tables, collect_sorted, write_tables


def fleet(data_dir, surges):
    """Write two hours of readings for eight servers; a surge is (server, metric, start, end, level)."""
    rng = random.Random(10)
    readings = []
    for server in (f"s{n}" for n in range(8)):
        for metric in METRICS:
            series_surges = [
                surge[2:] for surge in surges if surge[:2] == (server, metric)
            ]
            for second in range(0, 7200, 10):
                level = max(
                    [
                        0.3,
                        *(
                            level
                            for start, end, level in series_surges
                            if start <= second < end
                        ),
                    ]
                )
                value = getattr(Thresholds(), metric) * (
                    level + rng.uniform(-0.02, 0.02)
                )
                readings.append((metric, server, second, value))
    return write_tables(data_dir, **make_landed_tables(readings))


def test_earliest_rising_metric_ranks_first_even_below_threshold(spark, tmp_path):
    root_cause = ("s3", "disk", 2900, 3200, 0.8)
    downstream_surges = [(f"s{n}", "net", 3000 + 10 * n, 3200, 1.5) for n in range(5)]
    transient_spike = ("s1", "net", 2820, 2830, 0.7)
    isolated_failure = ("s7", "cpu", 6000, 6300, 1.1)
    data_dir = fleet(
        tmp_path, [root_cause, *downstream_surges, transient_spike, isolated_failure]
    )

    rows = incident_root_cause_ranking(spark, data_dir).orderBy("place").collect()
    scopes = ("fleet", "group of s0")
    incidents = {(row.scope, row.incident_start, row.servers) for row in rows}
    assert incidents == {(scope, 2980, 5) for scope in scopes}
    for scope in scopes:
        candidates = [
            (row.server_id, row.metric, row.rose_at)
            for row in rows
            if row.scope == scope
        ]
        assert candidates == [surge[:3] for surge in (root_cause, *downstream_surges)]


def test_root_causes_rank_first_regardless_of_lead_time(spark, tmp_path):
    starts = (1000, 2500, 4500, 6500)
    net_surges = [
        (f"s{n}", "net", start + 10 * n, start + 200, 1.5)
        for start in starts
        for n in range(5)
    ]
    root_causes = [
        ("s1", "disk", 1000 - 60, 1200, 0.8),
        ("s2", "disk", 2500 - 240, 2700, 0.8),
        ("s3", "mem", 4500 - 900, 4700, 0.8),
        ("s6", "net", 6500 - 90, 6700, 1.5),
    ]
    ranking_df = incident_root_cause_ranking(
        spark, fleet(tmp_path, net_surges + root_causes)
    )
    top_ranked_df = ranking_df.where("scope = 'fleet' AND place = 1").select(
        "server_id", "metric", "rose_at"
    )
    assert collect_sorted(top_ranked_df) == [cause[:3] for cause in root_causes]


def test_matches_are_most_similar_earlier_episodes(spark, small_dir):
    episodes_df = alert_episodes(spark, small_dir)
    samples_df = load_samples(spark, small_dir)
    curves = build_episode_curves(episodes_df, samples_df, Thresholds()).collect()
    matches = (
        cluster_episode_shapes(episodes_df, samples_df)
        .dropna(subset="place")
        .orderBy("place")
        .collect()
    )
    assert len(curves) > 16
    for curve in curves:
        earlier_curves = (
            other for other in curves if other.episode_start < curve.episode_start
        )
        top_similarities = sorted(
            (np.dot(curve.vector, other.vector) for other in earlier_curves),
            reverse=True,
        )[:3]
        assert [
            row.similarity for row in matches if row[:3] == curve[:3]
        ] == pytest.approx(top_similarities)


def test_injected_shapes_are_labelled_and_matched_to_earlier_episodes(spark, tmp_path):
    net_surges = [
        (f"s{n}", "net", 500 + 700 * n, 560 + 700 * n, 1.2 + n / 5) for n in range(6)
    ]
    memory_leaks = [
        (f"s{n}", "mem", 5000 + 300 * n, 5600 + 300 * n, 1.2) for n in range(5)
    ]
    data_dir = fleet(tmp_path, net_surges + memory_leaks)
    episodes_df = alert_episodes(spark, data_dir)
    samples_df = load_samples(spark, data_dir)
    rows = cluster_episode_shapes(episodes_df, samples_df, shapes=2).collect()

    shapes = {(row.report, row.shape, row.shape_episodes) for row in rows}
    assert shapes == {("net_disk", "net spike", 6), ("cpu_mem", "mem rise", 5)}
    assert [(row.report, row.server_id) for row in rows if not row.place] == [
        ("net_disk", "s0")
    ]
    assert all(
        row.similar_episode_start < row.episode_start for row in rows if row.place
    )
    top_matches = [row for row in rows if row.place == 1 and row.server_id != "s0"]
    assert len(top_matches) == 9
    assert all(
        row.similar_report == row.report and row.similarity > 0.9 for row in top_matches
    )


def test_edge_case_data_keeps_all_episodes_and_consecutive_ranks(spark, awkward_dir):
    key_cols = ["report", "server_id", "episode_start"]
    episode_keys_df = (
        incident_shape_discovery(spark, awkward_dir).select(key_cols).distinct()
    )
    assert collect_sorted(episode_keys_df) == collect_sorted(
        alert_episodes(spark, awkward_dir).select(key_cols)
    )

    ranking_pdf = (
        incident_root_cause_ranking(spark, awkward_dir).toPandas().sort_values("place")
    )
    assert not ranking_pdf.empty
    for _, candidates in ranking_pdf.groupby(["scope", "incident_start"]):
        assert list(candidates.place) == list(range(1, len(candidates) + 1))
        assert candidates.score.is_monotonic_decreasing
