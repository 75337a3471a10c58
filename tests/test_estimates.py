"""Tests that approximate queries and ML models meet their accuracy guarantees."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from rackpulse.metrics import METRICS
from rackpulse.operators.messages import filter_valid_messages
from rackpulse.operators.readings import load_readings
from rackpulse.plans.fleet import lookalikes, sketches
from rackpulse.plans.models import early_warning, forecast, multivariate, workloads
from rackpulse.sources.topics import load_records
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return load_readings(spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def cpu(spark, medium_dir):
    return load_readings(spark, medium_dir, ["cpu"])


def expected_holdout_start(readings):
    earliest = readings.ts_sec.min()
    latest = readings.ts_sec.max()
    return (earliest + (latest - earliest) * 0.8) // 60 * 60


def minute_means(readings):
    cpu_readings = readings[readings.metric == "cpu"]
    return cpu_readings.groupby(
        ["server_id", cpu_readings.ts_sec // 60 * 60]
    ).value.mean()


def read_evaluation_scores(output_dir):
    return json.loads(next((output_dir / "evaluation").glob("part-*")).read_text())


def test_percentile_rank_error_is_within_half_a_point(spark, data_dir, readings):
    rows = sketches.approx_metric_percentiles(spark, data_dir).collect()
    hours = readings.ts_sec // 3600 * 3600
    assert len(rows) == 4 * (readings.groupby(["metric", hours]).ngroups + len(METRICS))
    for row in rows:
        in_period = (hours == row.hour_start) | (row.hour_start is None)
        values = readings.value[(readings.metric == row.metric) & in_period]
        assert row.readings == len(values)
        assert (values < row.estimate).mean() * 100 <= row.pct + 0.5
        assert (values <= row.estimate).mean() * 100 >= row.pct - 0.5


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    messages = (
        filter_valid_messages(load_records(spark, data_dir))
        .drop("appended_at")
        .toPandas()
    )
    buckets = messages.ts_sec // 300 * 300
    rows = sketches.approx_active_servers(spark, data_dir).collect()
    assert len(rows) == messages.groupby(["metric", buckets]).ngroups + len(METRICS)
    for row in rows:
        in_period = (buckets == row.bucket_start) | (row.bucket_start is None)
        group = messages[(messages.metric == row.metric) & in_period]
        assert row.messages == len(group)
        assert row.servers == pytest.approx(group.server_id.nunique(), rel=0.05)
        assert row.samples == pytest.approx(
            len(set(zip(group.server_id, group.ts_sec))), rel=0.05
        )


def test_similar_servers_are_accurate_on_multi_day_uncorrelated_loads(
    compiling, tmp_path
):
    loads = np.random.default_rng(11).uniform(0, 100, size=(1500, 3 * 1440))
    servers, minutes = np.indices(loads.shape).reshape(2, -1)
    table = pd.DataFrame(
        {"server": servers, "ts_sec": 60 * minutes, "value": loads.ravel()}
    )
    table.to_parquet(tmp_path / "loads.parquet", row_group_size=500_000)
    readings = compiling.read.parquet(f"{tmp_path}/loads.parquet").selectExpr(
        "'cpu' AS metric", "string(server) AS server_id", "ts_sec", "value"
    )
    results = lookalikes.find_similar_servers(readings).toPandas()

    similarities = np.corrcoef(loads) - 2 * np.eye(len(loads))
    server_ids = results.server_id.astype(int)
    peer_ids = results.peer_id.astype(int)
    assert len(results) == 4500 and np.allclose(
        results.similarity, similarities[server_ids, peer_ids]
    )
    assert (results.similarity >= np.sort(similarities)[server_ids, -3] - 0.01).all()


def test_similar_servers_are_near_optimal_with_exact_similarity_scores(
    spark, data_dir, readings
):
    means = minute_means(readings).unstack()
    means = means[
        (means.count(axis=1) >= 10) & (means.max(axis=1) - means.min(axis=1) > 0.01)
    ]
    profiles = means.sub(means.mean(axis=1), axis=0).fillna(0)
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = profiles @ profiles.T

    cpu_readings = load_readings(spark, data_dir, ["cpu"])
    rows = lookalikes.find_similar_servers(cpu_readings).collect()
    assert sorted(row[:2] for row in rows) == [
        (s, n) for s in profiles.index for n in (1, 2, 3)
    ]
    near_optimal_count = 0
    for row in rows:
        peer_similarities = similarities[row.server_id].drop(row.server_id)
        assert row.similarity == pytest.approx(peer_similarities[row.peer_id], abs=1e-9)
        near_optimal_count += (
            row.similarity >= peer_similarities.nlargest(3).min() - 0.01
        )
    assert near_optimal_count == len(rows)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir, readings):
    wide = readings.pivot(
        index=["server_id", "ts_sec"], columns="metric", values="value"
    ).dropna()
    expected = {}
    for _, points in wide.groupby("server_id"):
        is_train = points.index.get_level_values("ts_sec") < expected_holdout_start(
            readings
        )
        if is_train.sum() >= 30:
            precision = np.linalg.inv(
                np.cov(points[is_train].T, bias=True) + 0.01 * np.eye(4)
            )
            for key, deviation in (
                points[~is_train] - points[is_train].mean()
            ).iterrows():
                expected[key] = (is_train.sum(), deviation @ precision @ deviation)

    rows = multivariate.multivariate_anomaly_scores(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        assert (row.training_points, row.score) == pytest.approx(
            expected[row[:2]], rel=1e-8
        )
        assert row.is_anomaly == (row.score > 18.47)


def test_servers_are_assigned_to_nearest_cluster_centroid(spark, data_dir, readings):
    means = readings.pivot_table("value", "server_id", "metric")[list(METRICS)].dropna()
    assignments = workloads.server_workload_clusters(spark, data_dir).toPandas()
    assignments = assignments.set_index("server_id").sort_index()
    assert list(assignments.index) == list(means.index)
    assert np.allclose(assignments.iloc[:, :4], means)
    assert set(assignments.cluster_id) == set(range(5))

    # Skip centring: it does not affect distances, and a large outlier would cause precision loss.
    points = means / means.std(ddof=0)
    centroids = points.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(assignments.cluster_id) == list(distances.argmin(axis=1))
    assert np.allclose(assignments.distance, distances.min(axis=1))


def test_forecast_model_beats_naive_baseline_and_can_be_reloaded(cpu, tmp_path):
    result_df = forecast.run_cpu_forecast(cpu, str(tmp_path))
    results = result_df.toPandas()
    readings = cpu.toPandas()
    means = minute_means(readings)
    expected = [
        (server, minute, mean_cpu, means[server, minute + 120])
        for (server, minute), mean_cpu in means.items()
        if minute >= expected_holdout_start(readings)
        and (server, minute + 120) in means.index
    ]
    ordered = results.sort_values(
        ["server_id", "minute_start"], ignore_index=True
    ).iloc[:, :4]
    pd.testing.assert_frame_equal(
        ordered, pd.DataFrame(expected, columns=ordered.columns)
    )

    scores = read_evaluation_scores(tmp_path)
    for name, predicted in {
        "rmse": results.predicted_cpu,
        "no_change_rmse": results.current_cpu,
    }.items():
        assert scores[name] == pytest.approx(
            np.sqrt(np.mean((predicted - results.actual_cpu) ** 2))
        )
    assert scores["rmse"] <= 0.9 * scores["no_change_rmse"]

    # The saved model must reproduce a forecast using only the readings available at prediction time.
    minute = int(results.minute_start.min())
    features_df = forecast.forecast_cases(cpu.where(f"ts_sec < {minute + 60}"))
    rescored_df = forecast.predict(
        LinearRegressionModel.load(str(tmp_path / "model")), features_df
    )
    minute_filter = f"minute_start = {minute}"
    original_df = result_df.where(minute_filter).select("server_id", "predicted_cpu")
    assert_same_rows(
        original_df,
        rescored_df.where(minute_filter).join(original_df, "server_id", "left_semi"),
    )


def test_early_warning_model_meets_auc_target_and_can_be_reloaded(cpu, tmp_path):
    result_df = early_warning.run_early_warning(cpu, str(tmp_path))
    results = result_df.toPandas()
    readings = cpu.toPandas()
    breach_keys = set(
        zip(*readings[readings.value > 81.48][["server_id", "ts_sec"]].to_numpy().T)
    )
    is_holdout = readings.ts_sec.between(
        expected_holdout_start(readings), readings.ts_sec.max() - 60
    )
    expected = [
        (
            server,
            ts_sec,
            value,
            any((server, ts_sec + offset) in breach_keys for offset in range(1, 61)),
        )
        for _, server, ts_sec, value in readings[
            is_holdout & (readings.value <= 81.48)
        ].to_numpy()
    ]
    assert sorted(results.iloc[:, :4].itertuples(index=False)) == sorted(expected)

    n_positive = results.breached.sum()
    n_negative = (~results.breached).sum()
    auc = (
        results.risk.rank()[results.breached].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert results.risk.between(0, 1).all()
    assert auc >= 0.7
    assert read_evaluation_scores(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    cutoff_ts = int(results.ts_sec.min()) + 30
    features_df = early_warning.warning_cases(
        cpu.where(f"ts_sec <= {cutoff_ts}"), 81.48
    )
    rescored_df = early_warning.predict_breach_risk(
        LogisticRegressionModel.load(str(tmp_path / "model")), features_df
    )
    original_df = result_df.where(f"ts_sec <= {cutoff_ts}").select(
        "server_id", "ts_sec", "risk"
    )
    assert_same_rows(
        original_df, rescored_df.join(original_df, ["server_id", "ts_sec"], "left_semi")
    )


def test_models_fall_back_when_training_data_is_insufficient(spark, tmp_path):
    timestamps = [0, *range(9000, 9400, 20)]
    readings = make_df(
        spark, [("cpu", "a", ts_sec, ts_sec % 97.0) for ts_sec in timestamps]
    )
    forecasts = forecast.run_cpu_forecast(readings, str(tmp_path)).collect()
    assert forecasts and all(row.predicted_cpu == row.current_cpu for row in forecasts)
    risks = early_warning.run_early_warning(readings, str(tmp_path)).collect()
    assert risks and all(0 <= row.risk <= 1 for row in risks)
    assert not read_evaluation_scores(tmp_path)["trained"]
