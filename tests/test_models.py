"""Test fitted models against brute-force calculations on the same points."""

import json
import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from accesslake.anomaly import grouped
from accesslake.anomaly.endpoints import (
    endpoint_anomalies,
    fit_endpoint_detectors,
    fit_endpoint_models,
)
from accesslake.anomaly.lloyd import update_centres
from accesslake.anomaly.model import (
    FEATURES,
    AnomalyModel,
    ModelMissingError,
    ModelStore,
    Scale,
)
from accesslake.anomaly.scoring import find_anomalies, build_ip_points, score
from accesslake.anomaly.selection import compare_cluster_counts
from accesslake.anomaly.training import NoTrainingPointsError, TrainingSet, fit_scaling
from accesslake.functions.times import LookBack
from accesslake.jobs.detection import calibrate_model, train_model
from accesslake.operators.windows import window_metrics
from accesslake.plans import sql_parts as sql
from accesslake.plans import training
from accesslake.plans.defaults import HISTORY_LOOK_BACK, BASELINE_MODEL
from accesslake.plans.streams import STREAM_IP_FEATURES_SQL
from accesslake.schema import LOG_SCHEMA, METRICS_SCHEMA
from accesslake.sources.data_folder import DataFolder
from tests.support import (
    append_parquet_file,
    parse_test_time,
    frame,
    create_logs_df,
    request,
    collect_sorted_rows,
    run_sql,
)

CENTRE_COLUMNS = ("centre_request_count", "centre_response_time")


def load_points(data_dir: str, windows_sql: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"FROM {windows_sql} WHERE avg_response_time IS NOT NULL"
    ).to_pandas()


def to_feature_matrix(points: pd.DataFrame, columns=FEATURES) -> np.ndarray:
    return points[list(columns)].to_numpy(float)


def load_last_day_features(data_dir: str) -> np.ndarray:
    return to_feature_matrix(
        load_points(data_dir, sql.window_metrics_sql(sql.LAST_DAY_LOGS, "ip"))
    )


def create_points_df(spark, points, **extra_fields):
    rows = [dict(zip(FEATURES, point)) | extra_fields for point in points]
    return frame(
        spark, rows, "endpoint string, request_count long, avg_response_time double"
    )


def assign_clusters(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    distances = np.stack(
        [np.linalg.norm(points - centre, axis=1) for centre in centres]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def assert_converged(points: np.ndarray, centres, k: int = 3) -> None:
    """Assert there are min(k, distinct points) clusters and another iteration barely reduces cost."""
    clusters, distances = assign_clusters(points, centres)
    assert len(set(clusters)) == len(centres) == min(k, len(np.unique(points, axis=0)))
    points_by_cluster = [points[clusters == cluster] for cluster in range(len(centres))]
    next_cost = sum(
        ((members - members.mean(axis=0)) ** 2).sum() for members in points_by_cluster
    )
    assert next_cost >= 0.998 * (distances**2).sum()


def test_trained_model(spark, data_dir):
    points = load_last_day_features(data_dir)
    model = training.train_anomaly_model(spark, data_dir).toPandas()
    centres = to_feature_matrix(model, CENTRE_COLUMNS)
    assert_converged(points, centres)
    assert centres.tolist() == sorted(centres.tolist())
    clusters, distances = assign_clusters(points, centres)
    assert model.point_count.tolist() == np.bincount(clusters).tolist()
    assert model.cost.tolist() == pytest.approx(np.bincount(clusters, distances**2))


@pytest.mark.parametrize(
    ("plan", "windows"),
    [
        pytest.param(
            training.detect_anomalies_batch,
            sql.window_metrics_sql("access_logs", "ip"),
            id="batch",
        ),
        pytest.param(
            training.detect_anomalies_live, f"({STREAM_IP_FEATURES_SQL})", id="live"
        ),
    ],
)
def test_detector_flags_exactly_the_windows_above_distance_threshold(
    spark, data_dir, plan, windows
):
    anomalies = plan(spark, data_dir).toPandas()
    (centres,) = map(json.loads, anomalies.centres.unique())
    assert_converged(load_last_day_features(data_dir), centres)
    points = load_points(data_dir, windows)
    points["distance"] = assign_clusters(to_feature_matrix(points), centres)[1]
    actual, expected = (
        pdf.sort_values(["window_start", "ip"]).reset_index(drop=True)
        for pdf in (anomalies.drop(columns="centres"), points[points.distance > 2])
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_scaled_detector(spark, data_dir):
    scored = training.detect_anomalies_scaled(spark, data_dir).toPandas()
    points = to_feature_matrix(scored)
    assert len(points) == len(load_last_day_features(data_dir))
    z_scores = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    assert to_feature_matrix(scored, ["count_z", "time_z"]) == pytest.approx(z_scores)
    assigned_centres = to_feature_matrix(scored, ["centre_count_z", "centre_time_z"])
    centres = np.unique(assigned_centres, axis=0)
    assert_converged(z_scores, centres)
    clusters, distances = assign_clusters(z_scores, centres)
    assert (centres[clusters] == assigned_centres).all()
    assert scored.distance.tolist() == pytest.approx(distances)
    assert (scored.is_anomaly == (distances > 2)).all()


def test_refined_centres(spark, data_dir):
    points = load_last_day_features(data_dir)
    centres = np.array(BASELINE_MODEL.centres)
    for iterations in range(1, 21):
        clusters = assign_clusters(points, centres)[0]
        previous_centres = centres.copy()
        for cluster in set(clusters):
            centres[cluster] = points[clusters == cluster].mean(axis=0)
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    refined = training.refine_saved_centres(spark, data_dir).toPandas()
    clusters, distances = assign_clusters(points, centres)
    assert to_feature_matrix(refined, CENTRE_COLUMNS) == pytest.approx(centres)
    assert refined.point_count.tolist() == np.bincount(clusters, minlength=3).tolist()
    assert refined.cost.tolist() == pytest.approx(
        np.bincount(clusters, distances**2, minlength=3)
    )
    assert set(refined.rounds) == {iterations}


def mean_silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    sizes, silhouettes = np.bincount(clusters), []
    for point, cluster in zip(points, clusters):
        sums = np.bincount(clusters, ((points - point) ** 2).sum(axis=1))
        cohesion = sums[cluster] / max(sizes[cluster] - 1, 1)
        separation = np.delete(sums / sizes, cluster).min()
        silhouettes.append(
            (separation - cohesion) / max(cohesion, separation)
            if sizes[cluster] > 1
            else 0
        )
    return np.mean(silhouettes)


def test_selects_cluster_count_with_highest_silhouette(spark, data_dir):
    points = load_last_day_features(data_dir)
    models = training.choose_cluster_count(spark, data_dir).collect()
    assert [model.k for model in models] == list(range(2, 9))
    for model in models:
        assert_converged(points, json.loads(model.centres), model.k)
        clusters, distances = assign_clusters(points, json.loads(model.centres))
        assert model.cost == pytest.approx((distances**2).sum())
        assert model.silhouette == pytest.approx(mean_silhouette(points, clusters))
    assert [m for m in models if m.is_best] == [
        max(models, key=lambda model: model.silhouette)
    ]


def test_tie_selects_smaller_k_and_single_cluster_has_null_silhouette(spark):
    training_set = TrainingSet.of(create_points_df(spark, [(1, 0.1), (9, 0.1)] * 3))
    tied_df = compare_cluster_counts(training_set, [2, 3])
    assert collect_sorted_rows(tied_df, "k", "silhouette", "is_best") == [
        (2, 1.0, True),
        (3, 1.0, False),
    ]
    single_cluster_df = compare_cluster_counts(
        TrainingSet.of(create_points_df(spark, [(1, 0.1)] * 3)), [2]
    )
    assert collect_sorted_rows(single_cluster_df) == [
        (2, "[[1.0, 0.1]]", 0.0, None, False)
    ]


def test_daily_backtest(spark, data_dir):
    points = load_points(data_dir, sql.window_metrics_sql("access_logs", "ip"))
    points_by_day = {
        day: to_feature_matrix(group)
        for day, group in points.groupby(points.window_start.dt.date)
    }
    rows = training.daily_retrain_backtest(spark, data_dir).collect()
    assert sorted(row.log_date for row in rows) == [
        d for d in points_by_day if d - timedelta(1) in points_by_day
    ]
    for row in rows:
        training_points = points_by_day[row.log_date - timedelta(1)]
        centres = json.loads(row.centres)
        assert_converged(training_points, centres)
        distances = assign_clusters(points_by_day[row.log_date], centres)[1]
        assert (row.training_points, row.scored_points) == (
            len(training_points),
            len(distances),
        )
        assert row.mean_distance == pytest.approx(distances.mean())
        assert row.anomaly_count == (distances > 2).sum()


def test_backtest_centres_match_standalone_training(spark, sample_dir):
    points_df = build_ip_points(DataFolder(spark, sample_dir).logs())
    for row in training.daily_retrain_backtest(spark, sample_dir).collect():
        previous_day_df = points_df.where(
            f"date(window_start) = DATE '{row.log_date}' - 1"
        ).repartition(3)
        centres = TrainingSet.of(previous_day_df).fit().centres
        assert np.array(json.loads(row.centres)) == pytest.approx(np.array(centres))


def test_fit_raises_when_not_converged(spark, monkeypatch):
    # The first three points share a grid cell, so initialisation is one centre short
    # and the fit cannot converge in a single iteration.
    metrics_df = create_points_df(spark, [(1, 1.0), (1, 1.001), (1, 1.002), (1, 500.0)])
    monkeypatch.setattr(grouped, "MAX_ITERATIONS", 1)
    with pytest.raises(grouped.ConvergenceError):
        fit_endpoint_models(metrics_df)


def assert_endpoint_models(models: list, metrics: pd.DataFrame) -> None:
    points_by_endpoint = {
        None if pd.isna(endpoint) else endpoint: to_feature_matrix(group)
        for endpoint, group in metrics.groupby("endpoint", dropna=False)
    }
    assert len(models) == len(points_by_endpoint)
    for model in models:
        points = points_by_endpoint[model.endpoint]
        centres = json.loads(model.centres)
        assert_converged(points, centres)
        distances = assign_clusters(points, centres)[1]
        assert (model.point_count, model.anomaly_count) == (
            len(points),
            (distances > 2).sum(),
        )
        assert model.cost == pytest.approx((distances**2).sum())


def test_endpoint_models(spark, data_dir):
    models = training.endpoint_anomaly_models(spark, data_dir).collect()
    assert_endpoint_models(models, load_points(data_dir, "endpoint_windows"))


STORED_ENDPOINT_WINDOWS = f"""
SELECT unnest(time_window), endpoint, request_count, avg_response_time FROM endpoint_windows
WHERE time_window.start >= {sql.DAY_START} AND time_window."end" <= {sql.DAY_END}
"""
LIVE_ENDPOINT_WINDOWS = f"""
SELECT * FROM {sql.window_metrics_sql(sql.EVENTS, "endpoint")} WHERE {sql.is_window_closed_sql(sql.EVENTS)}
"""


EARLIER_STORED_FILTER = f'time_window.end <= TIMESTAMP_NTZ "{HISTORY_LOOK_BACK.start}"'
EARLIER_LOGGED_FILTER = f"""time_window.end <= TIMESTAMP_NTZ "{HISTORY_LOOK_BACK.end}"
    AND time_window.start >= TIMESTAMP_NTZ "{HISTORY_LOOK_BACK.end - timedelta(7)}" """


@pytest.mark.parametrize("live", [False, True], ids=["stored", "live"])
def test_windows_are_scored_with_per_endpoint_models(spark, data_dir, live):
    data = DataFolder(spark, data_dir)
    plan, windows_sql, history_df = (
        (training.endpoint_window_anomalies, STORED_ENDPOINT_WINDOWS, data.metrics()),
        (
            training.stream_endpoint_anomalies,
            LIVE_ENDPOINT_WINDOWS,
            window_metrics(data.logs()),
        ),
    )[live]
    history_df = history_df.where(
        EARLIER_LOGGED_FILTER if live else EARLIER_STORED_FILTER
    )
    detectors = {
        detector.endpoint: detector
        for detector in fit_endpoint_detectors(history_df).collect()
    }
    expected, anomaly_flags = Counter(), []
    for row in run_sql(data_dir, windows_sql).to_pylist():
        model = detectors.get(row["endpoint"])
        if model is None:
            expected[to_six_places([*row.values(), None, None, None, "no_model"])] += 1
        elif row["avg_response_time"] is not None:
            point = np.array([[row[name] for name in FEATURES]]) / [
                model.count_unit,
                model.time_unit,
            ]
            (cluster,), (distance,) = assign_clusters(point, json.loads(model.centres))
            anomaly_flags.append(distance > model.threshold)
            anomaly_row = to_six_places(
                [*row.values(), cluster, distance, model.threshold, "anomaly"]
            )
            expected[anomaly_row] += int(anomaly_flags[-1])
    assert expected and sum(anomaly_flags) <= 0.05 * len(anomaly_flags)
    assert Counter(map(to_six_places, plan(spark, data_dir).collect())) == expected


def test_endpoint_detectors_flag_injected_spikes_with_few_false_positives(
    spark, as_if_large
):
    rng = np.random.default_rng(4)

    def create_metrics_df(windows_per_endpoint: int, *injected_rows: tuple):
        normal_rows = [
            (
                f"/{request_rate}",
                int(rng.poisson(request_rate)) + 1,
                latency * rng.lognormal(0, 0.2),
            )
            for request_rate, latency in [(2, 0.2), (40, 4.0), (5000, 0.5)]
            for _ in range(windows_per_endpoint)
        ]
        window = {
            "time_window": {
                "start": parse_test_time("10:00"),
                "end": parse_test_time("10:05"),
            }
        }
        rows = [
            window | dict(zip(("endpoint", *FEATURES), row))
            for row in [*normal_rows, *injected_rows]
        ]
        return frame(spark, rows, METRICS_SCHEMA)

    injected = {("/2", 40, 0.2): "anomaly", ("/5000", 5000, 2.0): "anomaly"}
    injected |= {("/rare", 1, 1.0): "no_model", (None, 1, None): "no_model"}
    detectors_df = fit_endpoint_detectors(create_metrics_df(300, ("/rare", 1, 1.0)))
    anomalies_df = endpoint_anomalies(create_metrics_df(500, *injected), detectors_df)
    verdicts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(anomalies_df, "endpoint", *FEATURES, "verdict")
    }
    assert injected.items() <= verdicts.items()
    assert len(verdicts) - len(injected) < 0.05 * 1500


def to_six_places(row) -> tuple:
    return tuple(
        round(value, 6) if isinstance(value, float) else value for value in row
    )


def test_fits_endpoints_exceeding_per_task_point_limit(spark, as_if_large):
    rng = np.random.default_rng(3)
    dispersed_points = zip(
        rng.integers(1, 40, 9000).tolist(), rng.lognormal(1, 1, 9000).tolist()
    )
    dense_points = [(1, latency) for latency in rng.normal(1, 1e-6, 5000).tolist()] + [
        (10**6, 60.0)
    ]
    metrics_df = create_points_df(spark, dispersed_points).union(
        create_points_df(spark, dense_points, endpoint="/huddled")
    )
    assert_endpoint_models(
        fit_endpoint_models(metrics_df).collect(), metrics_df.toPandas()
    )


def test_model_trained_on_normal_traffic_flags_only_slow_and_high_volume_ips(
    spark, tmp_path
):
    normal_logs = [
        request("10:00", ip=f"192.0.2.{host}", response_time=0.5 + host / 100)
        for host in range(60)
        for _ in range((1, 6, 20)[host % 3])
    ]
    logs_path = append_parquet_file(tmp_path / "logs", normal_logs, LOG_SCHEMA)
    model_path = f"{tmp_path}/model"
    train_model(spark, logs_path, model_path, LookBack(parse_test_time("11:00")))
    anomalous_logs = [request("12:00", ip="slow", response_time=10.0)]
    anomalous_logs += [request("12:00", ip="flood")] * 50
    model = ModelStore(spark, model_path).load()
    anomalies_df = find_anomalies(
        create_logs_df(spark, normal_logs + anomalous_logs), model
    )
    assert collect_sorted_rows(anomalies_df, "ip") == [("flood",), ("slow",)]


def test_training_without_response_times_raises_and_saves_no_model(spark, tmp_path):
    logs_path = append_parquet_file(
        tmp_path / "logs", [request("10:00", response_time=None)], LOG_SCHEMA
    )
    with pytest.raises(NoTrainingPointsError):
        train_model(
            spark, logs_path, f"{tmp_path}/model", LookBack(parse_test_time("11:00"))
        )
    with pytest.raises(ModelMissingError):
        ModelStore(spark, f"{tmp_path}/model").load()


def test_scoring_requires_model(spark):
    with pytest.raises(ModelMissingError):
        score(create_points_df(spark, []), None)
    with pytest.raises(ModelMissingError):
        AnomalyModel(centres=())


def test_tie_selects_lower_cluster_index_and_threshold_is_exclusive(spark):
    scored_df = score(
        create_points_df(spark, [(3, 1.0), (8, 5.0)]), AnomalyModel(((5, 1), (1, 1)))
    )
    assert collect_sorted_rows(scored_df, "cluster", "distance", "is_anomaly") == [
        (0, 2.0, False),
        (0, 5.0, True),
    ]


def test_empty_cluster_centre_is_unchanged(spark):
    training_set = TrainingSet.of(create_points_df(spark, [(1, 1.0), (3, 1.0)]))
    model, iterations = training_set.refine([(50.0, 9.0), (0.0, 0.0)])
    assert iterations == 2
    assert collect_sorted_rows(training_set.describe(model)) == [
        (0, 50.0, 9.0, 0, 0.0),
        (1, 2.0, 1.0, 2, 2.0),
    ]


def test_fit_converges_at_floating_point_precision_limit(spark):
    near_duplicates = [(1, 0.3), (1, math.nextafter(0.3, 1))]
    training_set = TrainingSet.of(
        create_points_df(spark, [*near_duplicates, (5, 1.0), (9, 1.0)])
    )
    assert (
        update_centres(
            training_set.with_centres([near_duplicates[1], (5, 1.0), (9, 1.0)]), 3
        )
        .first()
        .settled
    )
    assert [x for x, _ in training_set.fit().centres] == [1, 5, 9]


@pytest.mark.parametrize("prepare", [TrainingSet.of, TrainingSet.standardised])
def test_infinite_response_time_does_not_affect_model(spark, prepare):
    finite_points = [(1, 1.0), (2, 1.0), (9, 3.0), (10, 3.0)]
    model_with_inf = prepare(
        create_points_df(spark, [*finite_points, (1, math.inf)])
    ).fit(2)
    clean_model = prepare(create_points_df(spark, finite_points)).fit(2)
    assert np.array(model_with_inf.centres) == pytest.approx(
        np.array(clean_model.centres)
    )


def test_constant_feature_has_zero_stddev(spark):
    points_df = create_points_df(
        spark, [(count, 0.1) for count in (1, 2, 3)] * 7
    ).repartition(5)
    assert fit_scaling(points_df)[1].stddev == 0


def test_model_store_loads_latest_version_with_all_fields(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    scaling = (Scale(1.5, 0.1), Scale(0.3, 0.0))
    latest_model = AnomalyModel(
        ((0.1, 1 / 3),),
        scaling,
        thresholds=(0.7,),
        trained_until=parse_test_time("10:00"),
    )
    assert (store.save(BASELINE_MODEL), store.save(latest_model)) == (1, 2)
    assert (store.load(), store.load(1)) == (latest_model, BASELINE_MODEL)


def test_calibrated_thresholds_are_saved_and_used_for_scoring(spark, tmp_path):
    rows = [
        request("10:00", ip=str(step), response_time=step / 100) for step in range(101)
    ]
    store = ModelStore(spark, f"{tmp_path}/model")
    model = AnomalyModel(((1, 0), (99, 0)))
    store.save(model)
    calibrate_model(
        spark,
        append_parquet_file(tmp_path / "logs", rows, LOG_SCHEMA),
        f"{tmp_path}/model",
    )
    assert store.load() == replace(model, thresholds=(0.99, 2.0))
    assert collect_sorted_rows(
        find_anomalies(create_logs_df(spark, rows), store.load()), "ip"
    ) == [("100",)]
