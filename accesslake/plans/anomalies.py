"""Plans that score the stored logs with the baseline model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from accesslake.anomaly import incidents, tuning
from accesslake.anomaly.model import AnomalyModel, ModelStore
from accesslake.anomaly.scoring import (
    DEFAULT_THRESHOLD,
    find_anomalies,
    build_ip_points,
    score,
)
from accesslake.jobs import detection
from accesslake.operators.parsing import parse_timestamped_rows
from accesslake.operators.windows import ip_features
from accesslake.plans import sql_parts as sql
from accesslake.plans.defaults import BASELINE_MODEL
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder

_SCORED = sql.scored(sql.window_metrics_sql("access_logs", "ip"))


def ip_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly features: request count and mean response time per window and IP."""
    return ip_features(DataFolder(spark, data_dir).logs())


IP_WINDOW_FEATURES_SQL = f"SELECT * FROM {sql.window_metrics_sql('access_logs', 'ip')}"


def score_ip_windows(
    spark: SparkSession,
    data_dir: str,
    model: AnomalyModel = BASELINE_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each per-IP window by its distance to the nearest cluster centroid."""
    return score(build_ip_points(DataFolder(spark, data_dir).logs()), model, threshold)


SCORE_IP_WINDOWS_SQL = f"SELECT *, distance > 2 AS is_anomaly FROM {_SCORED}"


def export_anomalies_json(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 3, 5),
    second_run: datetime = datetime(2025, 3, 6, 0, 5),
) -> DataFrame:
    """Export anomalies to JSON in two runs, split at `first_run`, and read back the output."""
    logs_path = DataFolder(spark, data_dir).logs_path
    work_dir = new_work_folder(spark, "exports")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/anomalies"
    ModelStore(spark, model_path).save(BASELINE_MODEL)
    detection.export_anomalies(
        spark, logs_path, model_path, output_path, first_run, until=first_run
    )
    detection.export_anomalies(
        spark, logs_path, model_path, output_path, second_run, after=first_run
    )
    return detection.read_anomalies(spark, output_path).drop("cluster")


EXPORT_ANOMALIES_JSON_SQL = f"""
SELECT * EXCLUDE (cluster),
    CASE WHEN window_end <= TIMESTAMP '2025-03-05 00:00:00' THEN '20250305_000000'
        ELSE '20250306_000500' END AS run_stamp
FROM {_SCORED} WHERE distance > 2
"""


def anomaly_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each candidate threshold would raise."""
    return tuning.threshold_sweep(score_ip_windows(spark, data_dir))


ANOMALY_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold, count(distance) AS scored_points,
    count(*) FILTER (distance > threshold) AS anomaly_count,
    count(DISTINCT ip) FILTER (distance > threshold) AS flagged_ips,
    100e0 * anomaly_count / nullif(scored_points, 0) AS anomaly_rate
FROM (SELECT unnest([1, 2, 3, 5, 10, 20]) AS threshold) LEFT JOIN {_SCORED} ON true
GROUP BY threshold
"""


def calibrate_anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate per-cluster thresholds to flag 1% of windows, and save them with the model."""
    model_path = new_work_folder(spark, "calibrated-model")
    ModelStore(spark, model_path).save(BASELINE_MODEL)
    return detection.calibrate_model(
        spark, DataFolder(spark, data_dir).logs_path, model_path
    )


CALIBRATE_ANOMALY_THRESHOLD_SQL = f"""
SELECT cluster, count(*) AS point_count, threshold,
    count(*) FILTER (distance > threshold + 1e-6) AS flagged_count,
    count(*) FILTER (distance > 2) AS default_flagged_count
FROM (
    SELECT *, quantile_cont(distance, 0.99) OVER (PARTITION BY cluster) AS threshold
    FROM {_SCORED})
GROUP BY cluster, threshold
"""


def detect_anomalies_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in newly landed rows using thresholds calibrated on the stored logs."""
    data_folder = DataFolder(spark, data_dir)
    model_path = new_work_folder(spark, "calibrated-model")
    model_store = ModelStore(spark, model_path)
    model_store.save(BASELINE_MODEL)
    detection.calibrate_model(spark, data_folder.logs_path, model_path)
    return find_anomalies(parse_timestamped_rows(data_folder.raw()), model_store.load())


DETECT_ANOMALIES_CALIBRATED_SQL = f"""
SELECT landed.* FROM {sql.scored(sql.window_metrics_sql(sql.parse_timestamp_sql("raw_logs"), "ip"))} landed
LEFT JOIN ({CALIBRATE_ANOMALY_THRESHOLD_SQL}) USING (cluster)
WHERE distance > coalesce(threshold, 2) + 1e-6
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's consecutive anomalous windows into a single incident."""
    return incidents.episodes(
        find_anomalies(DataFolder(spark, data_dir).logs(), BASELINE_MODEL)
    )


ANOMALY_EPISODES_SQL = f"""
SELECT * FROM {sql.episodes_sql(f"(SELECT * FROM {_SCORED} WHERE distance > 2)")}
"""


def anomaly_endpoint_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each anomaly with its top endpoint and its distinct endpoint, error and byte counts."""
    logs = DataFolder(spark, data_dir).logs()
    return incidents.endpoint_breakdown(find_anomalies(logs, BASELINE_MODEL), logs)


ANOMALY_ENDPOINT_BREAKDOWN_SQL = f"""
WITH requests AS (
    SELECT points.*, endpoint, status_code, bytes_sent,
        count(endpoint) OVER (PARTITION BY window_start, points.ip, endpoint) AS hits
    FROM {_SCORED} points JOIN access_logs logs
        ON logs.ip IS NOT DISTINCT FROM points.ip AND {sql.WINDOW_START} = window_start
    WHERE distance > 2
)
SELECT window_start, window_end, ip, request_count, avg_response_time, distance,
    count(DISTINCT endpoint) AS distinct_endpoints,
    first(endpoint ORDER BY hits DESC, endpoint) AS top_endpoint,
    count(*) FILTER (status_code BETWEEN 400 AND 599) AS error_count,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent
FROM requests GROUP BY ALL
"""


def cluster_drift_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly traffic drift against the baseline model."""
    return tuning.hourly_drift(score_ip_windows(spark, data_dir))


CLUSTER_DRIFT_HOURLY_SQL = f"""
SELECT date_trunc('hour', window_start) AS hour_start, cluster, count(*) AS point_count,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS point_share,
    avg(distance) AS mean_distance, count(*) FILTER (distance > 2) AS anomaly_count
FROM {_SCORED} GROUP BY 1, 2
"""
