"""Model training plans. K-means has no unique solution, so these plans have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accesslake.anomaly.endpoints import endpoint_anomalies
from accesslake.anomaly.model import FEATURES, ModelStore
from accesslake.anomaly.scoring import build_ip_points, score, with_standard_scores
from accesslake.anomaly.selection import compare_cluster_counts
from accesslake.anomaly.training import TrainingSet
from accesslake.anomaly.tuning import daily_backtest
from accesslake.functions.times import LookBack
from accesslake.jobs import detection
from accesslake.jobs.metrics import build_metrics
from accesslake.operators.lookback import filter_windows_by_look_back
from accesslake.operators.windows import WINDOW_COLUMNS
from accesslake.plans.defaults import HISTORY_LOOK_BACK, BASELINE_MODEL
from accesslake.sources.catalog import endpoint_anomalies_table
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder
from accesslake.sources.topics import EARLIEST
from accesslake.streaming.detection import start_detector, start_endpoint_scoring
from accesslake.streaming.run import StreamRun, await_query

_HOURS_PER_WEEK = 7 * 24


def train_anomaly_model(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Train and save a three-cluster model of normal per-IP traffic, and return its summary."""
    logs_path = DataFolder(spark, data_dir).logs_path
    return detection.train_model(spark, logs_path, new_work_folder(spark, "model"), day)


def detect_anomalies_batch(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Train on the last day, then detect and save anomalies across the full history."""
    logs_path = DataFolder(spark, data_dir).logs_path
    work_dir = new_work_folder(spark, "batch-detector")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/anomalies"
    detection.train_model(spark, logs_path, model_path, day)
    detection.export_anomalies(spark, logs_path, model_path, output_path)
    return _read_saved_anomalies(spark, model_path, output_path)


def detect_anomalies_live(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Train on the last day, then stream the topic and save anomalies as their windows close."""
    data = DataFolder(spark, data_dir)
    work_dir = new_work_folder(spark, "live-detector")
    model_path = f"{work_dir}/model"
    output_path = f"{work_dir}/anomalies"
    run = StreamRun(f"{work_dir}/checkpoint", start=EARLIEST, drain=True)
    await_query(
        start_detector(
            spark, data.topic, data.logs_path, model_path, output_path, run, day
        )
    )
    return _read_saved_anomalies(spark, model_path, output_path)


def _read_saved_anomalies(
    spark: SparkSession, model_path: str, output_path: str
) -> DataFrame:
    """Read the saved JSON anomalies and add the model's cluster centres as a column."""
    centres = ModelStore(spark, model_path).load().centres_text()
    anomalies = detection.read_anomalies(spark, output_path)
    return anomalies.select(
        *WINDOW_COLUMNS, "ip", *FEATURES, "distance", lit(centres).alias("centres")
    )


def detect_anomalies_scaled(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Train on the last day's standardised features, and score the same windows.

    Distances are in standard deviations, so response time and request count carry equal weight.
    """
    logs_path = DataFolder(spark, data_dir).logs_path
    model_path = new_work_folder(spark, "scaled-model")
    detection.train_model(spark, logs_path, model_path, day, scaled=True)
    model = ModelStore(spark, model_path).load()
    points = detection.read_recent_points(spark, logs_path, day)
    scored = with_standard_scores(score(points, model), model)
    z_score_columns = ("count_z", "time_z", "centre_count_z", "centre_time_z")
    return scored.select(
        *WINDOW_COLUMNS, "ip", *FEATURES, *z_score_columns, "distance", "is_anomaly"
    )


def refine_saved_centres(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Refit the baseline model on the last day, preserving its cluster IDs."""
    model_path = new_work_folder(spark, "refined-model")
    ModelStore(spark, model_path).save(BASELINE_MODEL)
    return detection.refine_model(
        spark, DataFolder(spark, data_dir).logs_path, model_path, day
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Compare models with two to eight clusters by cost and silhouette score."""
    points = detection.read_recent_points(
        spark, DataFolder(spark, data_dir).logs_path, day
    )
    return compare_cluster_counts(TrainingSet.of(points))


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each day's alerts using a model trained on the previous day."""
    return daily_backtest(build_ip_points(DataFolder(spark, data_dir).logs()))


def endpoint_anomaly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one model per endpoint, since each has its own baseline load and latency."""
    metrics_path = DataFolder(spark, data_dir).metrics_path
    return detection.train_endpoint_models(
        spark, metrics_path, new_work_folder(spark, "models")
    )


def endpoint_window_anomalies(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Train on the preceding week and return the last day's anomalous or unmodelled metric rows."""
    data = DataFolder(spark, data_dir)
    detectors_path = new_work_folder(spark, "endpoint-detectors")
    prior_week = LookBack(day.start, _HOURS_PER_WEEK)
    detectors = detection.train_endpoint_detectors(
        spark, data.metrics_path, detectors_path, prior_week
    )
    return endpoint_anomalies(
        filter_windows_by_look_back(data.metrics(), day), detectors
    )


def stream_endpoint_anomalies(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Stream the topic and return the closed endpoint windows that are anomalous or have no model.

    The detectors are trained on a week of the logs table, which covers the same servers' traffic.
    """
    data = DataFolder(spark, data_dir)
    work_dir = new_work_folder(spark, "live-endpoint-anomalies")
    metrics = build_metrics(spark, data.logs_path, f"{work_dir}/metrics")
    week = LookBack(day.end, _HOURS_PER_WEEK)
    detectors = detection.train_endpoint_detectors(
        spark, metrics.path, f"{work_dir}/detectors", week
    )
    run = StreamRun(f"{work_dir}/checkpoint", start=EARLIEST, drain=True)
    await_query(
        start_endpoint_scoring(spark, data.topic, detectors, f"{work_dir}/output", run)
    )
    return (
        endpoint_anomalies_table(spark, f"{work_dir}/output").read().drop("window_date")
    )
