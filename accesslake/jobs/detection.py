"""Jobs that train the anomaly detector and run it over stored logs."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from accesslake.anomaly.endpoints import (
    MIN_WINDOWS,
    fit_endpoint_detectors,
    fit_endpoint_models,
)
from accesslake.anomaly.grouped import DEFAULT_CLUSTERS, DEFAULT_SEED
from accesslake.anomaly.model import ModelStore
from accesslake.anomaly.scoring import (
    DEFAULT_NORMAL_SHARE,
    as_anomaly_records,
    find_anomalies,
    build_ip_points,
    run_stamp,
)
from accesslake.anomaly.training import TrainingSet
from accesslake.anomaly.tuning import calibrate
from accesslake.functions.times import LookBack, utc_now
from accesslake.operators.lookback import (
    filter_by_window_end,
    filter_windows_by_look_back,
    filter_by_look_back,
)
from accesslake.operators.windows import WINDOW_LENGTH, flatten_window
from accesslake.sources.catalog import anomaly_table, read_logs, read_metrics
from accesslake.sources.storage import require_disjoint_paths
from accesslake.sources.table import write_table

_log = logging.getLogger(__name__)


def read_recent_points(
    spark: SparkSession, logs_path: str, look_back: LookBack
) -> DataFrame:
    """Read the logs in the look-back period and build feature points per IP and window."""
    return build_ip_points(
        filter_by_look_back(read_logs(spark, logs_path, look_back), look_back)
    )


def train_model(
    spark: SparkSession,
    logs_path: str,
    model_path: str,
    look_back: LookBack,
    k: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    scaled: bool = False,
) -> DataFrame:
    """Fit cluster centres to normal per-IP traffic and save them as the active model.

    If `scaled` is set, features are standardised first so that the much larger request counts
    don't dominate response times. The scaling parameters are saved with the model.

    Returns one row per cluster of the saved model. Raises `NoTrainingPointsError` without saving
    if no request in the look-back period has a response time.
    """
    points = read_recent_points(spark, logs_path, look_back)
    training_set = (
        TrainingSet.standardised(points) if scaled else TrainingSet.of(points)
    )
    model_store = ModelStore(spark, model_path)
    version = model_store.save(
        replace(training_set.fit(k, seed), trained_until=look_back.end)
    )
    return training_set.describe(model_store.load(version))


def refine_model(
    spark: SparkSession, logs_path: str, model_path: str, look_back: LookBack
) -> DataFrame:
    """Refit the saved model, warm-starting from its centres to keep cluster IDs stable.

    Calibrated thresholds apply to the old centres and are discarded. Returns one row per cluster,
    with the iteration count in `rounds`.
    """
    model_store = ModelStore(spark, model_path)
    old_model = model_store.load()
    training_set = TrainingSet.of(
        read_recent_points(spark, logs_path, look_back), old_model.scaling
    )
    model, iterations = training_set.refine(old_model.centres)
    model_store.save(replace(model, trained_until=look_back.end))
    return training_set.describe(model).withColumn("rounds", lit(iterations))


def calibrate_model(
    spark: SparkSession,
    logs_path: str,
    model_path: str,
    normal_share: float = DEFAULT_NORMAL_SHARE,
) -> DataFrame:
    """Calibrate per-cluster thresholds on the stored logs and save them with the model.

    `normal_share` is the fraction of each cluster's windows that fall within its threshold.
    Subsequent scoring uses these thresholds unless overridden. Returns a per-cluster report of
    flagged windows.
    """
    model_store = ModelStore(spark, model_path)
    model, report = calibrate(
        build_ip_points(read_logs(spark, logs_path)), model_store.load(), normal_share
    )
    model_store.save(model)
    return report


def export_anomalies(
    spark: SparkSession,
    logs_path: str,
    model_path: str,
    output_path: str,
    run_time: datetime | None = None,
    after: datetime | None = None,
    until: datetime | None = None,
    threshold: float | None = None,
) -> None:
    """Detect anomalies in the stored logs and write them as JSON, partitioned by `run_time`.

    `after` and `until` filter on window end time, so scheduled runs can process the logs
    incrementally. A rerun overwrites only its own partition.
    """
    run_time = run_time or utc_now()
    model = ModelStore(spark, model_path).load()
    start = after - WINDOW_LENGTH if after else datetime.min
    look_back = LookBack.between(start, until or datetime.max)
    logs = filter_by_window_end(read_logs(spark, logs_path, look_back), after, until)
    records = as_anomaly_records(find_anomalies(logs, model, threshold), run_time)
    anomaly_table(spark, output_path).overwrite_partition(run_stamp(run_time), records)
    _log.info("saved run %s in %s", run_stamp(run_time), output_path)


def read_anomalies(spark: SparkSession, anomalies_path: str) -> DataFrame:
    """Read the anomalies saved by the batch or streaming detector across all runs."""
    return flatten_window(anomaly_table(spark, anomalies_path).read(), "window")


def train_endpoint_models(
    spark: SparkSession, metrics_path: str, models_path: str
) -> DataFrame:
    """Fit and save one model per endpoint, since each has its own baseline traffic and latency."""
    require_disjoint_paths(spark, metrics_path, models_path)
    return write_table(
        fit_endpoint_models(read_metrics(spark, metrics_path)), models_path
    )


def train_endpoint_detectors(
    spark: SparkSession,
    metrics_path: str,
    detectors_path: str,
    look_back: LookBack,
    normal_share: float = DEFAULT_NORMAL_SHARE,
    min_windows: int = MIN_WINDOWS,
) -> DataFrame:
    """Fit and save a detector with its own threshold for each endpoint in the look-back period."""
    require_disjoint_paths(spark, metrics_path, detectors_path)
    metrics = filter_windows_by_look_back(
        read_metrics(spark, metrics_path, look_back), look_back
    )
    detectors = fit_endpoint_detectors(
        metrics, normal_share=normal_share, min_windows=min_windows
    )
    return write_table(detectors, detectors_path)
