"""Anomaly scoring as a projection, so it needs no shuffle and works on streaming DataFrames."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, lit, sqrt

from accesslake.anomaly.model import AnomalyModel, ModelMissingError, scale_features
from accesslake.functions.centres import centres_literal, nearest, squared_distances
from accesslake.functions.times import as_utc
from accesslake.operators.windows import ALLOWED_LATENESS, ip_features, nest_window

DEFAULT_THRESHOLD = 2.0
DEFAULT_NORMAL_SHARE = 0.99
# Rounding tolerance: a calibrated threshold is an observed distance, so many points lie on it.
CALIBRATION_MARGIN = 1e-6

RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def build_ip_points(
    logs: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Build per-IP window features, dropping windows that have no response time to score."""
    return ip_features(logs, lateness=lateness).filter(
        col("avg_response_time").isNotNull()
    )


def score(
    points: DataFrame, model: AnomalyModel | None, threshold: float | None = None
) -> DataFrame:
    """Add each point's nearest `cluster`, the Euclidean `distance` to it, and `is_anomaly`.

    A point is anomalous if its distance is strictly greater than `threshold`, which defaults to
    the model's calibrated thresholds, or to `DEFAULT_THRESHOLD` if the model has none.
    """
    if model is None:
        raise ModelMissingError("train or load a model before scoring")
    if threshold is None and model.thresholds:
        threshold_expr = (
            lit(list(model.thresholds))[col("cluster")] + CALIBRATION_MARGIN
        )
    else:
        threshold_expr = lit(DEFAULT_THRESHOLD if threshold is None else threshold)
    centres = centres_literal(model.centres)
    distances = squared_distances(
        *scale_features(model.scaling), centres, len(model.centres)
    )
    return points.withColumns(
        {"cluster": nearest(distances), "distance": sqrt(array_min(distances))}
    ).withColumn("is_anomaly", col("distance") > threshold_expr)


def find_anomalies(
    logs: DataFrame,
    model: AnomalyModel | None,
    threshold: float | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return per-IP windows whose distance to the nearest centre exceeds the threshold."""
    return (
        score(build_ip_points(logs, lateness), model, threshold)
        .filter("is_anomaly")
        .drop("is_anomaly")
    )


def with_standard_scores(scored: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add the z-scores of each point and its cluster centre, using the model's scaling."""
    count_z, time_z = scale_features(model.scaling)
    centre = centres_literal(model.centres)[col("cluster")]
    return scored.withColumns(
        {
            "count_z": count_z,
            "time_z": time_z,
            "centre_count_z": centre[0],
            "centre_time_z": centre[1],
        }
    )


def run_stamp(run_time: datetime) -> str:
    """Format the UTC timestamp that identifies a run's saved anomalies, e.g. 20250305_103000."""
    return as_utc(run_time).strftime(RUN_STAMP_FORMAT)


def as_anomaly_records(anomalies: DataFrame, run_time: datetime) -> DataFrame:
    """Convert anomalies to the output schema, with a `window` struct and a `run_stamp` column."""
    return nest_window(anomalies, "window").withColumn(
        "run_stamp", lit(run_stamp(run_time))
    )
