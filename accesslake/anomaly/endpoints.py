"""Per-endpoint anomaly detection on the metrics table.

A single site-wide model would flag every window of the busiest endpoints and miss anomalies on
low-traffic ones. For the same reason, each detector has its own feature scaling and threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    from_json,
    greatest,
    lit,
    percentile_approx,
    size,
    sqrt,
    stddev_pop,
    when,
)

from accesslake.anomaly.grouped import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    evaluate_per_group,
    fit_per_group,
)
from accesslake.anomaly.lloyd import materialize_points, to_weighted_points
from accesslake.anomaly.model import FEATURES
from accesslake.anomaly.scoring import (
    CALIBRATION_MARGIN,
    DEFAULT_NORMAL_SHARE,
    DEFAULT_THRESHOLD,
)
from accesslake.functions.centres import CENTRES_TYPE, nearest, squared_distances
from accesslake.operators.joins import lookup_join, null_safe_join
from accesslake.operators.windows import select_metric_columns
from accesslake.sources.storage import checkpoint_dataframe

ANOMALY = "anomaly"
NO_MODEL = "no_model"

MIN_WINDOWS = 30

_GROUP_KEYS = ["endpoint"]
# Each feature is scaled by its standard deviation, floored at one request or 0.1 seconds.
_MIN_UNITS = {"count_unit": 1.0, "time_unit": 0.1}


def fit_endpoint_models(
    metrics: DataFrame,
    k: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Fit k-means per endpoint and return its centres, cost and anomaly count.

    `centres` is a JSON string in unscaled units (requests and seconds). An endpoint with fewer
    than `k` distinct points gets one centre per distinct point.
    """
    points = to_weighted_points(materialize_points(metrics, _GROUP_KEYS), _GROUP_KEYS)
    models = fit_per_group(points, _GROUP_KEYS, [k], seed)
    evaluation = evaluate_per_group(points, models, _GROUP_KEYS, k, threshold)
    return evaluation.select(
        "endpoint", "point_count", "centres", "cost", "anomaly_count"
    )


def fit_endpoint_detectors(
    metrics: DataFrame,
    k: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    normal_share: float = DEFAULT_NORMAL_SHARE,
    min_windows: int = MIN_WINDOWS,
) -> DataFrame:
    """Fit scale factors, centres and a `threshold` for each endpoint.

    An endpoint needs at least `min_windows` rows with a response time. Its threshold is the
    approximate `normal_share` quantile of their distances, with a minimum of two scaled units.
    Train on earlier windows of the same traffic that will be scored.
    """
    windows = materialize_points(metrics, _GROUP_KEYS)
    scale_exprs = (
        greatest(stddev_pop(feature), lit(min_scale)).alias(scale_col)
        for feature, (scale_col, min_scale) in zip(FEATURES, _MIN_UNITS.items())
    )
    scales = windows.groupBy(*_GROUP_KEYS).agg(
        *scale_exprs, count("*").alias("windows")
    )
    scales = checkpoint_dataframe(
        scales.filter(col("windows") >= min_windows).drop("windows")
    )
    points = checkpoint_dataframe(
        to_weighted_points(
            lookup_join(windows, scales, _GROUP_KEYS), _GROUP_KEYS, _scale_features()
        )
    )

    calibrated = percentile_approx(sqrt("squared"), normal_share) + CALIBRATION_MARGIN
    threshold = greatest(calibrated, lit(DEFAULT_THRESHOLD)).alias("threshold")
    models = fit_per_group(points, _GROUP_KEYS, [k], seed)
    evaluation = evaluate_per_group(
        points, models, _GROUP_KEYS, k, DEFAULT_THRESHOLD, threshold
    )
    detectors = evaluation.select("endpoint", "point_count", "centres", "threshold")
    return null_safe_join(detectors, scales.hint("merge"), _GROUP_KEYS, "inner")


def endpoint_anomalies(metrics: DataFrame, detectors: DataFrame) -> DataFrame:
    """Return metrics rows that are anomalous or whose endpoint has no detector.

    `verdict` is 'anomaly' or 'no_model'. A row without a mean response time can't be scored,
    so it is returned only if its endpoint has no detector.
    """
    detectors = detectors.select(
        *_GROUP_KEYS,
        from_json("centres", CENTRES_TYPE).alias("centres"),
        "threshold",
        *_MIN_UNITS
    )
    max_centres = detectors.agg(F.max(size("centres"))).first()[0] or 1
    distances = squared_distances(*_scale_features(), col("centres"), max_centres)
    threshold = col("threshold")
    verdict = when(threshold.isNull(), NO_MODEL).when(
        col("distance") > threshold, ANOMALY
    )
    base_metrics = select_metric_columns(metrics)
    return (
        lookup_join(base_metrics, detectors, _GROUP_KEYS, "left")
        .withColumns(
            {"cluster": nearest(distances), "distance": sqrt(array_min(distances))}
        )
        .select(
            *base_metrics.columns,
            "cluster",
            "distance",
            threshold,
            verdict.alias("verdict")
        )
        .dropna(subset="verdict")
    )


def _scale_features() -> list[Column]:
    return [
        col(feature) / col(scale_col)
        for feature, scale_col in zip(FEATURES, _MIN_UNITS)
    ]
