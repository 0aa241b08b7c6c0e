"""Reports for tuning the detector's threshold and retraining frequency."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from accesslake.anomaly.grouped import (
    DEFAULT_CLUSTERS,
    DEFAULT_SEED,
    evaluate_per_group,
    fit_per_group,
)
from accesslake.anomaly.lloyd import materialize_points, to_weighted_points
from accesslake.anomaly.model import AnomalyModel
from accesslake.anomaly.scoring import (
    CALIBRATION_MARGIN,
    DEFAULT_NORMAL_SHARE,
    DEFAULT_THRESHOLD,
    score,
)
from accesslake.functions.measures import percent
from accesslake.functions.times import HOUR, window_start
from accesslake.operators.ranking import exact_percentile, rank_distinct_values

SWEEP_THRESHOLDS = (1, 2, 3, 5, 10, 20)


def threshold_sweep(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the windows and IPs that each threshold would flag, in a single pass."""
    counts = array(*(count_if(col("distance") > threshold) for threshold in thresholds))
    # Windows that no threshold flags only count towards the total, so group them under a null IP.
    flagged_ip = when(col("distance") > min(thresholds), col("ip")).alias("ip")
    per_ip = scored.groupBy(flagged_ip).agg(
        count("*").alias("points"), counts.alias("beyond")
    )
    rows = [
        struct(
            lit(threshold).alias("threshold"),
            zeroifnull(F.sum("points")).alias("scored_points"),
            zeroifnull(F.sum(col("beyond")[index])).alias("anomaly_count"),
            count(when(col("beyond")[index] > 0, col("ip"))).alias("flagged_ips"),
        )
        for index, threshold in enumerate(thresholds)
    ]
    sweep = per_ip.agg(array(*rows).alias("rows")).select(inline("rows"))
    return sweep.withColumn("anomaly_rate", percent("anomaly_count", "scored_points"))


def calibrate(
    points: DataFrame, model: AnomalyModel, normal_share: float = DEFAULT_NORMAL_SHARE
) -> tuple[AnomalyModel, DataFrame]:
    """Set each cluster's threshold to the exact `normal_share` quantile of its distances.

    Returns the calibrated model and a per-cluster report of how many points the calibrated and
    default thresholds flag. Empty clusters get the default threshold and are not reported.
    """
    distances = rank_distinct_values(
        score(materialize_points(points), model), ["cluster"], "distance"
    )
    percentiles = distances.groupBy("cluster").agg(
        exact_percentile("distance", normal_share)
    )
    threshold_by_cluster = dict(percentiles.collect())
    thresholds = [
        threshold_by_cluster.get(cluster, DEFAULT_THRESHOLD)
        for cluster in range(len(model.centres))
    ]

    def count_points_above(cutoff: Column | float) -> Column:
        return F.sum(when(col("distance") > cutoff, col("size")).otherwise(0))

    threshold = lit(thresholds)[col("cluster")]
    report = distances.groupBy("cluster").agg(
        F.sum("size").alias("point_count"),
        F.max(threshold).alias("threshold"),
        count_points_above(threshold + CALIBRATION_MARGIN).alias("flagged_count"),
        count_points_above(DEFAULT_THRESHOLD).alias("default_flagged_count"),
    )
    return replace(model, thresholds=tuple(thresholds)), report


def hourly_drift(scored: DataFrame) -> DataFrame:
    """Report hourly model drift to show when retraining is needed.

    Each row has a cluster's percentage of the hour's windows, mean distance and anomaly count.
    """
    hourly = scored.groupBy(
        window_start("window_start", HOUR).alias("hour_start"), "cluster"
    ).agg(
        count("*").alias("point_count"),
        avg("distance").alias("mean_distance"),
        count_if("is_anomaly").alias("anomaly_count"),
    )
    point_pct = percent(
        "point_count", F.sum("point_count").over(Window.partitionBy("hour_start"))
    )
    return hourly.select(
        "hour_start",
        "cluster",
        "point_count",
        point_pct.alias("point_share"),
        "mean_distance",
        "anomaly_count",
    )


def daily_backtest(
    points: DataFrame,
    k: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Backtest daily retraining by scoring each day's windows with the previous day's model.

    A day is reported only if both it and the previous calendar day have windows. All days are
    fitted in the same Spark jobs, but the centres match those from training on each day separately.
    """
    keys = ["log_date"]
    dated_points = points.withColumn("log_date", col("window_start").cast("date"))
    test_points = to_weighted_points(materialize_points(dated_points, keys), keys)
    train_points = test_points.withColumn("log_date", date_add("log_date", 1))
    train_counts = train_points.groupBy(*keys).agg(
        F.sum("weight").alias("training_points")
    )
    models = fit_per_group(train_points, keys, [k], seed)
    evaluation = evaluate_per_group(test_points, models, keys, k, threshold)
    return evaluation.join(train_counts, keys).select(
        "log_date",
        "training_points",
        col("point_count").alias("scored_points"),
        "centres",
        "mean_distance",
        "anomaly_count",
    )
