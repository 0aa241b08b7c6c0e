"""Endpoint metrics over time.

The window functions here run over pre-aggregated rows. Regardless of traffic, an endpoint has at
most one row per five minutes of history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from accesslake.functions.measures import (
    is_client_error,
    is_ok,
    is_server_error,
    count_and_latency_aggregates,
    percent,
    status_rates,
)
from accesslake.functions.summaries import Sums
from accesslake.functions.times import (
    DAY,
    DEFAULT_HOURS,
    HOUR,
    epoch_micros,
    to_micros,
    window_start,
)
from accesslake.operators.joins import get_shuffle_partitions
from accesslake.operators.parsing import with_log_date
from accesslake.operators.running import with_run_start
from accesslake.operators.windows import WINDOW_COLUMNS, aggregate_windows


def _window_sums() -> Sums:
    """Return the partial aggregates needed for unweighted and weighted means of metrics rows."""
    mean = col("avg_response_time")
    request_count = col("request_count")
    return Sums(
        window_rows=count("*"),
        total_requests=F.sum(request_count),
        timed_rows=count(mean),
        mean_sum=F.sum(mean),
        timed_requests=F.sum(when(mean.isNotNull(), request_count)),
        weighted_sum=F.sum(mean * request_count),
    )


def _with_means(sums: DataFrame) -> DataFrame:
    return sums.withColumns(
        {
            "avg_response_time": try_divide("mean_sum", "timed_rows"),
            "weighted_response_time": try_divide("weighted_sum", "timed_requests"),
        }
    )


def hourly_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up the metrics table by hour and endpoint, keeping the sums for coarser rollups.

    Each window is assigned to the hour in which it starts.
    """
    hour_start = window_start("time_window.start", HOUR).alias("period_start")
    return _with_means(
        metrics.groupBy(hour_start, "endpoint").agg(*_window_sums().of_rows())
    )


def daily_metrics(hourly_df: DataFrame) -> DataFrame:
    """Roll up the output of `hourly_metrics` by day and endpoint."""
    day_start = window_start("period_start", DAY).alias("period_start")
    return _with_means(
        hourly_df.groupBy(day_start, "endpoint").agg(*_window_sums().merged())
    )


def rolling_endpoint_metrics(
    metrics: DataFrame, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Compute the endpoint report over the trailing `hours` at each hour boundary `as_of`.

    Windows are rolled up by hour before being exploded into the reports that include them, so they
    must not cross an hour boundary. The series continues until the last window has aged out.
    """
    if hours < 1:
        raise ValueError("a rolling report covers at least one hour")
    rolling_df = (
        hourly_metrics(metrics)
        .withColumn("age", explode(sequence(lit(1), lit(hours))))
        .groupBy(
            (col("period_start") + col("age") * lit(HOUR)).alias("as_of"), "endpoint"
        )
        .agg(*_window_sums().merged())
    )
    return _with_means(rolling_df).select(
        "as_of", "endpoint", "total_requests", "avg_response_time"
    )


def window_metrics_with_totals(logs: DataFrame) -> DataFrame:
    """Compute each endpoint's window metrics with its running and overall request totals."""
    endpoint_window = Window.partitionBy("endpoint")
    return aggregate_windows(
        logs, ["endpoint"], count_and_latency_aggregates()
    ).withColumns(
        {
            "running_requests": F.sum("request_count").over(
                endpoint_window.orderBy("window_start")
            ),
            "total_requests": F.sum("request_count").over(endpoint_window),
        }
    )


def latency_spikes(
    logs: DataFrame,
    baseline: timedelta = DAY,
    min_windows: int = 12,
    min_stddev: float = 0.001,
    min_z_score: float = 2.0,
) -> DataFrame:
    """Return the windows in which an endpoint's latency z-score exceeds `min_z_score`.

    A window's mean response time is compared with the means of the endpoint's earlier windows
    within `baseline`. A window is not flagged if its baseline has too few windows or near-zero
    variance, because the z-score would be unreliable.
    """
    latency_df = logs.dropna(subset="response_time")
    means_df = aggregate_windows(
        latency_df, ["endpoint"], count_and_latency_aggregates()
    ).drop("request_count")
    # A sliding frame is CPU-heavy even on small data, so stop AQE coalescing partitions by size.
    means_df = means_df.repartition(
        get_shuffle_partitions(logs.sparkSession), "endpoint"
    )
    baseline_frame = (
        Window.partitionBy("endpoint")
        .orderBy(epoch_micros(col("window_start")))
        .rangeBetween(-to_micros(baseline), -1)
    )
    mean = col("avg_response_time")
    scored_df = means_df.withColumns(
        {
            "baseline_windows": count(mean).over(baseline_frame),
            "baseline_mean": avg(mean).over(baseline_frame),
            "baseline_stddev": stddev_samp(mean).over(baseline_frame),
        }
    ).withColumn("z_score", try_divide(mean - col("baseline_mean"), "baseline_stddev"))
    return scored_df.filter(
        (col("baseline_windows") >= min_windows)
        & (col("baseline_stddev") > min_stddev)
        & (col("z_score") > min_z_score)
    )


def daily_status_rates(logs: DataFrame) -> DataFrame:
    """Compute request counts by status class and both success rates, per day and endpoint.

    `other_count` counts the requests whose status is null or outside 200 to 599.
    """
    dated_df = with_log_date(logs.filter(col("timestamp").isNotNull()))
    ok_count = count_if(is_ok())
    client_error_count = count_if(is_client_error())
    server_error_count = count_if(is_server_error())
    return dated_df.groupBy("log_date", "endpoint").agg(
        count("*").alias("total_requests"),
        ok_count.alias("ok_count"),
        client_error_count.alias("client_error_count"),
        server_error_count.alias("server_error_count"),
        (count("*") - ok_count - client_error_count - server_error_count).alias(
            "other_count"
        ),
        *status_rates(),
    )


def outages(
    logs: DataFrame, min_errors: int = 3, min_error_rate: float = 25.0
) -> DataFrame:
    """Find periods of sustained server errors for each endpoint.

    An endpoint is failing in a window if at least `min_errors` of its requests, and at least
    `min_error_rate` percent of them, returned a 5xx status. Consecutive failing windows are merged
    into one outage. This surfaces incidents that barely affect the daily success rate.
    """
    aggregates = [
        count("*").alias("requests"),
        count_if(is_server_error()).alias("errors"),
    ]
    failing_df = aggregate_windows(logs, ["endpoint"], aggregates).filter(
        (col("errors") >= min_errors)
        & (percent("errors", "requests") >= min_error_rate)
    )
    return (
        with_run_start(failing_df, "outage_start", ["endpoint"], *WINDOW_COLUMNS)
        .groupBy("endpoint", "outage_start")
        .agg(
            F.max("window_end").alias("outage_end"),
            F.sum("requests").alias("total_requests"),
            F.sum("errors").alias("server_error_count"),
            percent(F.sum("errors"), F.sum("requests")).alias("error_rate"),
        )
    )
