"""Group anomalous windows into incidents for alerting, and enrich them with request details."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    session_window,
    struct,
    when,
)

from accesslake.anomaly.model import FEATURES
from accesslake.functions.measures import is_client_error, is_server_error
from accesslake.functions.times import MICROSECOND, format_interval, window_start
from accesslake.operators.joins import null_safe_join, bloom_prefilter
from accesslake.operators.running import with_run_start
from accesslake.operators.windows import WINDOW_COLUMNS, WINDOW_LENGTH
from accesslake.sources.storage import checkpoint_dataframe


def get_latest_records(anomalies: DataFrame) -> DataFrame:
    """Deduplicate anomalies from overlapping runs, keeping the latest record per window and IP."""
    latest_first = Window.partitionBy("window_start", "ip").orderBy(desc("run_stamp"))
    ranked = anomalies.withColumn("_age", row_number().over(latest_first))
    return ranked.filter(col("_age") == 1).drop("_age")


def episodes(anomalies: DataFrame) -> DataFrame:
    """Merge each IP's consecutive anomalous windows so that a long attack raises one alert.

    An IP has at most one row per window, regardless of its request volume. In streaming mode, an
    episode is emitted once it ends, when the following window closes without an anomaly.
    """
    if anomalies.isStreaming:
        episode_key = session_window(
            "event_time", format_interval(WINDOW_LENGTH + MICROSECOND)
        )
    else:
        anomalies = with_run_start(anomalies, "run_start", ["ip"], *WINDOW_COLUMNS)
        episode_key = col("run_start")
    aggregates = {
        "episode_start": F.min("window_start"),
        "episode_end": F.max("window_end"),
        "window_count": count("*"),
        "total_requests": F.sum("request_count"),
        "max_distance": F.max("distance"),
    }
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        anomalies.groupBy("ip", episode_key).agg(*agg_exprs).select("ip", *aggregates)
    )


def endpoint_breakdown(anomalies: DataFrame, logs: DataFrame) -> DataFrame:
    """Enrich each anomaly with its top endpoint, distinct endpoint count, errors and bytes sent.

    A scan hits many endpoints and causes many errors, while a flood targets a single endpoint.
    `top_endpoint` is the most requested endpoint, with ties broken by ascending name.

    Requests in normal windows are prefiltered before the shuffle. The rest, which include those
    from the highest-volume IPs, are aggregated before the join to the anomalies.
    """
    keys = ["window_start", "ip"]
    anomalies = checkpoint_dataframe(
        anomalies.select(*WINDOW_COLUMNS, "ip", *FEATURES, "distance")
    )
    requests = logs.withColumn("window_start", window_start("timestamp", WINDOW_LENGTH))
    per_endpoint = (
        bloom_prefilter(requests, anomalies, keys)
        .groupBy(*keys, "endpoint")
        .agg(
            count("*").alias("requests"),
            count_if(is_client_error() | is_server_error()).alias("errors"),
            F.sum("bytes_sent").alias("bytes"),
        )
    )
    sort_key = when(col("endpoint").isNotNull(), struct(-col("requests"), "endpoint"))
    request_stats = per_endpoint.groupBy(*keys).agg(
        count("endpoint").alias("distinct_endpoints"),
        F.min(sort_key)["endpoint"].alias("top_endpoint"),
        F.sum("errors").alias("error_count"),
        F.sum("bytes").alias("total_bytes_sent"),
    )
    return null_safe_join(anomalies, request_stats.hint("merge"), keys, "left")
