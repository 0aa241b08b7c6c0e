"""Sessionize requests by IP address and inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, try_divide

from accesslake.functions.measures import count_and_latency_aggregates
from accesslake.functions.times import window_start
from accesslake.operators.joins import estimate_sort_tasks, split_hot_keys
from accesslake.operators.running import with_run_start
from accesslake.sources.storage import checkpoint_dataframe

SESSION_GAP = timedelta(minutes=30)


def ip_sessions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each IP's sessions with their bounds, request metrics and distinct endpoint count.

    A request more than `gap` after the IP's previous one starts a new session. Sessions have no
    maximum duration. Requests with a null IP or timestamp are excluded.

    Most IPs are sorted by timestamp, which takes one shuffle into fixed-size tasks. Hot keys, such
    as a proxy's IP, would not fit in one task, so they are pre-aggregated first. Both paths produce
    the same sessions.
    """
    requests_df = logs.select("ip", "timestamp", "endpoint", "response_time")
    requests_df = requests_df.dropna(subset=["ip", "timestamp"])
    num_partitions = estimate_sort_tasks(requests_df)
    hot_df, regular_df = split_hot_keys(requests_df, "ip", num_partitions)
    regular_df = regular_df.repartition(num_partitions, "ip")
    return _sessionize_by_sorting(regular_df, gap).unionByName(
        _sessionize_by_time_buckets(hot_df, gap)
    )


def _sessionize_by_sorting(logs: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_run_start(logs, "session_start", ["ip"], "timestamp", "timestamp", gap)
        .groupBy("ip", "session_start")
        .agg(
            F.max("timestamp").alias("session_end"),
            *count_and_latency_aggregates(),
            count_distinct("endpoint").alias("distinct_endpoints"),
        )
    )


def _sessionize_by_time_buckets(logs: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize by sorting time buckets of length `gap`, which can never span two sessions."""
    endpoint_stats_df = checkpoint_dataframe(
        logs.groupBy(
            "ip", window_start("timestamp", gap).alias("slot"), "endpoint"
        ).agg(
            count("*").alias("requests"),
            count("response_time").alias("timed"),
            F.sum("response_time").alias("time_sum"),
            F.min("timestamp").alias("since"),
            F.max("timestamp").alias("until"),
        )
    )
    buckets_df = endpoint_stats_df.groupBy("ip", "slot").agg(
        F.min("since").alias("first"), F.max("until").alias("last")
    )
    buckets_df = with_run_start(
        buckets_df, "session_start", ["ip"], "first", "last", gap
    )
    return (
        endpoint_stats_df.join(buckets_df, ["ip", "slot"])
        .groupBy("ip", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("requests").alias("request_count"),
            try_divide(F.sum("time_sum"), F.sum("timed")).alias("avg_response_time"),
            count_distinct("endpoint").alias("distinct_endpoints"),
        )
    )
