"""Endpoint-to-endpoint transitions within sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from accesslake.functions.measures import percent
from accesslake.functions.times import SECOND, window_start
from accesslake.operators.joins import lookup_join, estimate_sort_tasks, split_hot_keys
from accesslake.operators.sessions import SESSION_GAP
from accesslake.sources.storage import checkpoint_dataframe

_EVENT_COLUMNS = ("timestamp", "endpoint")
_BUCKET_DURATION = 10 * SECOND


def endpoint_transitions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count the transitions from each endpoint to the next, including session exits.

    Each request is paired with the same IP's next request, ordered by timestamp and then endpoint,
    if it occurs within `gap`. Otherwise the session ends and `to_endpoint` is null. Requests with a
    null timestamp, IP or endpoint are excluded. Each source endpoint's shares sum to 100.
    """
    requests_df = logs.select("ip", *_EVENT_COLUMNS).dropna()
    num_partitions = estimate_sort_tasks(requests_df)
    hot_df, regular_df = split_hot_keys(requests_df, "ip", num_partitions)
    unbucketed_df = regular_df.withColumn("copies", lit(1))
    events_df = unbucketed_df.unionByName(
        _bucket_hot_ip_requests(hot_df), allowMissingColumns=True
    )
    events_df = events_df.repartition(num_partitions, "ip", "slot")

    next_event = lead(struct(*_EVENT_COLUMNS)).over(
        Window.partitionBy("ip", "slot").orderBy(*_EVENT_COLUMNS)
    )
    is_within_gap = col("following.timestamp") <= col("timestamp") + lit(gap)
    next_transition = (
        when(is_within_gap, col("following.endpoint")),
        lit(1).cast("long"),
    )
    self_transitions = (col("endpoint"), col("copies") - 1)
    transitions = stack(lit(2), *next_transition, *self_transitions).alias(
        "to_endpoint", "moves"
    )
    transition_counts_df = checkpoint_dataframe(
        events_df.withColumn("following", next_event)
        .filter(col("copies") > 0)
        .select("ip", "endpoint", transitions)
        .filter(col("moves") > 0)
        .groupBy(col("endpoint").alias("from_endpoint"), "to_endpoint")
        .agg(
            F.sum("moves").alias("transition_count"),
            count_distinct("ip").alias("distinct_ips"),
        )
    )
    totals_df = transition_counts_df.groupBy("from_endpoint").agg(
        F.sum("transition_count").alias("total")
    )
    joined_df = lookup_join(transition_counts_df, totals_df, ["from_endpoint"])
    return joined_df.withColumn(
        "transition_share", percent("transition_count", "total")
    ).drop("total")


def _bucket_hot_ip_requests(logs: DataFrame) -> DataFrame:
    """Split hot IPs' requests into short time buckets that can be sorted independently.

    Duplicate requests are collapsed and counted in `copies`. Each bucket also gets the next
    bucket's first request, with `copies` = 0, so that `lead` works across bucket boundaries.
    """
    bucketed_df = logs.withColumn("slot", window_start("timestamp", _BUCKET_DURATION))
    previous_bucket = lag("slot").over(Window.partitionBy("ip").orderBy("slot"))
    lookahead_df = (
        bucketed_df.groupBy("ip", "slot")
        .agg(F.min(struct(*_EVENT_COLUMNS)).alias("first"))
        .select("ip", previous_bucket.alias("slot"), "first.*", lit(0).alias("copies"))
    )
    return (
        bucketed_df.groupBy("ip", "slot", *_EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .unionByName(lookahead_df)
    )
