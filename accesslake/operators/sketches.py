"""Approximate aggregations using fixed-size, mergeable sketches."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from accesslake.functions.times import HOUR, LookBack, time_literal, window_start
from accesslake.operators.lookback import PERCENTILES
from accesslake.operators.parsing import with_log_date
from accesslake.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_LENGTH,
    aggregate_windows,
)

# 2^13 HyperLogLog registers: 8 KB at most, and a standard error of about 1.1%.
_REGISTER_BITS = 13

# Spark config for jobs that build sketches. By default a task falls back to sort-based aggregation
# above 128 sketches, which takes twice as long. At this threshold, sketches use at most 128 MB.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"}


def _ip_sketch() -> Column:
    # Hash each IP first, because the sketch ignores empty strings.
    ip_hash = when(col("ip").isNotNull(), xxhash64("ip"))
    return hll_sketch_agg(ip_hash, _REGISTER_BITS)


def hourly_ip_sketches(logs: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog sketch of IPs per hour and endpoint."""
    hour_start = window_start("timestamp", HOUR).alias("hour_start")
    sketches_df = logs.groupBy(hour_start, "endpoint").agg(
        count("*").alias("request_count"), _ip_sketch().alias("ip_sketch")
    )
    return sketches_df.withColumn("log_date", col("hour_start").cast("date"))


def distinct_ips_by_look_back(
    sketches: DataFrame, end: datetime, hours: Sequence[int]
) -> DataFrame:
    """Estimate distinct IPs per endpoint and look-back period from stored hourly sketches.

    Only complete hours are included. An IP seen in several hours is counted once. Request counts
    are exact.
    """
    max_look_back = LookBack(end, max(hours))
    hour_start = col("hour_start")
    recent_df = sketches.filter(
        max_look_back.touches(col("log_date"))
        & (hour_start <= time_literal(max_look_back.end - HOUR))
    )
    return (
        recent_df.withColumn("look_back_hours", explode(lit(sorted(set(hours)))))
        .filter(hour_start >= time_literal(end) - lit(HOUR) * col("look_back_hours"))
        .groupBy("look_back_hours", "endpoint")
        .agg(
            F.sum("request_count").alias("total_requests"),
            hll_sketch_estimate(hll_union_agg("ip_sketch")).alias("distinct_ips"),
        )
    )


def window_distinct_ips(
    logs: DataFrame,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count requests and estimate distinct IPs per window.

    Streaming state holds one sketch per window.
    """
    aggregates = [
        count("*").alias("request_count"),
        hll_sketch_estimate(_ip_sketch()).alias("distinct_ips"),
    ]
    return aggregate_windows(logs, [], aggregates, length, lateness)


def hourly_response_percentiles(
    logs: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate response-time percentiles per hour, each within `rank_error` of its true rank."""
    estimates = percentile_approx(
        "response_time", list(percentiles.values()), math.ceil(1 / rank_error)
    )
    hourly_df = (
        logs.dropna(subset="response_time")
        .groupBy(window_start("timestamp", HOUR).alias("hour_start"))
        .agg(count("*").alias("timed_requests"), estimates.alias("estimates"))
    )
    percentile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return hourly_df.select("hour_start", "timed_requests", *percentile_cols)


def daily_heavy_ips(logs: DataFrame, share: float = 0.005) -> DataFrame:
    """Find each day's heavy-hitter IPs without keeping a count for every IP.

    Every IP with at least `share` of a day's requests is reported, and none with under half of
    that. A frequent-items sketch that tracks m IPs has a count error below 3.5 / m of the requests.
    It is sized for an error of `share` / 4, and the cutoff is that far from both bounds.
    """
    max_error = share / 4
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(3.5 / max_error)
    frequent_ips = call_function(
        "approx_top_k", col("ip"), lit(top_k), lit(max_items_tracked)
    )
    daily_df = (
        with_log_date(logs.dropna(subset=["timestamp", "ip"]))
        .groupBy("log_date")
        .agg(frequent_ips.alias("frequent"), count("*").alias("day_requests"))
    )
    return daily_df.select(
        "log_date", inline("frequent").alias("ip", "estimated_requests"), "day_requests"
    ).filter(col("estimated_requests") >= col("day_requests") * (share - max_error))
