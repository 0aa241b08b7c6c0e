"""Traffic reports over a look-back period."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from accesslake.functions.measures import (
    count_and_latency_aggregates,
    percent,
    response_time_statistics,
    status_rates,
)
from accesslake.functions.summaries import Moments, statistics_of_moments
from accesslake.functions.times import (
    EPOCH,
    MICROSECOND,
    LookBack,
    as_utc,
    time_literal,
)
from accesslake.operators.joins import null_safe_join
from accesslake.operators.ranking import (
    rank_top_ips,
    exact_percentile,
    rank_distinct_values,
)
from accesslake.operators.windows import WINDOW_LENGTH

DEFAULT_LIMIT = 10
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def filter_by_look_back(logs: DataFrame, look_back: LookBack) -> DataFrame:
    """Filter requests to the look-back period, pruning partitions by `log_date` if present."""
    if "log_date" in logs.columns:
        logs = logs.filter(look_back.touches(col("log_date")))
    return logs.filter(look_back.covers(col("timestamp")))


def filter_by_window_end(
    logs: DataFrame,
    after: datetime | None,
    until: datetime | None,
    length: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Return the requests whose window ends later than `after` and no later than `until`."""

    def floor_to_window(timestamp: datetime) -> datetime:
        return as_utc(timestamp) - (as_utc(timestamp) - EPOCH) % length

    start = time_literal(floor_to_window(after) if after else datetime.min)
    end = time_literal(floor_to_window(until) - MICROSECOND if until else datetime.max)
    if "log_date" in logs.columns:
        logs = logs.filter(
            col("log_date").between(start.cast("date"), end.cast("date"))
        )
    return logs.filter(col("timestamp").between(start, end))


def filter_windows_by_look_back(metrics: DataFrame, look_back: LookBack) -> DataFrame:
    """Return the metrics rows whose window is fully contained in the look-back period."""
    if "window_date" in metrics.columns:
        metrics = metrics.filter(look_back.touches(col("window_date")))
    return metrics.filter(
        (col("time_window.start") >= time_literal(look_back.start))
        & (col("time_window.end") <= time_literal(look_back.end))
    )


def endpoint_metrics(
    metrics: DataFrame, look_back: LookBack, weighted: bool = False
) -> DataFrame:
    """Report total requests and response time per endpoint, from the metrics table.

    Windows only partly inside the look-back period are excluded. By default, `avg_response_time`
    weights all windows equally. With `weighted`, they are weighted by request count so low-traffic
    windows can't skew the average, and the column is named `weighted_response_time`.
    """
    window_avg = col("avg_response_time")
    request_count = col("request_count")
    if weighted:
        timed_requests = F.sum(when(window_avg.isNotNull(), request_count))
        avg_latency = try_divide(
            F.sum(window_avg * request_count), timed_requests
        ).alias("weighted_response_time")
    else:
        avg_latency = avg(window_avg).alias("avg_response_time")
    per_endpoint = filter_windows_by_look_back(metrics, look_back).groupBy("endpoint")
    return per_endpoint.agg(F.sum(request_count).alias("total_requests"), avg_latency)


def _ip_aggregates() -> list[Column]:
    return [
        count("*").alias("total_requests"),
        avg("response_time").alias("avg_response_time"),
        *status_rates(),
    ]


def ip_metrics(logs: DataFrame, ip: str, look_back: LookBack) -> DataFrame:
    """Return exactly one row for `ip`. If its request count is 0, the other metrics are null."""
    stats = (
        filter_by_look_back(logs, look_back)
        .filter(col("ip") == ip)
        .agg(*_ip_aggregates())
    )
    return stats.select(lit(ip).cast("string").alias("ip"), "*")


def all_ip_metrics(logs: DataFrame, look_back: LookBack) -> DataFrame:
    """Compute `ip_metrics` for every IP that made a request."""
    return (
        filter_by_look_back(logs, look_back)
        .dropna(subset="ip")
        .groupBy("ip")
        .agg(*_ip_aggregates())
    )


def top_ips(
    logs: DataFrame, look_back: LookBack, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the IPs with the most requests. Null IPs are ranked as a single group.

    Each task keeps only its local top IPs, which avoids a global sort.
    """
    counts = (
        filter_by_look_back(logs, look_back)
        .groupBy("ip")
        .agg(count("*").alias("request_count"))
    )
    return rank_top_ips(counts, [], limit).select("ip_rank", "ip", "request_count")


def top_ips_per_endpoint(
    logs: DataFrame, look_back: LookBack, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return each endpoint's top IPs, with their percentage of its requests."""
    recent_logs = filter_by_look_back(logs, look_back)
    counts = recent_logs.groupBy("endpoint", "ip").agg(
        count("*").alias("request_count")
    )
    totals = recent_logs.groupBy("endpoint").agg(count("*").alias("endpoint_requests"))
    ranked_ips = rank_top_ips(counts, ["endpoint"], limit)
    return null_safe_join(ranked_ips, totals, ["endpoint"], "inner").select(
        "endpoint",
        "ip_rank",
        "ip",
        "request_count",
        percent("request_count", "endpoint_requests").alias("request_share"),
    )


def response_time_stats(logs: DataFrame, look_back: LookBack) -> DataFrame:
    """Exactly one row of response-time statistics for the whole site."""
    return filter_by_look_back(logs, look_back).agg(*response_time_statistics())


def endpoint_response_percentiles(
    logs: DataFrame, look_back: LookBack, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Report response-time statistics per endpoint, with exact percentiles.

    Spark's own exact percentile gathers a group's values in one task. Here equal values are counted
    first and then ranked across tasks, so one endpoint may hold any share of the requests.
    """
    valid_logs = filter_by_look_back(logs, look_back).dropna(subset="response_time")
    latency = col("response_time")
    ranked_latencies = rank_distinct_values(
        valid_logs, ["endpoint"], "response_time"
    ).withColumns(
        {"least": latency, "greatest": latency, "mean": latency, "deviation": lit(0.0)}
    )
    stats = ranked_latencies.groupBy("endpoint").agg(
        *Moments("response_time").merged(),
        *(
            exact_percentile("response_time", p).alias(name)
            for name, p in percentiles.items()
        ),
    )
    timed_requests = col("size").alias("timed_requests")
    return stats.select(
        "endpoint", timed_requests, *statistics_of_moments(), *percentiles
    )


def user_agent_traffic(logs: DataFrame, look_back: LookBack) -> DataFrame:
    """Report requests, latency, distinct IPs, bytes sent and traffic share per user agent."""
    recent_logs = filter_by_look_back(logs, look_back)
    per_agent = recent_logs.groupBy("user_agent").agg(
        *count_and_latency_aggregates(),
        count_distinct("ip").alias("distinct_ips"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
    )
    total_requests = recent_logs.agg(count("*")).scalar()
    return per_agent.withColumn(
        "request_share", percent("request_count", total_requests)
    )


def endpoint_change(logs: DataFrame, look_back: LookBack) -> DataFrame:
    """Compare each endpoint's request count and latency with the previous look-back period.

    The boundary timestamp belongs to the current period. The change is null for a new endpoint.
    """
    is_current = look_back.covers(col("timestamp"))
    latency = col("response_time")
    current_count = count_if(is_current)
    previous_count = count_if(~is_current)
    both_periods = filter_by_look_back(
        logs, LookBack(look_back.end, 2 * look_back.hours)
    )
    return both_periods.groupBy("endpoint").agg(
        current_count.alias("current_requests"),
        previous_count.alias("previous_requests"),
        percent(current_count - previous_count, previous_count).alias(
            "request_change_pct"
        ),
        avg(when(is_current, latency)).alias("current_response_time"),
        avg(when(~is_current, latency)).alias("previous_response_time"),
    )
