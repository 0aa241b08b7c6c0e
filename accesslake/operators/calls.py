"""Evaluate a table of look-back calls in a single batch job.

Each call returns the same result as the corresponding report in `lookback`. Its time range covers
the `look_back_hours` up to `requested_at`, inclusive at both ends. Null hours default to 24, and
negative hours give an empty range. Identical queries are computed once, and calls are never joined
to the individual requests in their range.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from accesslake.functions.measures import floor_div, is_ok, percent
from accesslake.functions.summaries import Moments, Sums, statistics_of_moments
from accesslake.functions.times import (
    DEFAULT_HOURS,
    EPOCH,
    HOUR,
    epoch_micros,
    to_micros,
)
from accesslake.operators.joins import fan_out_join, null_safe_join, estimate_row_bytes
from accesslake.operators.leaders import count_top_ip_candidates, rank_to_page
from accesslake.operators.lookback import DEFAULT_LIMIT
from accesslake.operators.ranges import (
    RANGE_COLUMNS,
    Ranges,
    aggregate_ranges,
    aggregate_ranges_by,
)
from accesslake.operators.ranking import rank_top_ips
from accesslake.operators.windows import WINDOW_LENGTH


def _filter_by_route(calls: DataFrame, route: str) -> DataFrame:
    """Filter calls to one route and add their time range bounds."""
    end = epoch_micros(col("requested_at"))
    hours = coalesce("look_back_hours", lit(DEFAULT_HOURS))
    start = greatest(
        end - hours * to_micros(HOUR), lit(to_micros(datetime.min - EPOCH))
    )
    return calls.filter(col("route") == route).withColumns(
        {"range_start": start, "range_end": end}
    )


def answer_ip_calls(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the request count, average response time and success rates for each `ip` call.

    A call with a null IP, or whose IP made no requests, gets a count of 0 and null metrics.
    """
    calls = _filter_by_route(calls, "ip")
    sums = Sums(
        requests=count("*"),
        timed=count("response_time"),
        time_sum=F.sum("response_time"),
        answered=count("status_code"),
        ok=count_if(is_ok()),
    )
    range_stats = aggregate_ranges(logs, Ranges.of(calls, "ip"), sums)
    return null_safe_join(calls, range_stats, ["ip", *RANGE_COLUMNS], "left").select(
        "request_id",
        "ip",
        zeroifnull("requests").alias("total_requests"),
        try_divide("time_sum", "timed").alias("avg_response_time"),
        percent("answered", "requests").alias("success_rate"),
        percent("ok", "requests").alias("ok_rate"),
    )


def answer_response_time_calls(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Give each call on the route `response-times` the site's response-time statistics."""
    calls = _filter_by_route(calls, "response-times")
    timed_logs = logs.dropna(subset="response_time")
    range_stats = aggregate_ranges(
        timed_logs, Ranges.of(calls), Moments("response_time")
    )
    calls_with_stats = null_safe_join(calls, range_stats, RANGE_COLUMNS, "left")
    return calls_with_stats.select("request_id", *statistics_of_moments())


def answer_endpoint_calls(
    calls: DataFrame, metrics: DataFrame, length: timedelta = WINDOW_LENGTH
) -> DataFrame:
    """Build the endpoint report for each `endpoints` call from the metrics table.

    Each range is aligned to the starts of its first and last complete windows, so calls made close
    together share one result. `length` is the window duration of the metrics table.
    """
    window_micros = to_micros(length)
    calls = _filter_by_route(calls, "endpoints").select(
        "request_id",
        (-floor_div(-col("range_start"), window_micros) * window_micros).alias(
            "range_start"
        ),
        ((floor_div(col("range_end"), window_micros) - 1) * window_micros).alias(
            "range_end"
        ),
    )
    windows = metrics.withColumn("timestamp", col("time_window.start"))
    windows = windows.withColumnRenamed("window_date", "log_date")
    sums = Sums(
        total_requests=F.sum("request_count"),
        means=count("avg_response_time"),
        mean_sum=F.sum("avg_response_time"),
    )
    range_stats = aggregate_ranges_by(
        windows, Ranges.of(calls), sums, "endpoint", length
    )
    return fan_out_join(range_stats, calls, RANGE_COLUMNS, spread_by="endpoint").select(
        "request_id",
        "endpoint",
        "total_requests",
        try_divide("mean_sum", "means").alias("avg_response_time"),
    )


def answer_top_ip_calls(calls: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the top `row_limit` IPs by request count for each `top-ips` call.

    A null `row_limit` defaults to 10. A non-positive limit or an empty range yields no rows.
    """
    limit = coalesce("row_limit", lit(DEFAULT_LIMIT)).alias("row_limit")
    calls = (
        _filter_by_route(calls, "top-ips")
        .select("request_id", *RANGE_COLUMNS, limit)
        .filter("row_limit > 0")
    )

    # Include the rank page in the join key to limit fan-out, so a top-10 call is not joined to the
    # million rows that another call requests for the same range.
    call_pages = calls.withColumn(
        "page", explode(sequence(lit(1), rank_to_page("row_limit")))
    )
    max_limit, size_bytes = call_pages.agg(
        zeroifnull(F.max("row_limit")),
        zeroifnull(F.sum(estimate_row_bytes(call_pages))),
    ).first()

    counts = count_top_ip_candidates(logs, calls, max_limit)
    ranked = rank_top_ips(counts, RANGE_COLUMNS, max_limit).withColumn(
        "page", rank_to_page("ip_rank")
    )
    return (
        fan_out_join(
            ranked,
            call_pages,
            [*RANGE_COLUMNS, "page"],
            spread_by="ip",
            max_bytes=size_bytes,
        )
        .filter(col("ip_rank") <= col("row_limit"))
        .select("request_id", "ip_rank", "ip", "request_count")
    )
