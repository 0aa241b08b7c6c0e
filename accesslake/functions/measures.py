"""Metric expressions shared across reports, so that each is defined only once."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    lit,
    pmod,
    stddev_samp,
    try_divide,
)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator * 100.0, denominator)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact integer division, rounding down even for negative dividends."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63))


def is_ok() -> Column:
    return col("status_code").between(200, 399)


def is_client_error() -> Column:
    return col("status_code").between(400, 499)


def is_server_error() -> Column:
    return col("status_code").between(500, 599)


def count_and_latency_aggregates() -> list[Column]:
    """Return aggregates for the request count and mean response time."""
    return [
        count("*").alias("request_count"),
        avg("response_time").alias("avg_response_time"),
    ]


def response_time_statistics() -> list[Column]:
    """Return the min, max, mean and sample standard deviation of non-null response times."""
    return [
        F.min("response_time").alias("min_response_time"),
        F.max("response_time").alias("max_response_time"),
        avg("response_time").alias("avg_response_time"),
        stddev_samp("response_time").alias("stddev_response_time"),
    ]


def status_rates() -> list[Column]:
    """Return `success_rate` (any non-null status) and `ok_rate` (2xx or 3xx) as percentages."""
    return [
        percent(count("status_code"), count("*")).alias("success_rate"),
        percent(count_if(is_ok()), count("*")).alias("ok_rate"),
    ]


def request_count_desc_order() -> list[Column]:
    """Return the sort order for IP rankings, breaking ties by IP so top-N is deterministic."""
    return [col("request_count").desc(), col("ip").asc_nulls_first()]
