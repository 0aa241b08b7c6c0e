"""The four lookback reports, run against tables specified by path.

Each report covers the `hours` up to `end`, inclusive on both ends; `end` defaults to now. For
date-partitioned tables, only the partitions in the lookback window are listed and read.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from accesslake.functions.times import DEFAULT_HOURS, LookBack, utc_now
from accesslake.operators import lookback
from accesslake.sources.catalog import read_logs, read_metrics


def endpoint_report(
    spark: SparkSession,
    metrics_path: str,
    end: datetime | None = None,
    hours: float = DEFAULT_HOURS,
    weighted: bool = False,
) -> DataFrame:
    """Report total requests and mean response time per endpoint, from the metrics table.

    Only complete windows are included. They contribute equally to the mean unless `weighted` is
    set, which weights them by request count.
    """
    look_back = LookBack(end or utc_now(), hours)
    metrics = read_metrics(spark, metrics_path, look_back)
    return lookback.endpoint_metrics(metrics, look_back, weighted)


def ip_report(
    spark: SparkSession,
    logs_path: str,
    ip: str,
    end: datetime | None = None,
    hours: float = DEFAULT_HOURS,
) -> DataFrame:
    """Report the request count, mean response time and success rates for one IP address.

    `success_rate` is the percentage of requests with any status code, including errors, and
    `ok_rate` the percentage with a 2xx or 3xx status. Both are null if there are no requests.
    """
    look_back = LookBack(end or utc_now(), hours)
    return lookback.ip_metrics(read_logs(spark, logs_path, look_back), ip, look_back)


def top_ips_report(
    spark: SparkSession,
    logs_path: str,
    limit: int = lookback.DEFAULT_LIMIT,
    end: datetime | None = None,
    hours: float = DEFAULT_HOURS,
) -> DataFrame:
    """List the IP addresses with the most requests, breaking ties by lowest address."""
    look_back = LookBack(end or utc_now(), hours)
    return lookback.top_ips(read_logs(spark, logs_path, look_back), look_back, limit)


def response_time_report(
    spark: SparkSession,
    logs_path: str,
    end: datetime | None = None,
    hours: float = DEFAULT_HOURS,
) -> DataFrame:
    """Report the minimum, maximum, mean and sample standard deviation of response time."""
    look_back = LookBack(end or utc_now(), hours)
    return lookback.response_time_stats(
        read_logs(spark, logs_path, look_back), look_back
    )
