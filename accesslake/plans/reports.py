"""Plans that report on the last day of traffic."""

from pyspark.sql import DataFrame, SparkSession

from accesslake.functions.times import LookBack
from accesslake.jobs import reports
from accesslake.jobs.metrics import build_ip_table
from accesslake.operators import lookback
from accesslake.plans import sql_parts as sql
from accesslake.plans.defaults import HISTORY_LOOK_BACK, PROXY_IP
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder


def endpoint_metrics(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return total requests and mean response time per endpoint from the metrics table."""
    path = DataFolder(spark, data_dir).metrics_path
    return reports.endpoint_report(spark, path, day.end, day.hours)


_LAST_DAY_WINDOWS = f"""(
    SELECT * FROM endpoint_windows
    WHERE time_window.start >= {sql.DAY_START} AND time_window."end" <= {sql.DAY_END})"""

ENDPOINT_METRICS_SQL = f"""
SELECT endpoint, CAST(sum(request_count) AS BIGINT) AS total_requests,
    avg(avg_response_time) AS avg_response_time
FROM {_LAST_DAY_WINDOWS} GROUP BY endpoint
"""


def endpoint_metrics_weighted(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return the endpoint report with each window's response time weighted by its request count."""
    path = DataFolder(spark, data_dir).metrics_path
    return reports.endpoint_report(spark, path, day.end, day.hours, weighted=True)


ENDPOINT_METRICS_WEIGHTED_SQL = f"""
SELECT endpoint, CAST(sum(request_count) AS BIGINT) AS total_requests,
    sum(avg_response_time * request_count)
        / sum(request_count) FILTER (avg_response_time IS NOT NULL) AS weighted_response_time
FROM {_LAST_DAY_WINDOWS} GROUP BY endpoint
"""


def ip_metrics(
    spark: SparkSession,
    data_dir: str,
    ip: str = PROXY_IP,
    day: LookBack = HISTORY_LOOK_BACK,
) -> DataFrame:
    """Return the request count, mean response time and success rates for one IP."""
    return reports.ip_report(
        spark, DataFolder(spark, data_dir).logs_path, ip, day.end, day.hours
    )


_IP_FIGURES = """
    count(*) AS total_requests, avg(response_time) AS avg_response_time,
    100e0 * count(status_code) / nullif(count(*), 0) AS success_rate,
    100e0 * count(*) FILTER (status_code BETWEEN 200 AND 399) / nullif(count(*), 0) AS ok_rate"""

IP_METRICS_SQL = f"""
SELECT '{PROXY_IP}' AS ip, {_IP_FIGURES} FROM {sql.LAST_DAY_LOGS} logs WHERE logs.ip = '{PROXY_IP}'
"""


def all_ip_metrics(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Write and return a lookup table of metrics for every IP."""
    logs_path = DataFolder(spark, data_dir).logs_path
    return build_ip_table(spark, logs_path, new_work_folder(spark, "ip-table"), day)


ALL_IP_METRICS_SQL = f"""
SELECT ip, {_IP_FIGURES} FROM {sql.LAST_DAY_LOGS} WHERE ip IS NOT NULL GROUP BY ip
"""


def top_ips(
    spark: SparkSession,
    data_dir: str,
    limit: int = lookback.DEFAULT_LIMIT,
    day: LookBack = HISTORY_LOOK_BACK,
) -> DataFrame:
    """Return the top IPs by request count."""
    logs_path = DataFolder(spark, data_dir).logs_path
    return reports.top_ips_report(spark, logs_path, limit, day.end, day.hours)


TOP_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {sql.TOP_IPS_ORDER}) AS INTEGER) AS ip_rank, *
FROM (SELECT ip, count(*) AS request_count FROM {sql.LAST_DAY_LOGS} GROUP BY ip)
QUALIFY ip_rank <= 10
"""


def response_time_stats(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return the minimum, maximum, mean and standard deviation of response time."""
    logs_path = DataFolder(spark, data_dir).logs_path
    return reports.response_time_report(spark, logs_path, day.end, day.hours)


RESPONSE_TIME_STATS_SQL = (
    f"SELECT {sql.RESPONSE_TIME_STATISTICS} FROM {sql.LAST_DAY_LOGS}"
)


def top_ips_per_endpoint(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return each endpoint's top ten IPs by request count, with their share of its traffic."""
    return lookback.top_ips_per_endpoint(DataFolder(spark, data_dir).logs(day), day)


TOP_IPS_PER_ENDPOINT_SQL = f"""
SELECT endpoint,
    CAST(row_number() OVER (PARTITION BY endpoint ORDER BY {sql.TOP_IPS_ORDER}) AS INTEGER)
        AS ip_rank,
    ip, request_count,
    100e0 * request_count / sum(request_count) OVER (PARTITION BY endpoint) AS request_share
FROM (SELECT endpoint, ip, count(*) AS request_count FROM {sql.LAST_DAY_LOGS} GROUP BY endpoint, ip)
QUALIFY ip_rank <= 10
"""


def endpoint_response_percentiles(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return response time statistics per endpoint, including exact p50, p95 and p99."""
    return lookback.endpoint_response_percentiles(
        DataFolder(spark, data_dir).logs(day), day
    )


ENDPOINT_RESPONSE_PERCENTILES_SQL = f"""
SELECT endpoint, count(*) AS timed_requests, {sql.RESPONSE_TIME_STATISTICS},
    quantile_cont(response_time, 0.5) AS p50,
    quantile_cont(response_time, 0.95) AS p95,
    quantile_cont(response_time, 0.99) AS p99
FROM {sql.LAST_DAY_LOGS} WHERE response_time IS NOT NULL GROUP BY endpoint
"""


def user_agent_traffic(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Return request count, distinct IPs, bytes sent and mean response time per user agent."""
    return lookback.user_agent_traffic(DataFolder(spark, data_dir).logs(day), day)


USER_AGENT_TRAFFIC_SQL = f"""
SELECT user_agent, {sql.COUNT_AND_LATENCY_AGGREGATES}, count(DISTINCT ip) AS distinct_ips,
    CAST(sum(bytes_sent) AS BIGINT) AS total_bytes_sent,
    100e0 * count(*) / sum(count(*)) OVER () AS request_share
FROM {sql.LAST_DAY_LOGS} GROUP BY user_agent
"""


def endpoint_change_from_day_before(
    spark: SparkSession, data_dir: str, day: LookBack = HISTORY_LOOK_BACK
) -> DataFrame:
    """Compare each endpoint's request count and mean response time day over day."""
    both_days = LookBack(day.end, 2 * day.hours)
    return lookback.endpoint_change(DataFolder(spark, data_dir).logs(both_days), day)


ENDPOINT_CHANGE_FROM_DAY_BEFORE_SQL = f"""
SELECT endpoint,
    count(*) FILTER (timestamp >= {sql.DAY_START}) AS current_requests,
    count(*) FILTER (timestamp < {sql.DAY_START}) AS previous_requests,
    100e0 * (current_requests - previous_requests) / nullif(previous_requests, 0)
        AS request_change_pct,
    avg(response_time) FILTER (timestamp >= {sql.DAY_START}) AS current_response_time,
    avg(response_time) FILTER (timestamp < {sql.DAY_START}) AS previous_response_time
FROM access_logs
WHERE timestamp BETWEEN {sql.DAY_START} - INTERVAL 24 HOUR AND {sql.DAY_END}
GROUP BY endpoint
"""
