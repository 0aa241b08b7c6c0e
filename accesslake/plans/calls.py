"""Plans that answer the stored batch of look-back metric requests, one plan per route."""

from pyspark.sql import DataFrame, SparkSession

from accesslake.operators import calls
from accesslake.plans import sql_parts as sql
from accesslake.sources.data_folder import DataFolder

_CALLS = """(
    SELECT *, requested_at - to_hours(coalesce(look_back_hours, 24)) AS since
    FROM metric_requests)"""


def answer_ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the requested IP over each metric request's look-back period."""
    data_folder = DataFolder(spark, data_dir)
    return calls.answer_ip_calls(data_folder.calls(), data_folder.logs())


ANSWER_IP_REQUESTS_SQL = f"""
SELECT request_id, calls.ip, count(timestamp) AS total_requests,
    avg(response_time) AS avg_response_time,
    100e0 * count(status_code) / nullif(total_requests, 0) AS success_rate,
    100e0 * count(*) FILTER (status_code BETWEEN 200 AND 399) / nullif(total_requests, 0) AS ok_rate
FROM {_CALLS} calls
LEFT JOIN access_logs logs ON logs.ip = calls.ip AND timestamp BETWEEN since AND requested_at
WHERE route = 'ip'
GROUP BY request_id, calls.ip
"""


def answer_endpoint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the endpoint report over each metric request's look-back period."""
    data_folder = DataFolder(spark, data_dir)
    return calls.answer_endpoint_calls(data_folder.calls(), data_folder.metrics())


ANSWER_ENDPOINT_REQUESTS_SQL = f"""
SELECT request_id, endpoint, CAST(sum(request_count) AS BIGINT) AS total_requests,
    avg(avg_response_time) AS avg_response_time
FROM {_CALLS} JOIN endpoint_windows
    ON time_window.start >= since AND time_window."end" <= requested_at
WHERE route = 'endpoints'
GROUP BY request_id, endpoint
"""


def answer_top_ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top IPs by request count, using each metric request's look-back period and limit."""
    data_folder = DataFolder(spark, data_dir)
    return calls.answer_top_ip_calls(data_folder.calls(), data_folder.logs())


ANSWER_TOP_IP_REQUESTS_SQL = f"""
SELECT request_id,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY {sql.TOP_IPS_ORDER}) AS INTEGER)
        AS ip_rank,
    ip, request_count
FROM (
    SELECT request_id, row_limit, logs.ip, count(*) AS request_count
    FROM {_CALLS} JOIN access_logs logs ON timestamp BETWEEN since AND requested_at
    WHERE route = 'top-ips'
    GROUP BY ALL)
QUALIFY ip_rank <= coalesce(row_limit, 10)
"""


def answer_response_time_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response-time statistics over each metric request's look-back period."""
    data_folder = DataFolder(spark, data_dir)
    return calls.answer_response_time_calls(data_folder.calls(), data_folder.logs())


ANSWER_RESPONSE_TIME_REQUESTS_SQL = f"""
SELECT request_id, {sql.RESPONSE_TIME_STATISTICS}
FROM {_CALLS} LEFT JOIN access_logs ON timestamp BETWEEN since AND requested_at
WHERE route = 'response-times'
GROUP BY request_id
"""
