"""Plans that analyze traffic over the full log history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from accesslake.jobs.metrics import build_ip_sketches
from accesslake.operators import sessions, sketches, transitions, trends
from accesslake.plans import sql_parts as sql
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder


def window_metrics_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's five-minute metrics with running and overall request totals."""
    return trends.window_metrics_with_totals(DataFolder(spark, data_dir).logs())


WINDOW_METRICS_WITH_TOTALS_SQL = f"""
SELECT *,
    CAST(sum(request_count) OVER (PARTITION BY endpoint ORDER BY window_start) AS BIGINT)
        AS running_requests,
    CAST(sum(request_count) OVER (PARTITION BY endpoint) AS BIGINT) AS total_requests
FROM {sql.window_metrics_sql("access_logs", "endpoint")}
"""


def rolling_endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour endpoint report as of each hour boundary."""
    return trends.rolling_endpoint_metrics(DataFolder(spark, data_dir).metrics())


ROLLING_ENDPOINT_METRICS_SQL = """
SELECT as_of, endpoint, CAST(sum(request_count) AS BIGINT) AS total_requests,
    avg(avg_response_time) AS avg_response_time
FROM (
    SELECT *, date_trunc('hour', time_window.start) + to_hours(unnest(range(-1, 27))) AS as_of
    FROM endpoint_windows)
WHERE time_window.start >= as_of - INTERVAL 24 HOUR AND time_window."end" <= as_of
GROUP BY as_of, endpoint
"""


def endpoint_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return success rates and error counts per day and endpoint."""
    return trends.daily_status_rates(DataFolder(spark, data_dir).logs())


ENDPOINT_STATUS_RATES_SQL = """
SELECT CAST(timestamp AS DATE) AS log_date, endpoint, count(*) AS total_requests,
    count(*) FILTER (status_code BETWEEN 200 AND 399) AS ok_count,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_error_count,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_error_count,
    count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 200 AND 599) AS other_count,
    100e0 * count(status_code) / count(*) AS success_rate,
    100e0 * ok_count / count(*) AS ok_rate
FROM access_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def endpoint_latency_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where an endpoint's latency spiked above its trailing 24-hour baseline."""
    return trends.latency_spikes(DataFolder(spark, data_dir).logs())


ENDPOINT_LATENCY_SPIKES_SQL = f"""
SELECT *, (avg_response_time - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT * EXCLUDE (request_count),
        count(*) OVER earlier AS baseline_windows,
        avg(avg_response_time) OVER earlier AS baseline_mean,
        stddev_samp(avg_response_time) OVER earlier AS baseline_stddev
    FROM {sql.window_metrics_sql("access_logs", "endpoint")}
    WHERE avg_response_time IS NOT NULL
    WINDOW earlier AS (PARTITION BY endpoint ORDER BY window_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 5 MINUTE PRECEDING))
WHERE baseline_windows >= 12 AND baseline_stddev > 0.001 AND z_score > 2
"""


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where an endpoint's server error rate was at least 25%."""
    return trends.outages(DataFolder(spark, data_dir).logs())


ENDPOINT_OUTAGES_SQL = f"""
WITH failing AS (
    SELECT endpoint, {sql.WINDOW_START} AS window_start, count(*) AS requests,
        count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors
    FROM access_logs WHERE timestamp IS NOT NULL
    GROUP BY 1, 2 HAVING errors >= 3 AND 4 * errors >= requests
)
SELECT endpoint, min(window_start) AS outage_start,
    max(window_start) + INTERVAL 5 MINUTE AS outage_end,
    CAST(sum(requests) AS BIGINT) AS total_requests,
    CAST(sum(errors) AS BIGINT) AS server_error_count,
    100e0 * sum(errors) / sum(requests) AS error_rate
FROM (
    SELECT *, window_start
        - to_minutes(5 * row_number() OVER (PARTITION BY endpoint ORDER BY window_start)) AS outage
    FROM failing)
GROUP BY endpoint, outage
"""


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by IP, starting a new session after a gap of more than 30 minutes."""
    return sessions.ip_sessions(DataFolder(spark, data_dir).logs())


IP_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp) AS pause
    FROM access_logs WHERE timestamp IS NOT NULL AND ip IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY ip ORDER BY timestamp) AS visit
    FROM pauses
)
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, {sql.COUNT_AND_LATENCY_AGGREGATES},
    count(DISTINCT endpoint) AS distinct_endpoints
FROM numbered GROUP BY ip, visit
"""


def endpoint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between endpoints within 30 minutes, and exits from each endpoint."""
    return transitions.endpoint_transitions(DataFolder(spark, data_dir).logs())


ENDPOINT_TRANSITIONS_SQL = """
SELECT from_endpoint, to_endpoint, count(*) AS transition_count, count(DISTINCT ip) AS distinct_ips,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS transition_share
FROM (
    SELECT ip, endpoint AS from_endpoint,
        CASE WHEN lead(timestamp) OVER in_order <= timestamp + INTERVAL 30 MINUTE
            THEN lead(endpoint) OVER in_order END AS to_endpoint
    FROM access_logs WHERE timestamp IS NOT NULL AND ip IS NOT NULL AND endpoint IS NOT NULL
    WINDOW in_order AS (PARTITION BY ip ORDER BY timestamp, endpoint))
GROUP BY from_endpoint, to_endpoint
"""


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site-wide median and tail response times per hour."""
    return sketches.hourly_response_percentiles(DataFolder(spark, data_dir).logs())


def approx_distinct_ips(
    spark: SparkSession,
    data_dir: str,
    end: datetime = datetime(2025, 3, 6),
    hours: tuple[int, ...] = (1, 6, 24, 72),
) -> DataFrame:
    """Store hourly sketches, then estimate distinct IPs per endpoint for each lookback period."""
    logs_path = DataFolder(spark, data_dir).logs_path
    hourly_sketches = build_ip_sketches(
        spark, logs_path, new_work_folder(spark, "ip-sketches")
    )
    return sketches.distinct_ips_by_look_back(hourly_sketches, end, hours)


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter IPs without keeping a count for every IP."""
    return sketches.daily_heavy_ips(DataFolder(spark, data_dir).logs())
