"""Shared DuckDB subqueries and expressions used to build the plans' SQL."""

FIELDS = "timestamp, ip, endpoint, user_agent, status_code, response_time, bytes_sent"

DAY_START = "TIMESTAMP '2025-03-04 23:02:00'"
DAY_END = "TIMESTAMP '2025-03-05 23:02:00'"
LAST_DAY_LOGS = (
    f"(SELECT * FROM access_logs WHERE timestamp BETWEEN {DAY_START} AND {DAY_END})"
)

TOP_IPS_ORDER = "request_count DESC, ip NULLS FIRST"
COUNT_AND_LATENCY_AGGREGATES = (
    "count(*) AS request_count, avg(response_time) AS avg_response_time"
)
RESPONSE_TIME_STATISTICS = """
    min(response_time) AS min_response_time, max(response_time) AS max_response_time,
    avg(response_time) AS avg_response_time, stddev_samp(response_time) AS stddev_response_time"""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, timestamp)"
WINDOW_END = f"{WINDOW_START} + INTERVAL 5 MINUTE"


def parse_timestamp_sql(source: str) -> str:
    """Build a subquery that parses the ISO 8601 `timestamp` strings in `source`."""
    return rf"""(
    SELECT * REPLACE (CASE WHEN regexp_full_match(timestamp,
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(timestamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(
                try_cast(regexp_extract(timestamp, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL),
                -try_cast(regexp_extract(timestamp, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL),
                INTERVAL 0 MINUTE)
        END AS timestamp)
    FROM {source})"""


def window_metrics_sql(logs: str, key: str) -> str:
    """Build a subquery for request count and mean response time per five-minute window and `key`."""
    return f"""(
    SELECT {WINDOW_START} AS window_start, {WINDOW_END} AS window_end, {key}, {COUNT_AND_LATENCY_AGGREGATES}
    FROM {logs} WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3)"""


def is_window_closed_sql(logs: str) -> str:
    """Build a predicate for windows closed by the watermark after streaming all of `logs`."""
    return f"window_end <= (SELECT max(timestamp) FROM {logs}) - INTERVAL 1 MINUTE"


def scored(features: str) -> str:
    """Build a subquery that adds the baseline model's nearest cluster and distance to `features`.

    Rows with a null mean response time are excluded.
    """
    return f"""(
    SELECT * EXCLUDE (squared),
        CAST(list_position(squared, list_min(squared)) - 1 AS INTEGER) AS cluster,
        sqrt(list_min(squared)) AS distance
    FROM (
        SELECT *, [pow(request_count - 1.5e0, 2) + pow(avg_response_time - 0.6e0, 2),
                   pow(request_count - 5.3e0, 2) + pow(avg_response_time - 0.8e0, 2),
                   pow(request_count - 24.5e0, 2) + pow(avg_response_time - 0.7e0, 2)] AS squared
        FROM {features} WHERE avg_response_time IS NOT NULL))"""


def episodes_sql(anomalies: str) -> str:
    """Build a subquery that groups each IP's consecutive anomalous windows into episodes."""
    return f"""(
    SELECT ip, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS window_count, CAST(sum(request_count) AS BIGINT) AS total_requests,
        max(distance) AS max_distance
    FROM (
        SELECT *, window_start
            - to_minutes(5 * row_number() OVER (PARTITION BY ip ORDER BY window_start)) AS episode
        FROM {anomalies})
    GROUP BY ip, episode)"""


IS_ALL_NULL = "(" + " AND ".join(f"{name} IS NULL" for name in FIELDS.split(", ")) + ")"

# Adds `document` to each message: the decoded payload if it is a JSON object, otherwise null.
JSON_DOCUMENTS = r"""(
    SELECT * EXCLUDE (text),
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS document
    FROM (SELECT *, decode(value, 'replace') AS text FROM log_messages))"""

RAW_MESSAGES = f"""(
    SELECT *,
        document ->> '$.timestamp' AS timestamp,
        document ->> '$.ip' AS ip,
        document ->> '$.endpoint' AS endpoint,
        document ->> '$.user_agent' AS user_agent,
        CASE WHEN json_type(document, '$.status_code') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.status_code' AS INTEGER) END AS status_code,
        CASE WHEN json_type(document, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> '$.response_time' AS DOUBLE) END AS response_time,
        CASE WHEN json_type(document, '$.bytes_sent') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.bytes_sent' AS INTEGER) END AS bytes_sent
    FROM {JSON_DOCUMENTS})"""

TYPED_MESSAGES = parse_timestamp_sql(RAW_MESSAGES)
EVENTS = f"(SELECT * FROM {TYPED_MESSAGES} WHERE timestamp IS NOT NULL)"
EDGE_EVENTS = EVENTS.replace("log_messages", "edge_messages")

VALUE_RULES = {
    "ip": r"""regexp_full_match(ip, '(\d{1,3}\.){3}\d{1,3}')
        AND list_max(try_cast(string_split(ip, '.') AS INTEGER[])) <= 255""",
    "endpoint": """endpoint IN (
        SELECT allowed_value FROM allowed_values WHERE field_name = 'endpoint')""",
    "user_agent": """user_agent IN (
        SELECT allowed_value FROM allowed_values WHERE field_name = 'user_agent')""",
    "status_code": "status_code IN (200, 201, 400, 401, 403, 404, 500)",
    "response_time": "response_time BETWEEN 0.1e0 AND 5e0",
    "bytes_sent": "bytes_sent BETWEEN 100 AND 10000",
}


def violations_sql(rules: dict[str, str]) -> str:
    case_exprs = (
        f"CASE WHEN {rule} THEN NULL ELSE '{name}' END" for name, rule in rules.items()
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"
