"""Data quality plans for messages and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accesslake.jobs import quality
from accesslake.operators import audits, delivery, validation
from accesslake.operators.parsing import parse_messages
from accesslake.plans import sql_parts as sql
from accesslake.schema import LOG_FIELDS, POSITION_FIELDS
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder
from accesslake.sources.topics import JsonLinesTopic


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that can't be fully parsed and return each one's reason and hex payload."""
    topic = DataFolder(spark, data_dir).topic
    quarantined = quality.quarantine_messages(
        spark, topic, new_work_folder(spark, "faulty-messages")
    )
    value_hex = F.hex("value").alias("value_hex")
    return quarantined.select(*POSITION_FIELDS, "broker_time", "reason", value_hex)


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset, broker_time,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN document IS NULL THEN 'not_object'
        WHEN json_type(document, '$.status_code') <> 'NULL' AND status_code IS NULL
            OR json_type(document, '$.response_time') <> 'NULL' AND response_time IS NULL
            OR json_type(document, '$.bytes_sent') <> 'NULL' AND bytes_sent IS NULL
            THEN 'wrong_type'
        WHEN is_junk THEN 'no_fields'
        WHEN timestamp IS NULL THEN 'bad_time' END AS reason,
    hex(value) AS value_hex
FROM {sql.parse_timestamp_sql(f"(SELECT *, {sql.IS_ALL_NULL} AS is_junk FROM {sql.RAW_MESSAGES})")}
WHERE reason IS NOT NULL
"""


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair outcome of each quarantined edge message, with its fields if republished."""
    work_dir = new_work_folder(spark, "repairs")
    quality.quarantine_messages(
        spark, DataFolder(spark, data_dir).edge_topic, f"{work_dir}/quarantine"
    )
    destination = JsonLinesTopic(f"{work_dir}/topic")
    outcomes = quality.repair_messages(
        spark, f"{work_dir}/quarantine", f"{work_dir}/resent", destination
    )
    repaired = outcomes.withColumn("value", col("repaired"))
    return parse_messages(repaired, keep=[*POSITION_FIELDS, "outcome"])


def validate_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logs against the value rules and return the quarantined rows."""
    data = DataFolder(spark, data_dir)
    rules = validation.ValueRules(data.allowed_values())
    tables = quality.validate_logs(
        spark, data.logs_path, new_work_folder(spark, "validated"), rules
    )
    return tables.quarantine().select(*LOG_FIELDS, "violations")


VALIDATE_LOG_VALUES_SQL = f"""
SELECT * FROM (SELECT *, {sql.violations_sql(sql.VALUE_RULES)} AS violations FROM access_logs)
WHERE violations <> ''
"""


def violations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per hour and field."""
    data = DataFolder(spark, data_dir)
    return validation.violations_by_hour(
        data.logs(), validation.ValueRules(data.allowed_values())
    )


VIOLATIONS_BY_HOUR_SQL = " UNION ALL ".join(f"""
    SELECT date_trunc('hour', timestamp) AS hour_start, '{name}' AS field_name,
        count(*) AS rows_checked, count(*) FILTER ({name} IS NULL) AS missing_count,
        count({name}) FILTER (NOT passes) AS invalid_count,
        100e0 * (missing_count + invalid_count) / rows_checked AS violation_rate
    FROM (SELECT *, {rule} AS passes FROM access_logs) GROUP BY 1
    """ for name, rule in sql.VALUE_RULES.items())


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, including those dropped at ingestion."""
    return audits.field_census(DataFolder(spark, data_dir).messages())


MESSAGE_FIELD_CENSUS_SQL = rf"""
SELECT field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN regexp_full_match(CAST(field.value AS VARCHAR), '-?\d+') THEN 'integer'
        WHEN field.type = 'DOUBLE' THEN 'decimal'
        ELSE lower(field.type) END AS json_type,
    count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field.key IN {LOG_FIELDS} AS in_schema
FROM {sql.JSON_DOCUMENTS} messages, json_each(messages.document) field
GROUP BY 1, 2
"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and range of each column in the raw table."""
    return audits.column_profile(DataFolder(spark, data_dir).raw())


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        CAST(min({range_expr}) AS DOUBLE) AS min_value, CAST(max({range_expr}) AS DOUBLE) AS max_value
    FROM raw_logs
    """
    for name, range_expr in {
        "timestamp": "length(timestamp)",
        "ip": "length(ip)",
        "endpoint": "length(endpoint)",
        "user_agent": "length(user_agent)",
        "status_code": "status_code",
        "response_time": "response_time",
        "bytes_sent": "bytes_sent",
    }.items()
)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps and usable messages per topic partition."""
    return delivery.reconcile_partitions(DataFolder(spark, data_dir).messages())


INGEST_RECONCILIATION_SQL = f"""
SELECT msg_partition, count(*) AS message_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    CAST(coalesce(sum(step - 1) FILTER (step > 1), 0) AS BIGINT) AS missing_offsets,
    count(*) FILTER (step > 1) AS gap_count,
    count(*) FILTER (is_junk) AS junk_rows,
    count(*) FILTER (NOT is_junk AND timestamp IS NULL) AS untimed_rows,
    count(timestamp) AS timed_rows
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS step
    FROM {sql.parse_timestamp_sql(f"(SELECT *, {sql.IS_ALL_NULL} AS is_junk FROM {sql.RAW_MESSAGES})")})
GROUP BY msg_partition
"""


def delivery_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event-to-broker delay per hour and count negative delays caused by clock skew."""
    return delivery.delivery_delays(DataFolder(spark, data_dir).messages())


DELIVERY_DELAY_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS timed_messages,
    min(delay) AS min_delay, avg(delay) AS avg_delay, max(delay) AS max_delay,
    count(*) FILTER (delay < 0) AS early_messages, count(*) FILTER (delay > 60) AS slow_messages
FROM (SELECT *, (epoch_us(broker_time) - epoch_us(timestamp)) / 1e6 AS delay FROM {sql.EVENTS})
GROUP BY 1
"""


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events a stream could drop for watermark delays of up to two hours."""
    return delivery.lateness_audit(DataFolder(spark, data_dir).messages())


LATENESS_ALLOWANCE_AUDIT_SQL = f"""
WITH events AS {sql.EVENTS}, marks AS (
    SELECT broker_time, max(max(timestamp))
        OVER (ORDER BY broker_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM events GROUP BY broker_time
), arrivals AS (
    SELECT {sql.WINDOW_END} AS window_end, high_mark FROM events JOIN marks USING (broker_time)
), compared AS (
    SELECT *, window_end <= high_mark - to_seconds(allowance_seconds) AS is_late
    FROM (SELECT unnest([0, 60, 300, 1800, 7200]) AS allowance_seconds) LEFT JOIN arrivals ON true
)
SELECT allowance_seconds, count(window_end) AS timed_messages,
    count(*) FILTER (is_late) AS late_messages,
    count(DISTINCT window_end) FILTER (is_late) AS windows_affected,
    100e0 * late_messages / nullif(timed_messages, 0) AS late_rate
FROM compared GROUP BY allowance_seconds
"""
