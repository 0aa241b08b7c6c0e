"""Plans that build and maintain the logs and metrics tables in batch."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull

from accesslake.functions.measures import count_and_latency_aggregates
from accesslake.functions.times import floor_time
from accesslake.jobs import logs, metrics, retention
from accesslake.operators.parsing import parse_messages, parse_timestamped_rows
from accesslake.operators.windows import WINDOW_LENGTH, select_metric_columns
from accesslake.plans import sql_parts as sql
from accesslake.plans.defaults import EXPIRY_RUN_TIMES, TOPIC_LOOK_BACK
from accesslake.schema import LOG_FIELDS
from accesslake.sources.catalog import logs_table, metrics_table
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.storage import new_work_folder
from accesslake.sources.topics import JsonLinesTopic

_RAW_AS_LOGS = sql.parse_timestamp_sql(
    f"(SELECT * FROM raw_logs WHERE NOT {sql.IS_ALL_NULL})"
)


def raw_to_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed logs table from the raw table, quarantining all-null rows.

    Rows with an unparseable timestamp are kept, with a null `timestamp` and `log_date`.
    """
    raw_path = DataFolder(spark, data_dir).raw_path
    work_dir = new_work_folder(spark, "logs")
    return logs.build_logs(
        spark, raw_path, f"{work_dir}/logs", f"{work_dir}/quarantine"
    ).read()


RAW_TO_LOGS_SQL = f"SELECT *, CAST(timestamp AS DATE) AS log_date FROM {_RAW_AS_LOGS}"


def merge_raw_into_logs(
    spark: SparkSession, data_dir: str, batch: str = "landed"
) -> DataFrame:
    """Merge new raw rows into the logs and return all rows, flagging the new ones as `inserted`.

    The merge runs against a working copy of the logs table, so the stored logs are not
    modified.
    """
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "merged-logs")
    logs.import_logs(spark, data.logs_path, path)
    merged = logs.merge_raw(spark, data.raw_path, path, batch).read()
    return merged.select(
        *LOG_FIELDS, col("merged_by").eqNullSafe(batch).alias("inserted")
    )


MERGE_RAW_INTO_LOGS_SQL = f"""
SELECT *, false AS inserted FROM access_logs
UNION ALL
SELECT *, true FROM (SELECT * FROM {_RAW_AS_LOGS} EXCEPT SELECT * FROM access_logs)
"""


def backfill_logs_day(
    spark: SparkSession, data_dir: str, day: date = TOPIC_LOOK_BACK.end.date()
) -> DataFrame:
    """Backfill one date of the logs table from the topic and return daily endpoint metrics.

    The table is seeded with raw rows that have a valid timestamp, then the `day` partition is
    overwritten with the topic's events.
    """
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "backfilled-logs")
    logs_table(spark, path).overwrite(parse_timestamped_rows(data.raw()))
    table = logs.backfill_day(spark, data.topic, path, day)
    return (
        table.read()
        .groupBy("log_date", "endpoint")
        .agg(*count_and_latency_aggregates())
    )


BACKFILL_LOGS_DAY_SQL = f"""
SELECT CAST(timestamp AS DATE) AS log_date, endpoint, {sql.COUNT_AND_LATENCY_AGGREGATES}
FROM (
    SELECT {sql.FIELDS} FROM {_RAW_AS_LOGS} WHERE CAST(timestamp AS DATE) <> DATE '2025-03-06'
    UNION ALL
    SELECT {sql.FIELDS} FROM {sql.EVENTS} WHERE CAST(timestamp AS DATE) = DATE '2025-03-06')
GROUP BY 1, 2
"""


def dedupe_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logs table, recording each request's occurrence count in `copies`."""
    logs_path = DataFolder(spark, data_dir).logs_path
    return logs.dedupe_logs(
        spark, logs_path, new_work_folder(spark, "distinct-logs")
    ).drop("log_date")


DEDUPE_LOGS_SQL = (
    f"SELECT {sql.FIELDS}, count(*) AS copies FROM access_logs GROUP BY ALL"
)


def expire_old_logs(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = EXPIRY_RUN_TIMES
) -> DataFrame:
    """Roll expired logs up into metrics and compare retained and expired requests per window.

    The 24-hour retention policy is applied to a working copy of the logs table.
    """
    work_dir = new_work_folder(spark, "expiry")
    table = logs.import_logs(
        spark, DataFolder(spark, data_dir).logs_path, f"{work_dir}/logs"
    )
    for run_time in run_times:
        retention.expire_logs(spark, table.path, f"{work_dir}/metrics", run_time)
    window_start = floor_time(col("timestamp"), WINDOW_LENGTH)
    retained = table.read().withColumns(
        {"window_start": window_start, "is_kept": lit(True)}
    )
    expired = metrics_table(spark, f"{work_dir}/metrics").read()
    expired = expired.withColumn("window_start", col("time_window.start"))
    return (
        retained.unionByName(expired, allowMissingColumns=True)
        .groupBy("window_start", "endpoint")
        .agg(
            count("is_kept").alias("kept_requests"),
            zeroifnull(F.sum("request_count")).alias("expired_requests"),
            avg("response_time").alias("kept_response_time"),
            F.max("avg_response_time").alias("expired_response_time"),
        )
    )


EXPIRE_OLD_LOGS_SQL = f"""
SELECT {sql.WINDOW_START} AS window_start, endpoint,
    count(*) FILTER (is_kept) AS kept_requests, count(*) FILTER (NOT is_kept) AS expired_requests,
    avg(response_time) FILTER (is_kept) AS kept_response_time,
    avg(response_time) FILTER (NOT is_kept) AS expired_response_time
FROM (
    SELECT *, (timestamp < TIMESTAMP '{EXPIRY_RUN_TIMES[-1]}' - INTERVAL 24 HOUR) IS NOT TRUE AS is_kept
    FROM access_logs)
GROUP BY 1, 2
"""


def publish_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logs as JSON Lines and return each message with its parsed fields."""
    topic = JsonLinesTopic(new_work_folder(spark, "published"))
    logs.publish_logs(spark, DataFolder(spark, data_dir).logs_path, topic)
    return read_published_messages(spark, topic)


def read_published_messages(spark: SparkSession, topic: JsonLinesTopic) -> DataFrame:
    """Return the text of each message in `topic` with the fields that ingestion would parse."""
    lines = topic.read(spark).select(col("value").cast("string"))
    return parse_messages(lines, keep=["value"])


def logs_to_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of request count and mean response time per five-minute window and endpoint."""
    logs_path = DataFolder(spark, data_dir).logs_path
    table = metrics.build_metrics(spark, logs_path, new_work_folder(spark, "metrics"))
    return select_metric_columns(table.read())


LOGS_TO_WINDOW_METRICS_SQL = (
    f"SELECT * FROM {sql.window_metrics_sql('access_logs', 'endpoint')}"
)


def upsert_window_metrics(
    spark: SparkSession, data_dir: str, batch: str = "landed"
) -> DataFrame:
    """Upsert aggregated raw rows into the metrics table and return each row with its change type.

    The table is first built from the stored logs. `change_kind` is 'inserted' for a new window,
    'updated' for an existing window that the raw rows added to, and 'unchanged' otherwise.
    """
    data = DataFolder(spark, data_dir)
    path = new_work_folder(spark, "upserted-metrics")
    metrics.build_metrics(spark, data.logs_path, path)
    table = metrics.upsert_raw(spark, data.raw_path, path, batch)
    change_kind = (
        when(col("created_by") == batch, "inserted")
        .when(col("updated_by") == batch, "updated")
        .otherwise("unchanged")
    )
    return select_metric_columns(table.read(), change_kind.alias("change_kind"))


UPSERT_WINDOW_METRICS_SQL = f"""
SELECT {sql.WINDOW_START} AS window_start, {sql.WINDOW_END} AS window_end, endpoint,
    {sql.COUNT_AND_LATENCY_AGGREGATES},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS change_kind
FROM (SELECT *, false AS is_new FROM access_logs UNION ALL SELECT *, true FROM {_RAW_AS_LOGS})
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


def rollup_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the five-minute metrics into hourly and daily tables and return their union.

    `grain` is 'hour' or 'day'. Each row has both the unweighted mean of its windows' response
    times and the mean weighted by request count.
    """
    metrics_path = DataFolder(spark, data_dir).metrics_path
    work_dir = new_work_folder(spark, "rollups")
    hourly, daily = metrics.roll_up_metrics(
        spark, metrics_path, f"{work_dir}/hourly", f"{work_dir}/daily"
    )
    rollups = hourly.withColumn("grain", lit("hour")).unionByName(
        daily.withColumn("grain", lit("day"))
    )
    return rollups.select(
        "grain",
        "period_start",
        "endpoint",
        "window_rows",
        "total_requests",
        "avg_response_time",
        "weighted_response_time",
    )


ROLLUP_WINDOW_METRICS_SQL = """
SELECT grain, date_trunc(grain, time_window.start) AS period_start, endpoint,
    count(*) AS window_rows, CAST(sum(request_count) AS BIGINT) AS total_requests,
    avg(mean) AS avg_response_time,
    sum(mean * request_count) / sum(request_count) FILTER (mean IS NOT NULL)
        AS weighted_response_time
FROM (SELECT *, avg_response_time AS mean, unnest(['hour', 'day']) AS grain FROM endpoint_windows)
GROUP BY 1, 2, 3
"""
