"""Plans that run a streaming job over all available input and return its output table.

The input is processed in a single micro-batch, so no events are late. Jobs that emit only closed
windows still omit the latest ones, because the watermark trails the latest event by one minute.
"""

from pyspark.sql import DataFrame, SparkSession

from accesslake.functions.times import LookBack
from accesslake.jobs.detection import read_anomalies
from accesslake.operators.validation import ValueRules
from accesslake.operators.windows import select_metric_columns
from accesslake.plans import sql_parts as sql
from accesslake.plans.defaults import BASELINE_MODEL, TOPIC_LOOK_BACK
from accesslake.plans.tables import RAW_TO_LOGS_SQL, read_published_messages
from accesslake.schema import POSITION_FIELDS
from accesslake.sources import catalog
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.routed import validated_messages_tables
from accesslake.sources.storage import new_work_folder
from accesslake.sources.topics import EARLIEST, JsonLinesTopic
from accesslake.streaming import chain, detection, ingest, metrics
from accesslake.streaming.run import StreamRun, await_queries, await_query


def _create_stream_run(spark: SparkSession, purpose: str) -> tuple[str, StreamRun]:
    """Return an output path and run settings that process all available input and then stop."""
    work_dir = new_work_folder(spark, purpose)
    return f"{work_dir}/output", StreamRun(
        f"{work_dir}/checkpoint", start=EARLIEST, drain=True
    )


def ingest_stream_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into the raw table, one row per message (all null if it is malformed)."""
    output, run = _create_stream_run(spark, "ingest")
    topic = DataFolder(spark, data_dir).topic
    await_query(ingest.start_ingest(spark, topic, output, run))
    return catalog.raw_table(spark, output).read()


INGEST_STREAM_TO_RAW_SQL = f"SELECT {sql.FIELDS} FROM {sql.RAW_MESSAGES}"


def stream_raw_to_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw table's files into the logs table."""
    output, run = _create_stream_run(spark, "live-logs")
    raw_path = DataFolder(spark, data_dir).raw_path
    logs_path = f"{output}/logs"
    quarantine_path = f"{output}/quarantine"
    await_queries(
        *ingest.start_raw_to_logs(spark, raw_path, logs_path, quarantine_path, run)
    )
    return catalog.logs_table(spark, logs_path).read()


STREAM_RAW_TO_LOGS_SQL = RAW_TO_LOGS_SQL


def stream_publish_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs table to a topic and return each message with its parsed fields."""
    output, run = _create_stream_run(spark, "live-publishing")
    logs_path = DataFolder(spark, data_dir).logs_path
    await_query(ingest.start_publishing(spark, logs_path, JsonLinesTopic(output), run))
    return read_published_messages(spark, JsonLinesTopic(output))


def stream_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and return its destination (clean or quarantine) and violations.

    `violations` lists the fields that failed validation and is empty for a valid message.
    """
    output, run = _create_stream_run(spark, "live-validation")
    data = DataFolder(spark, data_dir)
    rules = ValueRules(data.allowed_values(), require_time=True)
    await_query(ingest.start_validation(spark, data.topic, output, rules, run))
    routed = validated_messages_tables(spark, output).both()
    return routed.select(*POSITION_FIELDS, "destination", "violations").fillna(
        {"violations": ""}
    )


STREAM_VALIDATE_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN violations = '' THEN 'clean' ELSE 'quarantine' END AS destination, violations
FROM (
    SELECT *, {sql.violations_sql({"timestamp": "timestamp IS NOT NULL"} | sql.VALUE_RULES)}
        AS violations
    FROM {sql.TYPED_MESSAGES})
"""


def stream_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-endpoint metrics to the metrics table as each window closes."""
    output, run = _create_stream_run(spark, "live-metrics")
    logs_path = DataFolder(spark, data_dir).logs_path
    await_query(metrics.start_window_metrics(spark, logs_path, output, run))
    return select_metric_columns(catalog.metrics_table(spark, output).read())


STREAM_WINDOW_METRICS_SQL = f"""
SELECT * FROM {sql.window_metrics_sql("access_logs", "endpoint")} WHERE {sql.is_window_closed_sql("access_logs")}
"""


def stream_ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-IP anomaly detection features for each closed window of the topic."""
    output, run = _create_stream_run(spark, "live-features")
    topic = DataFolder(spark, data_dir).topic
    await_query(metrics.start_ip_features(spark, topic, output, run))
    return catalog.ip_features_table(spark, output).read().drop("window_date")


STREAM_IP_FEATURES_SQL = f"""
SELECT * FROM {sql.window_metrics_sql(sql.EVENTS, "ip")} WHERE {sql.is_window_closed_sql(sql.EVENTS)}
"""


def stream_approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct IP count in each closed window of the topic."""
    output, run = _create_stream_run(spark, "live-distinct-ips")
    topic = DataFolder(spark, data_dir).topic
    await_query(metrics.start_distinct_ips(spark, topic, output, run))
    return catalog.distinct_ips_table(spark, output).read().drop("window_date")


def stream_response_time_look_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last hour's response-time statistics, published every five minutes."""
    output, run = _create_stream_run(spark, "live-response-times")
    topic = DataFolder(spark, data_dir).topic
    await_query(metrics.start_response_times(spark, topic, output, run))
    return catalog.response_times_table(spark, output).read().drop("window_date")


STREAM_RESPONSE_TIME_LOOK_BACK_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS request_count,
    {sql.RESPONSE_TIME_STATISTICS}
FROM (
    SELECT response_time, {sql.WINDOW_START} - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM {sql.EVENTS})
WHERE {sql.is_window_closed_sql(sql.EVENTS)}
GROUP BY window_start
"""


def stream_top_ips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each hour's top ten IPs by request count."""
    output, run = _create_stream_run(spark, "live-top-ips")
    topic = DataFolder(spark, data_dir).topic
    await_query(metrics.start_hourly_top_ips(spark, topic, output, run))
    return catalog.top_ips_table(spark, output).read().drop("log_date")


STREAM_TOP_IPS_HOURLY_SQL = f"""
SELECT hour_start,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY {sql.TOP_IPS_ORDER}) AS INTEGER)
        AS ip_rank,
    ip, request_count
FROM (
    SELECT date_trunc('hour', timestamp) AS hour_start, ip, count(*) AS request_count
    FROM {sql.EVENTS} GROUP BY 1, 2)
QUALIFY ip_rank <= 10
"""


def stream_score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic's closed windows with the baseline model and return the anomalies."""
    output, run = _create_stream_run(spark, "live-anomalies")
    topic = DataFolder(spark, data_dir).topic
    await_query(detection.start_scoring(spark, topic, BASELINE_MODEL, output, run))
    return read_anomalies(spark, output).drop("run_stamp")


STREAM_SCORE_ANOMALIES_SQL = f"""
SELECT * FROM {sql.scored(f"({STREAM_IP_FEATURES_SQL})")} WHERE distance > 2
"""


def stream_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomaly episodes with the baseline model, excluding any that may still be open."""
    output, run = _create_stream_run(spark, "live-episodes")
    topic = DataFolder(spark, data_dir).topic
    await_query(detection.start_episodes(spark, topic, BASELINE_MODEL, output, run))
    return catalog.episodes_table(spark, output).read().drop("end_date")


STREAM_ANOMALY_EPISODES_SQL = f"""
SELECT * FROM {sql.episodes_sql(f"({STREAM_SCORE_ANOMALIES_SQL})")}
WHERE episode_end + INTERVAL 6 MINUTE <= (SELECT max(timestamp) FROM {sql.EVENTS})
"""


def messages_to_endpoint_report(
    spark: SparkSession, data_dir: str, day: LookBack = TOPIC_LOOK_BACK
) -> DataFrame:
    """Stream the topic through the raw, logs and metrics tables and return the endpoint report.

    The latest windows are included because this pipeline updates its metrics without waiting for
    windows to close.
    """
    topic = DataFolder(spark, data_dir).topic
    return chain.catch_up_and_report(spark, topic, new_work_folder(spark, "lake"), day)


MESSAGES_TO_ENDPOINT_REPORT_SQL = f"""
SELECT endpoint, CAST(sum(request_count) AS BIGINT) AS total_requests,
    avg(avg_response_time) AS avg_response_time
FROM {sql.window_metrics_sql(sql.EVENTS, "endpoint")}
WHERE window_start >= {sql.DAY_END} AND window_end <= {sql.DAY_END} + INTERVAL 24 HOUR
GROUP BY endpoint
"""
