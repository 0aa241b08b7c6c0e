"""Streaming metric aggregations.

Watermarked jobs hold open windows in state, append each one when it closes and drop late events.
The other jobs store their running counts in a table, so they accept arbitrarily late events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from accesslake.functions.times import HOUR, window_start
from accesslake.jobs.metrics import upsert_metrics
from accesslake.operators.lookback import DEFAULT_LIMIT
from accesslake.operators.ranking import rank_top_ips
from accesslake.operators.sketches import SKETCH_SETTINGS, window_distinct_ips
from accesslake.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_LENGTH,
    ip_features,
    sliding_response_times,
    window_metrics,
    with_window_date,
)
from accesslake.session import temporary_settings
from accesslake.sources.catalog import (
    distinct_ips_table,
    hourly_counts_table,
    ip_features_table,
    metrics_table,
    response_times_table,
    top_ips_table,
)
from accesslake.sources.journal import MicroBatch, apply_once
from accesslake.sources.storage import cached
from accesslake.sources.table import Table
from accesslake.sources.topics import Topic
from accesslake.streaming.run import StreamRun

_COUNT_KEYS = ("log_date", "hour_start", "ip")


def start_window_metrics(
    spark: SparkSession,
    logs_path: str,
    metrics_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Stream the logs table and append each endpoint's closed windows to the metrics table."""
    metrics = window_metrics(run.logs(spark, logs_path), length, lateness)
    return run.launch(metrics_table(spark, metrics_path).stream_writer(metrics))


def start_ip_features(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append per-IP detector features for each window as it closes.

    Open windows survive a restart. Closed windows are final: late events are dropped and reported
    by `await_query`.
    """
    windows = ip_features(
        run.events(spark, topic, ["ip", "response_time"]), length, lateness
    )
    return _append_windows(windows, ip_features_table(spark, output_path), run)


def start_distinct_ips(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append the request count and approximate distinct IP count for each window as it closes."""
    windows = window_distinct_ips(run.events(spark, topic, ["ip"]), length, lateness)
    with temporary_settings(spark, SKETCH_SETTINGS):
        return _append_windows(windows, distinct_ips_table(spark, output_path), run)


def start_response_times(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    run: StreamRun,
    length: timedelta = HOUR,
    slide: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Every `slide`, append the response-time statistics of the last `length`."""
    events = run.events(spark, topic, ["response_time"])
    windows = sliding_response_times(events, length, slide, lateness)
    return _append_windows(windows, response_times_table(spark, output_path), run)


def _append_windows(windows: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    return run.launch(table.stream_writer(with_window_date(windows)))


def start_metrics_upsert(
    spark: SparkSession,
    topic: Topic,
    metrics_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
) -> StreamingQuery:
    """Upsert window metrics, including open windows and corrections for late events.

    After every micro-batch, the table matches a batch run over all messages read so far. A new
    table is partitioned by hour, and each micro-batch rewrites only the affected partitions.
    """
    events = run.events(spark, topic, ["endpoint", "response_time"])
    return stream_into_metrics(events, metrics_path, run, length, hourly=True)


def stream_into_metrics(
    logs: DataFrame,
    metrics_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
    hourly: bool = False,
) -> StreamingQuery:
    """Aggregate each micro-batch of log rows and upsert it into the metrics table exactly once."""
    metrics_table(logs.sparkSession, metrics_path).ensure_exists()
    return run.launch_batches(
        logs.select("timestamp", "endpoint", "response_time"),
        lambda batch_df, batch: upsert_metrics(
            batch_df, metrics_path, batch, length, hourly
        ),
    )


def start_hourly_top_ips(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    run: StreamRun,
    limit: int = DEFAULT_LIMIT,
) -> StreamingQuery:
    """Maintain each hour's top IPs by request count, including arbitrarily late events.

    Running totals are stored with the checkpoint, one row per hour and IP. Each micro-batch reads
    and rewrites only the affected hourly partitions.
    """
    output_table = top_ips_table(spark, output_path).ensure_exists()
    totals_table = hourly_counts_table(spark, f"{run.checkpoint}/totals")

    def update_top_ips(events: DataFrame, batch: MicroBatch) -> None:
        hourly_events = events.withColumn("hour_start", window_start("timestamp", HOUR))
        counts = hourly_events.groupBy(*_COUNT_KEYS).agg(
            count("*").alias("request_count")
        )

        def merge_totals() -> DataFrame:
            combined = totals_table.read_partitions(partitions).unionByName(counts)
            return combined.groupBy(*_COUNT_KEYS).agg(
                F.sum("request_count").alias("request_count")
            )

        with cached(counts):
            partitions = totals_table.folders_of(counts)
            apply_once(totals_table, batch, merge_totals)
        top_ips = rank_top_ips(
            totals_table.read_partitions(partitions), ["hour_start"], limit
        )
        output_table.overwrite_partitions(top_ips)

    return run.launch_batches(run.events(spark, topic, ["ip"]), update_top_ips)
