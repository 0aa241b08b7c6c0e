"""End-to-end pipeline from the topic to the endpoint report."""

from pyspark.sql import DataFrame, SparkSession

from accesslake.functions.times import LookBack
from accesslake.jobs.reports import endpoint_report
from accesslake.sources.catalog import logs_table, raw_table
from accesslake.sources.topics import EARLIEST, Topic
from accesslake.streaming.ingest import start_ingest, start_raw_to_logs
from accesslake.streaming.metrics import stream_into_metrics
from accesslake.streaming.run import StreamRun, await_queries, await_query


def catch_up_and_report(
    spark: SparkSession, topic: Topic, lake_path: str, look_back: LookBack
) -> DataFrame:
    """Load new messages into the raw, logs and metrics tables and return the endpoint report.

    The `raw`, `logs`, `quarantine` and `metrics` tables are stored under `lake_path`. Each stage is
    a stream with its own checkpoint that stops after processing the available data. Scheduled runs
    are therefore incremental, and an interrupted run is safe to retry. No event is dropped as late.
    """
    raw_path = f"{lake_path}/raw"
    logs_path = f"{lake_path}/logs"
    metrics_path = f"{lake_path}/metrics"
    run = StreamRun(f"{lake_path}/checkpoints", start=EARLIEST, drain=True)

    raw_table(spark, raw_path).ensure_exists()
    await_query(start_ingest(spark, topic, raw_path, run.part("raw")))
    await_queries(
        *start_raw_to_logs(spark, raw_path, logs_path, f"{lake_path}/quarantine", run)
    )
    new_logs = logs_table(spark, logs_path).ensure_exists().read_stream()
    await_query(stream_into_metrics(new_logs, metrics_path, run.part("metrics")))
    return endpoint_report(spark, metrics_path, look_back.end, look_back.hours)
