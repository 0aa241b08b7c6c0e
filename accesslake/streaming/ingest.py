"""Streaming jobs that ingest a topic into the raw and logs tables, or publish logs to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from accesslake.jobs.logs import merge_logs
from accesslake.operators.parsing import (
    serialize_messages,
    find_all_null_rows,
    parse_messages,
    raw_to_log_rows,
    with_event_time,
)
from accesslake.operators.validation import ValueRules, with_violations
from accesslake.schema import POSITION_FIELDS
from accesslake.sources.catalog import all_null_rows_table, logs_table, raw_table
from accesslake.sources.journal import MicroBatch
from accesslake.sources.routed import validated_messages_tables
from accesslake.sources.storage import cached
from accesslake.sources.topics import Topic, WritableTopic
from accesslake.streaming.run import StreamRun


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    raw_path: str,
    run: StreamRun,
    positions: bool = False,
) -> StreamingQuery:
    """Parse the topic's messages and append them to the raw table exactly once.

    No rows are validated or dropped: timestamps remain strings, and malformed messages become
    all-null rows. Set `positions` to include each message's partition and offset.
    """
    raw_df = parse_messages(
        run.messages(spark, topic), keep=POSITION_FIELDS if positions else ()
    )
    return run.launch(raw_table(spark, raw_path, positions).stream_writer(raw_df))


def start_raw_to_logs(
    spark: SparkSession,
    raw_path: str,
    logs_path: str,
    quarantine_path: str,
    run: StreamRun,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Incrementally load new raw files into the logs table.

    All-null rows are quarantined. Each table is written by a separate query so that both get
    exactly-once delivery. No rows are dropped as late.
    """
    raw_df = raw_table(spark, raw_path).read_stream()
    logs_writer = logs_table(spark, logs_path).stream_writer(raw_to_log_rows(raw_df))
    quarantine_writer = all_null_rows_table(spark, quarantine_path).stream_writer(
        find_all_null_rows(raw_df)
    )
    return run.part("logs").launch(logs_writer), run.part("quarantine").launch(
        quarantine_writer
    )


def start_deduped_ingest(
    spark: SparkSession, topic: Topic, logs_path: str, run: StreamRun
) -> StreamingQuery:
    """Merge timestamped events into the logs table, deduplicating with no time limit.

    Each micro-batch is deduplicated against the affected hours of the table itself. Streaming
    state would either have to expire old keys or grow into a second copy of the table.
    """

    def merge_batch(events: DataFrame, batch: MicroBatch) -> None:
        with cached(events):
            merge_logs(events, logs_path, str(batch), hourly=True)

    return run.launch_batches(run.events(spark, topic), merge_batch)


def start_validation(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    rules: ValueRules,
    run: StreamRun,
) -> StreamingQuery:
    """Validate incoming events and route each to the clean table or the quarantine.

    Quarantined rows include the raw payload and the violated rules. One commit covers both tables,
    so after a restart every message is in exactly one of them.
    """
    events = parse_messages(
        run.messages(spark, topic), keep=[*POSITION_FIELDS, "value"]
    )
    validated_df = with_violations(with_event_time(events), rules)
    tables = validated_messages_tables(spark, output_path)
    return run.launch(tables.stream_writer(validated_df, col("violations") == ""))


def start_publishing(
    spark: SparkSession, logs_path: str, destination: WritableTopic, run: StreamRun
) -> StreamingQuery:
    """Stream a logs table and publish each new row to a topic as a JSON message.

    Unlike the batch job, it checkpoints its progress, so it can feed another system incrementally.
    """
    return run.launch(
        destination.stream_writer(serialize_messages(run.logs(spark, logs_path)))
    )
