"""Jobs that build and maintain the logs table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accesslake.functions.messages import is_malformed
from accesslake.functions.times import epoch_micros, from_epoch_micros
from accesslake.operators.dedupe import deduplicate_requests, find_missing_requests
from accesslake.operators.parsing import (
    serialize_messages,
    find_all_null_rows,
    parse_messages,
    raw_to_log_rows,
    parse_timestamped_events,
    with_event_time,
    with_log_date,
)
from accesslake.sources.catalog import (
    all_null_rows_table,
    logs_table,
    merged_logs_table,
    raw_table,
    read_logs,
)
from accesslake.sources.routed import RoutedTables, replayed_logs_tables
from accesslake.sources.storage import require_disjoint_paths
from accesslake.sources.table import Table, write_table
from accesslake.sources.topics import Topic, WritableTopic

_log = logging.getLogger(__name__)


def build_logs(
    spark: SparkSession, raw_path: str, logs_path: str, quarantine_path: str
) -> Table:
    """Build the typed logs table from the raw table and quarantine malformed rows.

    All-null rows from unparseable messages are quarantined. All other rows are kept, with invalid
    timestamps set to null. Both tables are overwritten, so the job is idempotent.
    The logs aren't shuffled: landed files are in arrival order, so each task covers few dates.
    """
    require_disjoint_paths(spark, raw_path, logs_path, quarantine_path)
    raw_df = raw_table(spark, raw_path).read()
    quarantine_table = all_null_rows_table(spark, quarantine_path)
    quarantine_table.overwrite(quarantine_table.rebalanced(find_all_null_rows(raw_df)))
    return logs_table(spark, logs_path).overwrite(raw_to_log_rows(raw_df))


def import_logs(spark: SparkSession, source_path: str, logs_path: str) -> Table:
    """Build the date-partitioned logs table from typed log rows in any layout."""
    require_disjoint_paths(spark, source_path, logs_path)
    return logs_table(spark, logs_path).overwrite(
        with_log_date(read_logs(spark, source_path))
    )


def merge_logs(
    df: DataFrame, logs_path: str, batch: str, hourly: bool = False
) -> Table:
    """Append the distinct requests in `df` that aren't in the logs table, tagged with `batch`.

    The merge is insert-only. Only partitions that overlap `df` are listed, and only Parquet pages
    within its time range are read. It is idempotent: a rerun inserts nothing, and a retry after
    an interruption inserts only the remaining rows.

    `df` is evaluated several times, so cache it if it is more expensive than a scan.
    """
    table = merged_logs_table(df.sparkSession, logs_path, hourly)
    ts = col("timestamp")
    partitions = table.ensure_exists().folders_of(with_log_date(df))
    _log.info(
        "merging batch %s into %d folders of %s", batch, len(partitions), logs_path
    )
    time_bounds = df.agg(epoch_micros(F.min(ts)), epoch_micros(F.max(ts))).first()
    min_ts, max_ts = (from_epoch_micros(lit(bound or 0)) for bound in time_bounds)
    existing_df = table.read_partitions(partitions).filter(
        ts.isNull() | ts.between(min_ts, max_ts)
    )
    new_df = with_log_date(find_missing_requests(df, existing_df)).withColumn(
        "merged_by", lit(batch)
    )
    return table.append(
        table.rebalanced(new_df).sortWithinPartitions(*table.folder_columns, ts)
    )


def merge_raw(spark: SparkSession, raw_path: str, logs_path: str, batch: str) -> Table:
    """Merge newly landed raw rows into the logs table, skipping requests that already exist.

    Inserted rows are tagged with the `batch` name. The job is safe to rerun or resume.
    """
    return merge_logs(
        raw_to_log_rows(raw_table(spark, raw_path).read()), logs_path, batch
    )


def backfill_day(spark: SparkSession, topic: Topic, logs_path: str, day: date) -> Table:
    """Backfill a single date partition of the logs table from the full topic.

    The partition is overwritten even if the topic has no events for that date. Other partitions
    are unchanged.
    """
    events = parse_timestamped_events(topic.read(spark)).filter(
        col("log_date") == lit(day.isoformat())
    )
    return logs_table(spark, logs_path).overwrite_partition(day.isoformat(), events)


def dedupe_logs(spark: SparkSession, logs_path: str, output_path: str) -> DataFrame:
    """Write a deduplicated logs table, with each request's original row count in `copies`."""
    require_disjoint_paths(spark, logs_path, output_path)
    deduped_df = deduplicate_requests(read_logs(spark, logs_path), by_date=True)
    return write_table(deduped_df, output_path, "log_date", laid_out=True)


def replay_topic(spark: SparkSession, topic: Topic, output_path: str) -> RoutedTables:
    """Replay a full topic, or a dump of it, into a logs table.

    Blank messages are dropped. Other messages with no parseable fields are quarantined with their
    raw payload.
    """
    messages = topic.read(spark).filter(col("value").cast("string").rlike(r"\S"))
    parsed_df = parse_messages(messages, keep=["value"]).withColumn(
        "has_content", ~is_malformed()
    )
    return replayed_logs_tables(spark, output_path).overwrite(
        with_event_time(parsed_df), col("has_content")
    )


def publish_logs(
    spark: SparkSession, logs_path: str, destination: WritableTopic
) -> None:
    """Publish each log row to a topic as a JSON message. Reruns produce duplicate messages."""
    destination.publish(serialize_messages(read_logs(spark, logs_path)))
