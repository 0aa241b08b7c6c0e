"""Handle clock skew by excluding future-dated events from windows and quarantining them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from accesslake.functions.times import floor_time
from accesslake.operators.parsing import (
    parse_messages,
    parse_timestamped_events,
    with_event_time,
)
from accesslake.operators.windows import ALLOWED_LATENESS, WINDOW_LENGTH
from accesslake.schema import MESSAGE_SCHEMA
from accesslake.sources.catalog import future_dated_messages_table, ip_features_table
from accesslake.sources.storage import checkpoint_dataframe
from accesslake.sources.topics import Topic
from accesslake.streaming.metrics import start_ip_features
from accesslake.streaming.run import StreamRun


def start_clock_quarantine(
    spark: SparkSession, topic: Topic, quarantine_path: str, run: StreamRun
) -> StreamingQuery:
    """Quarantine messages that exceed `max_clock_lead`, with their partition, offset and payload.

    Can run alongside any stream with the same topic, starting position and `max_clock_lead`.
    """
    if run.max_clock_lead is None:
        raise ValueError(
            "give max_clock_lead: how far ahead of its arrival an event may be dated"
        )
    events = parse_timestamped_events(
        run.messages(spark, topic), MESSAGE_SCHEMA.names, fields=()
    )
    future_events = events.filter(run.is_too_early(col("broker_time")))
    output_df = future_events.withColumn(
        "arrival_date", col("broker_time").cast("date")
    )
    return run.launch(
        future_dated_messages_table(spark, quarantine_path).stream_writer(output_df)
    )


def start_guarded_ip_features(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    quarantine_path: str,
    run: StreamRun,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append per-IP detector features and quarantine future-dated events.

    Each table is written by a separate query so that both get exactly-once delivery.
    """
    return (
        start_clock_quarantine(spark, topic, quarantine_path, run.part("quarantine")),
        start_ip_features(
            spark, topic, output_path, run.part("features"), length, lateness
        ),
    )


def account_for_messages(
    messages: DataFrame,
    output_path: str,
    quarantine_path: str,
    max_clock_lead: timedelta,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Reconcile the output tables of `start_guarded_ip_features` against its input `messages`.

    Counts the messages that were kept, quarantined, late or without a valid timestamp. Run it after
    the job has caught up. Messages missing from a closed window's request counts are late; those in
    open windows count as kept. `unaccounted` is 0 unless the quarantine has missing or duplicate
    messages.
    """
    spark = messages.sparkSession
    event_time = col("timestamp")
    events = with_event_time(parse_messages(messages, ["broker_time"], ["timestamp"]))
    valid_time = when(
        event_time <= col("broker_time") + lit(max_clock_lead), event_time
    )
    windows = checkpoint_dataframe(
        events.groupBy(
            (floor_time(valid_time, length) + lit(length)).alias("window_end")
        ).agg(
            count("*").alias("messages"),
            count_if(event_time.isNull()).alias("without_time"),
            F.max(valid_time).alias("newest"),
        )
    )
    is_closed = col("window_end") <= windows.agg(F.max("newest")).scalar() - lit(
        lateness
    )

    def sum_or_zero(column: Column | str) -> Column:
        return zeroifnull(F.sum(column))

    written_count = (
        ip_features_table(spark, output_path)
        .read()
        .agg(sum_or_zero("request_count"))
        .first()[0]
    )
    quarantined_count = (
        future_dated_messages_table(spark, quarantine_path).read().count()
    )
    outcomes = {
        "kept": sum_or_zero(when(~is_closed, col("messages"))) + written_count,
        "quarantined": lit(quarantined_count).cast("long"),
        "late": sum_or_zero(when(is_closed, col("messages"))) - written_count,
        "without_time": sum_or_zero("without_time"),
    }
    summary = windows.agg(sum_or_zero("messages"), *outcomes.values()).toDF(
        "messages", *outcomes
    )
    return summary.withColumn("unaccounted", col("messages") - sum(map(col, outcomes)))
