"""Convert between messages, raw rows and typed logs, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from accesslake.functions.messages import (
    encode_message,
    expand_once,
    is_malformed,
    parse_value,
)
from accesslake.functions.times import parse_event_time
from accesslake.schema import LOG_FIELDS, RAW_SCHEMA


def parse_messages(
    messages: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Parse each message into a raw row, preceded by the message columns named in `keep`.

    A missing or mistyped field becomes null without affecting the others. A value that isn't a JSON
    object yields all nulls. Field names must match exactly, and unknown fields are ignored. Pass
    only the required `fields` so the parser can skip the rest.
    """
    schema = StructType([RAW_SCHEMA[name] for name in fields])
    return messages.select(*keep, expand_once(parse_value(col("value"), schema)))


def with_event_time(raw_df: DataFrame) -> DataFrame:
    """Parse `timestamp`, setting invalid values to null, and add `log_date`."""
    parsed_df = raw_df.withColumn("timestamp", parse_event_time(col("timestamp")))
    return with_log_date(parsed_df)


def with_log_date(logs: DataFrame) -> DataFrame:
    """Add `log_date`, the UTC date by which the logs table is partitioned."""
    return logs.withColumn("log_date", col("timestamp").cast("date"))


def raw_to_log_rows(raw_df: DataFrame) -> DataFrame:
    """Convert raw rows to log rows, dropping all-null rows. Only the timestamp is parsed."""
    return with_event_time(raw_df.filter(~is_malformed()))


def find_all_null_rows(raw_scan: DataFrame) -> DataFrame:
    """Return the rows of a file scan that `raw_to_log_rows` drops, with their source file paths."""
    return raw_scan.filter(is_malformed()).withColumn(
        "source_file", col("_metadata.file_path")
    )


def parse_timestamped_rows(raw_df: DataFrame) -> DataFrame:
    """Return raw rows with a valid timestamp as log rows, parsing the timestamp only once."""
    other_cols = [name for name in raw_df.columns if name != "timestamp"]
    timestamp_struct = struct(parse_event_time(col("timestamp")).alias("timestamp"))
    return with_log_date(
        raw_df.select(expand_once(timestamp_struct), *other_cols).dropna(
            subset="timestamp"
        )
    )


def parse_timestamped_events(
    messages: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = LOG_FIELDS
) -> DataFrame:
    """Parse messages with a valid timestamp into log rows with `timestamp` and `log_date`.

    `keep` and `fields` select the other columns, as in `parse_messages`.
    """
    other_fields = [name for name in fields if name != "timestamp"]
    return parse_timestamped_rows(
        parse_messages(messages, keep, ["timestamp", *other_fields])
    )


def serialize_messages(logs: DataFrame) -> DataFrame:
    """Serialize each log row to a wire-format `value`."""
    return logs.select(encode_message().alias("value"))
