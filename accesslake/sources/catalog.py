"""Definitions of the tables the jobs maintain, and readers that also accept external tables."""

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DateType, StringType, StructType, TimestampNTZType

from accesslake.functions.times import LookBack
from accesslake.schema import (
    ALLOWED_VALUE_SCHEMA,
    ANOMALY_SCHEMA,
    CALL_SCHEMA,
    DATED_LOG_SCHEMA,
    DISTINCT_IPS_SCHEMA,
    ENDPOINT_ANOMALY_SCHEMA,
    EPISODE_SCHEMA,
    HOURLY_COUNTS_SCHEMA,
    IP_FEATURES_SCHEMA,
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS_SCHEMA,
    POSITION_FIELDS,
    RAW_SCHEMA,
    RESPONSE_TIMES_SCHEMA,
    SCORED_WINDOW_SCHEMA,
    TOP_IPS_SCHEMA,
    WINDOW_TYPE,
    with_columns,
)
from accesslake.sources.storage import Location
from accesslake.sources.table import Table, resolve_date_partition_paths


def raw_table(spark: SparkSession, path: str, include_positions: bool = False) -> Table:
    """Return the raw message table. `include_positions` prepends partition and offset columns."""
    position_fields = (
        [MESSAGE_SCHEMA[name] for name in POSITION_FIELDS] if include_positions else []
    )
    return Table(spark, path, StructType([*position_fields, *RAW_SCHEMA]))


def all_null_rows_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all-null raw rows, each with its source file."""
    return Table(spark, path, with_columns(RAW_SCHEMA, source_file=StringType()))


def future_dated_messages_table(spark: SparkSession, path: str) -> Table:
    """Return the table of messages whose event `timestamp` is too far past their arrival time."""
    schema = with_columns(
        MESSAGE_SCHEMA, timestamp=TimestampNTZType(), arrival_date=DateType()
    )
    return Table(spark, path, schema, ("arrival_date",))


def resent_table(spark: SparkSession, path: str) -> Table:
    """Return the table of resent quarantined messages, each with its `repaired` payload."""
    return Table(spark, path, with_columns(MESSAGE_SCHEMA, repaired=StringType()))


def logs_table(spark: SparkSession, path: str, hourly: bool = False) -> Table:
    """Return the logs table: one row per request, partitioned by event date.

    In this module, `hourly` subpartitions new tables by hour. Existing tables keep their layout.
    """
    return Table(spark, path, DATED_LOG_SCHEMA, ("log_date",)).as_stored(
        "timestamp", hourly
    )


def merged_logs_table(spark: SparkSession, path: str, hourly: bool = False) -> Table:
    """Return the logs table with `merged_by`: the merge batch that inserted a row, or null."""
    schema = with_columns(DATED_LOG_SCHEMA, merged_by=StringType())
    return replace(logs_table(spark, path, hourly), schema=schema)


def metrics_table(spark: SparkSession, path: str, hourly: bool = False) -> Table:
    """Return the table of request counts and mean response times per window and endpoint."""
    table = Table(spark, path, METRICS_SCHEMA, ("window_date",))
    return table.as_stored("time_window.start", hourly)


def ip_features_table(spark: SparkSession, path: str) -> Table:
    """Return the table of request counts and mean response times per closed window and IP."""
    return Table(spark, path, IP_FEATURES_SCHEMA, ("window_date",))


def distinct_ips_table(spark: SparkSession, path: str) -> Table:
    """Return the table of request counts and approximate distinct IP counts per closed window."""
    return Table(spark, path, DISTINCT_IPS_SCHEMA, ("window_date",))


def response_times_table(spark: SparkSession, path: str) -> Table:
    """The site's response-time statistics per closed sliding window."""
    return Table(spark, path, RESPONSE_TIMES_SCHEMA, ("window_date",))


def top_ips_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each hour's top IPs by request count."""
    return Table(spark, path, TOP_IPS_SCHEMA, ("log_date",), hour_of="hour_start")


def hourly_counts_table(spark: SparkSession, path: str) -> Table:
    """Return the table of running request counts per hour and IP."""
    return Table(spark, path, HOURLY_COUNTS_SCHEMA, ("log_date",), hour_of="hour_start")


def anomaly_table(spark: SparkSession, path: str) -> Table:
    """Return the anomalies table, stored as JSON Lines and partitioned by detector run."""
    return Table(spark, path, ANOMALY_SCHEMA, ("run_stamp",), "json")


def episodes_table(spark: SparkSession, path: str) -> Table:
    """Return the table of closed anomaly episodes, partitioned by end date."""
    return Table(spark, path, EPISODE_SCHEMA, ("end_date",))


def endpoint_anomalies_table(spark: SparkSession, path: str) -> Table:
    """Return the table of closed windows flagged by their endpoint's detector, or lacking one."""
    return Table(spark, path, ENDPOINT_ANOMALY_SCHEMA, ("window_date",))


def scored_windows_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all closed windows and their scores (null without response times)."""
    return Table(spark, path, SCORED_WINDOW_SCHEMA, ("window_date", "batch"))


def read_logs(
    spark: SparkSession, logs_path: str, look_back: LookBack | None = None
) -> DataFrame:
    """Read any logs table. Date-partitioned tables also expose `log_date` for look-back filters.

    `look_back` may prune partitions outside its date range, which avoids listing a long history.
    Pruning is best effort, so callers must still filter the rows.
    """
    reader = spark.read.schema(LOG_SCHEMA)
    return _read_date_partitions(
        reader, Location(spark, logs_path), "log_date", look_back
    )


def read_metrics(
    spark: SparkSession, metrics_path: str, look_back: LookBack | None = None
) -> DataFrame:
    """Read any metrics table. `look_back` prunes partitions as in `read_logs`.

    External writers may keep the column produced by Spark's `window` function, which is named
    `window` and has timezone-aware timestamps. It is normalised to `time_window` in UTC.
    """
    location = Location(spark, metrics_path)
    try:
        metrics = _read_date_partitions(spark.read, location, "window_date", look_back)
    except AnalysisException as error:
        # The table has no files yet. For streaming sinks, there is no dedicated error condition.
        if "Unable to infer schema" not in str(error):
            raise
        return metrics_table(spark, metrics_path).read()
    window_column = "window" if "window" in metrics.columns else "time_window"
    if metrics.schema[window_column].dataType != WINDOW_TYPE:
        reader = spark.read.schema(
            with_columns(metrics.schema, **{window_column: WINDOW_TYPE})
        )
        metrics = _read_date_partitions(reader, location, "window_date", look_back)
    return metrics.withColumnRenamed(window_column, "time_window")


def read_calls(spark: SparkSession, calls_path: str) -> DataFrame:
    """Read pending look-back queries, one row per call."""
    return spark.read.schema(CALL_SCHEMA).parquet(calls_path)


def read_allowed_values(spark: SparkSession, allowed_values_path: str) -> DataFrame:
    """Read the allowlist of endpoints and user agents, one row per field and value."""
    return spark.read.schema(ALLOWED_VALUE_SCHEMA).parquet(allowed_values_path)


def _read_date_partitions(
    reader: DataFrameReader,
    location: Location,
    date_column: str,
    look_back: LookBack | None,
) -> DataFrame:
    if look_back is None or location.is_file():
        return reader.parquet(location.path)
    paths = resolve_date_partition_paths(
        location, date_column, look_back.start.date(), look_back.end.date()
    )
    if paths != [location.path]:
        reader = reader.option("basePath", location.path)
    return reader.parquet(*paths)
