"""Clock-aligned window aggregations for both batch and streaming DataFrames.

In streaming, a window is emitted once, when it closes: when the latest event time is `lateness`
past its end. Late events for a closed window are dropped. Batch queries treat no event as late.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    lit,
    nullifzero,
    struct,
    try_divide,
    when,
    window_time,
)

from accesslake.functions.measures import count_and_latency_aggregates
from accesslake.functions.summaries import Moments, statistics_of_moments
from accesslake.functions.times import HOUR, from_instant, format_interval, to_instant

WINDOW_LENGTH = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=1)

WINDOW_COLUMNS = ("window_start", "window_end")

# Spark's watermark starts at the Unix epoch and drops older events, so streaming queries shift
# event time forward by at least this much. Their progress reports also show the shifted time.
_CALENDAR_SHIFT = timedelta(days=730_485)


def aggregate_windows(
    logs: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate by tumbling window and `keys`, excluding rows with a null timestamp.

    The first output columns are `window_start` and `window_end`. Streaming output also ends with
    `event_time`, the window's last instant in shifted time, which propagates the watermark to
    downstream operators.
    """
    time_col = col("timestamp")
    if logs.isStreaming:
        # Watermarks require a timezone-aware timestamp.
        shifted_time = to_instant(time_col + lit(_aligned_calendar_shift(length)))
        logs = logs.filter(time_col.isNotNull()).withColumn("timestamp", shifted_time)
        logs = logs.withWatermark("timestamp", format_interval(lateness))
    return _group_by_window(logs, time_col, keys, aggregates, length, length)


def _aligned_calendar_shift(step: timedelta) -> timedelta:
    """Round the shift up to a multiple of `step` so that shifted windows stay clock-aligned."""
    return -(-_CALENDAR_SHIFT // step) * step


def _group_by_window(
    df: DataFrame,
    time_col: Column,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    length: timedelta,
    slide: timedelta,
) -> DataFrame:
    window = F.window(time_col, format_interval(length), format_interval(slide))
    if df.isStreaming:
        # State eviction requires grouping by the full window struct.
        aggregated_df = df.groupBy(window, *keys).agg(*aggregates)
        start = from_instant(col("window.start")) - lit(_aligned_calendar_shift(slide))
        event_time_cols = [window_time("window").alias("event_time")]
    else:
        # In batch mode, grouping by the window start alone is faster.
        aggregated_df = df.groupBy(window["start"].alias("window_start"), *keys).agg(
            *aggregates
        )
        start = col("window_start")
        event_time_cols = []
    bounds = [start.alias("window_start"), (start + lit(length)).alias("window_end")]
    return aggregated_df.select(*bounds, *aggregated_df.columns[1:], *event_time_cols)


def ip_features(
    logs: DataFrame,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute anomaly features: request count and mean response time per window and IP."""
    return aggregate_windows(
        logs, ["ip"], count_and_latency_aggregates(), length, lateness
    )


def window_metrics(
    logs: DataFrame,
    length: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Build metrics table rows: request count and mean response time per window and endpoint."""
    aggregates = [
        *count_and_latency_aggregates(),
        count("response_time").alias("timed_count"),
        F.sum("response_time").alias("response_time_sum"),
    ]
    null_batch_id = lit(None).cast("string")
    metrics_df = aggregate_windows(logs, ["endpoint"], aggregates, length, lateness)
    metrics_df = metrics_df.withColumns(
        {"created_by": null_batch_id, "updated_by": null_batch_id}
    )
    return nest_window(with_window_date(metrics_df), "time_window")


def merge_metrics(
    existing_df: DataFrame, incoming_df: DataFrame, batch_id: str
) -> DataFrame:
    """Add incoming metrics to existing ones, tagging inserted and updated rows with `batch_id`."""
    is_new = col("_is_new")
    combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        incoming_df.withColumn("_is_new", lit(True))
    )
    return combined_df.groupBy("window_date", "time_window", "endpoint").agg(
        F.sum("request_count").alias("request_count"),
        try_divide(F.sum("response_time_sum"), F.sum("timed_count")).alias(
            "avg_response_time"
        ),
        F.sum("timed_count").alias("timed_count"),
        F.sum("response_time_sum").alias("response_time_sum"),
        when(bool_and(is_new), batch_id)
        .otherwise(F.max("created_by"))
        .alias("created_by"),
        when(bool_or(is_new), batch_id)
        .otherwise(F.max("updated_by"))
        .alias("updated_by"),
    )


def sliding_response_times(
    logs: DataFrame,
    length: timedelta = HOUR,
    slide: timedelta = WINDOW_LENGTH,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute response-time statistics over sliding windows of `length`, advancing by `slide`.

    Requests are pre-aggregated once into panes of length `slide`, so only the panes are replicated
    across overlapping windows.
    """
    if length % slide:
        raise ValueError(
            "the length of a sliding window must be a multiple of its slide"
        )
    moments = Moments("response_time")
    pane_aggregates = [count("*").alias("request_count"), *moments.of_rows()]
    panes_df = aggregate_windows(logs, [], pane_aggregates, slide, lateness)
    panes_df = panes_df.withColumn("size", nullifzero("size"))
    time_col = col("event_time" if logs.isStreaming else "window_start")
    window_aggregates = [
        F.sum("request_count").alias("request_count"),
        *moments.merged(),
    ]
    windows_df = _group_by_window(
        panes_df, time_col, [], window_aggregates, length, slide
    )
    return windows_df.select(*WINDOW_COLUMNS, "request_count", *statistics_of_moments())


def with_window_date(df: DataFrame) -> DataFrame:
    """Add the partition column `window_date`, the UTC date of `window_start`."""
    return df.withColumn("window_date", col("window_start").cast("date"))


def nest_window(df: DataFrame, struct_col: str) -> DataFrame:
    """Nest `window_start` and `window_end` into the struct column used in stored tables."""
    window = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    return df.select(window.alias(struct_col), "*").drop(*WINDOW_COLUMNS)


def flatten_window(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten `struct_col` into `window_start` and `window_end`, reversing `nest_window`."""
    start = col(f"{struct_col}.start")
    end = col(f"{struct_col}.end")
    return df.select(start.alias("window_start"), end.alias("window_end"), "*").drop(
        struct_col
    )


def select_metric_columns(metrics: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the flattened window, the metrics and `extra_cols`, dropping internal columns."""
    metric_cols = ("endpoint", "request_count", "avg_response_time")
    return flatten_window(metrics, "time_window").select(
        *WINDOW_COLUMNS, *metric_cols, *extra_cols
    )
