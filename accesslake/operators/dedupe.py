"""Deduplicate requests by null-safe equality on all seven fields, since requests have no id.

Both operators pre-aggregate heavily duplicated requests to one row per task before the shuffle,
so no single task has to hold all the duplicates.
"""

from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from accesslake.operators.joins import (
    bloom_prefilter,
    estimate_row_bytes,
    get_sort_task_bytes,
)
from accesslake.operators.parsing import with_log_date
from accesslake.schema import LOG_FIELDS

# Number of hash buckets used for size statistics. A heavily duplicated request skews its bucket.
_NUM_BUCKETS = 4096
# Per-bucket distinct counts can be approximate, since only their sum across buckets is used.
_BUCKET_COUNT_ERROR = 0.3

_TASK_ASSIGNMENT_SCHEMA = pa.schema(
    {"_date": pa.int64(), "_first_task": pa.int32(), "_shares": pa.int32()}
)


def deduplicate_requests(logs: DataFrame, by_date: bool = False) -> DataFrame:
    """Return one row per distinct request, with its occurrence count in `copies`.

    With `by_date`, the result also has `log_date` and is distributed for writing to a table
    partitioned by it. Size statistics are collected first, so that a single shuffle can co-locate
    duplicates and cluster requests by date.
    """
    if not by_date:
        return _count_duplicates(logs)
    logs = logs.select(*LOG_FIELDS)
    stats = _collect_size_stats(logs)
    if stats.mostly_copies:
        # Shuffling the aggregated rows twice is cheaper than shuffling all rows once.
        return with_log_date(_count_duplicates(logs)).hint("rebalance", "log_date")
    preaggregated = _preaggregate_skewed_buckets(logs, stats.crowded_buckets)
    return _merge_duplicates(
        with_log_date(_repartition_by_date_size(preaggregated, stats.date_bytes))
    )


def find_missing_requests(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct requests in `batch` that are not in `existing`.

    For small batches, such as streaming micro-batches, `existing` is scanned but very little of it
    is shuffled.
    """
    candidates = bloom_prefilter(existing, batch, LOG_FIELDS)
    combined = candidates.select(*LOG_FIELDS, lit(True).alias("is_held")).unionByName(
        batch.select(*LOG_FIELDS, lit(False).alias("is_held"))
    )
    requests = combined.groupBy(*LOG_FIELDS).agg(bool_or("is_held").alias("is_held"))
    return requests.filter(~col("is_held")).drop("is_held")


@dataclass(frozen=True)
class _LogSizeStats:
    """Size and skew statistics from a scan of the logs.

    `crowded_buckets` lists the skewed buckets, which exceed the average size by more than the target
    task size. `mostly_copies` is true if over half the rows in the other buckets are duplicates.
    """

    date_bytes: dict[int, int]
    crowded_buckets: list[int]
    mostly_copies: bool


def _date_key() -> Column:
    """Hash `log_date` to an integer key, even if it is null or outside Python's date range."""
    return xxhash64("log_date")


def _hash_bucket(num_buckets: Column | int = _NUM_BUCKETS) -> Column:
    """Return a bucket id in [0, num_buckets). Duplicate requests hash to the same bucket."""
    return pmod(xxhash64(*LOG_FIELDS), num_buckets)


def _collect_size_stats(logs: DataFrame) -> _LogSizeStats:
    """Scan the logs once, and collect one row per date and one per bucket."""
    row_sizes = with_log_date(logs).select(
        _date_key().alias("date"),
        _hash_bucket().alias("bucket"),
        xxhash64(*LOG_FIELDS).alias("request"),
        estimate_row_bytes(logs).alias("size"),
    )
    groups = row_sizes.groupingSets([["date"], ["bucket"]], "date", "bucket")
    totals = groups.agg(
        F.sum("size").alias("size"),
        count("*").alias("rows"),
        approx_count_distinct("request", _BUCKET_COUNT_ERROR).alias("requests"),
    ).collect()
    buckets = [row for row in totals if row.bucket is not None]
    skew_threshold = sum(
        row.size for row in buckets
    ) / _NUM_BUCKETS + get_sort_task_bytes(logs.sparkSession)
    unskewed = [row for row in buckets if row.size <= skew_threshold]
    return _LogSizeStats(
        date_bytes={row.date: row.size for row in totals if row.date is not None},
        crowded_buckets=[row.bucket for row in buckets if row.size > skew_threshold],
        mostly_copies=sum(row.rows for row in unskewed)
        > 2 * sum(row.requests for row in unskewed),
    )


def _count_duplicates(logs: DataFrame) -> DataFrame:
    return logs.groupBy(*LOG_FIELDS).agg(count("*").alias("copies"))


def _preaggregate_skewed_buckets(
    logs: DataFrame, skewed_buckets: list[int]
) -> DataFrame:
    """Aggregate duplicates in the skewed buckets into `copies`. Other rows get `copies` = 1."""
    with_copies = logs.withColumn("copies", lit(1))
    if not skewed_buckets:
        return with_copies
    is_skewed = _hash_bucket().isin(skewed_buckets)
    return with_copies.filter(~is_skewed).unionByName(
        _count_duplicates(logs.filter(is_skewed))
    )


def _repartition_by_date_size(df: DataFrame, date_bytes: dict[int, int]) -> DataFrame:
    """Repartition by `_task`, splitting large dates across tasks and packing small ones together.

    The broadcast table has one row per date, regardless of the number of requests.
    """
    spark = df.sparkSession
    task_bytes = get_sort_task_bytes(spark)
    assignments, num_tasks, remaining_bytes = [], 0, 0
    for date, size in sorted(date_bytes.items()):
        num_splits = ceil(size / task_bytes)
        if size > remaining_bytes:
            num_tasks = num_tasks + num_splits
            remaining_bytes = task_bytes
        remaining_bytes -= size
        assignments.append(
            {
                "_date": date,
                "_first_task": num_tasks - num_splits,
                "_shares": num_splits,
            }
        )

    assignments_df = spark.createDataFrame(
        pa.Table.from_pylist(assignments, _TASK_ASSIGNMENT_SCHEMA)
    )
    assigned = with_log_date(df).join(
        broadcast(assignments_df), _date_key() == col("_date")
    )
    task_id = (
        (col("_first_task") + _hash_bucket(col("_shares"))).cast("int").alias("_task")
    )
    return assigned.select(*df.columns, task_id).repartitionById(
        max(num_tasks, 1), "_task"
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Merge duplicate requests within each task, summing their `copies`.

    The write reuses the window's sort. A groupBy would add two hash tables on top of that sort.
    """
    request_window = Window.partitionBy("log_date", *LOG_FIELDS, "_task").orderBy(
        "copies"
    )
    unbounded_window = request_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = df.withColumns(
        {
            "copies": F.sum("copies").over(unbounded_window),
            "_place": row_number().over(request_window),
        }
    )
    requests = merged.filter(col("_place") == 1).select(
        *LOG_FIELDS, "copies", "log_date"
    )
    # -0.0 equals 0.0, so either may be kept. Adding zero normalises both to 0.0, as groupBy does.
    return requests.withColumn("response_time", col("response_time") + 0.0)
