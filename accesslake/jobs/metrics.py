"""Jobs that build and maintain the metrics table and other tables derived from the logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from accesslake.functions.times import LookBack
from accesslake.operators.lookback import all_ip_metrics
from accesslake.operators.parsing import parse_timestamped_rows
from accesslake.operators.sketches import SKETCH_SETTINGS, hourly_ip_sketches
from accesslake.operators.trends import daily_metrics, hourly_metrics
from accesslake.operators.windows import WINDOW_LENGTH, merge_metrics, window_metrics
from accesslake.session import temporary_settings
from accesslake.sources.catalog import metrics_table, raw_table, read_logs, read_metrics
from accesslake.sources.journal import Batch, apply_once
from accesslake.sources.storage import cached, require_disjoint_paths
from accesslake.sources.table import Table, write_table


def build_metrics(
    spark: SparkSession,
    logs_path: str,
    metrics_path: str,
    length: timedelta = WINDOW_LENGTH,
) -> Table:
    """Aggregate the full logs table into traffic and latency metrics per window and endpoint.

    Endpoint reports read the metrics table instead of scanning the logs. A rerun overwrites it.
    """
    require_disjoint_paths(spark, logs_path, metrics_path)
    table = metrics_table(spark, metrics_path)
    return table.overwrite(
        table.rebalanced(window_metrics(read_logs(spark, logs_path), length))
    )


def upsert_metrics(
    logs: DataFrame,
    metrics_path: str,
    batch: Batch,
    length: timedelta = WINDOW_LENGTH,
    hourly: bool = False,
) -> Table:
    """Aggregate `logs` and upsert the result into the metrics table, including all late data.

    Only affected partitions are read and rewritten. Each `batch` is applied exactly once, even if
    it is replayed or retried after a partial failure.
    """
    table = metrics_table(logs.sparkSession, metrics_path, hourly)
    delta_df = window_metrics(logs, length)

    def merge_affected_partitions() -> DataFrame:
        return merge_metrics(
            table.read_partitions(table.folders_of(delta_df)), delta_df, str(batch)
        )

    with cached(delta_df):
        apply_once(table, batch, merge_affected_partitions)
    return table


def upsert_raw(
    spark: SparkSession,
    raw_path: str,
    metrics_path: str,
    batch: str,
    length: timedelta = WINDOW_LENGTH,
) -> Table:
    """Incrementally update the metrics table from newly landed raw rows.

    Use a unique `batch` name for each set of rows. Previously applied batches are skipped.
    """
    logs = parse_timestamped_rows(raw_table(spark, raw_path).read())
    return upsert_metrics(logs, metrics_path, batch, length)


def roll_up_metrics(
    spark: SparkSession, metrics_path: str, hourly_path: str, daily_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write hourly and daily rollups for long look-backs, deriving the daily from the hourly."""
    require_disjoint_paths(spark, metrics_path, hourly_path, daily_path)

    def write_rollup(rollup_df: DataFrame, path: str) -> DataFrame:
        dated_df = rollup_df.withColumn("period_date", col("period_start").cast("date"))
        return write_table(dated_df, path, "period_date")

    hourly_df = write_rollup(
        hourly_metrics(read_metrics(spark, metrics_path)), hourly_path
    )
    return hourly_df, write_rollup(daily_metrics(hourly_df), daily_path)


def build_ip_table(
    spark: SparkSession, logs_path: str, output_path: str, look_back: LookBack
) -> DataFrame:
    """Write a lookup table of per-IP metrics for the look-back period.

    Each file is sorted by IP, so lookups can skip most Parquet pages.
    """
    require_disjoint_paths(spark, logs_path, output_path)
    ip_metrics = all_ip_metrics(read_logs(spark, logs_path, look_back), look_back)
    table = Table(spark, output_path, ip_metrics.schema)
    return table.overwrite(ip_metrics.sortWithinPartitions("ip")).read()


def build_ip_sketches(
    spark: SparkSession, logs_path: str, output_path: str
) -> DataFrame:
    """Write hourly sketches for estimating distinct IP counts over any look-back period."""
    require_disjoint_paths(spark, logs_path, output_path)
    with temporary_settings(spark, SKETCH_SETTINGS):
        return write_table(
            hourly_ip_sketches(read_logs(spark, logs_path)), output_path, "log_date"
        )
