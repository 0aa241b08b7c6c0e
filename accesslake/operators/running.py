"""Operators on ordered rows: skew-tolerant running totals and gaps-and-islands grouping."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from accesslake.operators.joins import null_safe_join
from accesslake.sources.storage import checkpoint_dataframe


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add `preceding`, the sum of `value` over the group's earlier rows, and the `overall` sum.

    A plain window function sorts an entire group in one task. Instead, this range-partitions the
    rows evenly, computes a running sum within each partition, and adds the totals of earlier
    partitions as an offset.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers below the same partitions.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_part"))
        .select(
            *keys,
            "_slice",
            F.sum("_part")
            .over(group_window.orderBy("_slice").rowsBetween(*preceding_frame))
            .alias("_carried"),
            F.sum("_part").over(group_window).alias("_overall"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )
    # Safe to broadcast: only a partition's first and last groups can cross its boundaries, so
    # there are at most two rows per partition.
    joined_df = null_safe_join(
        partitioned_df, broadcast(offsets_df), [*keys, "_slice"], "left"
    )

    partition_window = Window.partitionBy(*keys, "_slice")
    preceding_in_partition = F.sum(value).over(
        partition_window.orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    return joined_df.select(
        *df.columns,
        (zeroifnull("_carried") + zeroifnull(preceding_in_partition)).alias(
            "preceding"
        ),
        coalesce("_overall", F.sum(value).over(partition_window)).alias("overall"),
    )


def with_run_start(
    intervals: DataFrame,
    output_col: str,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta = timedelta(0),
) -> DataFrame:
    """Add `output_col`, the start time of the contiguous run that each interval belongs to.

    A key's intervals must not overlap. An interval that starts more than `gap` after the previous
    one ends begins a new run. Each key is sorted in a single task, so its row count must be
    bounded, for example to one row per time window.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    continues_run = col(start_col) <= lag(end_col).over(key_window) + lit(gap)
    marked_df = intervals.withColumn(
        output_col, when(continues_run, None).otherwise(col(start_col))
    )
    return marked_df.withColumn(output_col, F.max(output_col).over(key_window))
