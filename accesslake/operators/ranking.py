"""Top-N rankings and exact percentiles per group, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, row_number, when

from accesslake.functions.measures import request_count_desc_order
from accesslake.operators.running import running_sum


def rank_top_ips(counts: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Keep each group's top `limit` IPs by `request_count`, and add `ip_rank`.

    Ranks start at 1 and have no ties. For large limits, ranking is distributed across tasks.
    """
    group_limit_threshold = int(
        counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit < group_limit_threshold:
        # Below this threshold, Spark applies the per-group limit in each task before the shuffle.
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*request_count_desc_order())
        )
        return counts.withColumn("ip_rank", rank).filter(col("ip_rank") <= limit)
    ranked = running_sum(counts, keys, request_count_desc_order(), lit(1)).filter(
        col("preceding") < limit
    )
    return ranked.select(
        *counts.columns, (col("preceding") + 1).cast("int").alias("ip_rank")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with cumulative counts.

    `size` is the value's frequency, `preceding` is the number of rows in the group with a smaller
    value, and `overall` is the group's total row count.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("size"))
    return running_sum(counts, keys, [value_col], col("size"))


def exact_percentile(value_col: str, quantile: float) -> Column:
    """Aggregate `rank_distinct_values` output to the linearly interpolated value at `quantile`."""
    position = (col("overall") - 1) * quantile

    def value_at(rank: Column) -> Column:
        return F.max(when(col("preceding") <= rank, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
