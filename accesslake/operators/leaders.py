"""Candidate request counts for ranking the top IPs over many time ranges.

Counting every IP in every range would cost O(ranges * IPs). Instead, IPs are counted once per cell
of a coarse time grid. The top IPs of each cell give each range a threshold. Only counts that are
large relative to it are aggregated per range, and the few IPs that could still reach it are
counted exactly. This is the threshold algorithm of Cao and Wang (2004), with cells as nodes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from accesslake.functions.summaries import Sums
from accesslake.functions.times import epoch_micros
from accesslake.operators.joins import fan_out_join, lookup_join
from accesslake.operators.lookback import filter_by_look_back
from accesslake.operators.ranges import RANGE_COLUMNS, Ranges, aggregate_ranges
from accesslake.operators.ranking import rank_top_ips
from accesslake.sources.storage import checkpoint_dataframe

# A range uses the grid level at which it is 4 to 16 cells long. A cell spans 2^level microseconds.
_MAX_CELLS = 17
_MAX_PAGES = 32
_CELL_KEYS = ("level", "cell")
# Ranges that overlap the same cells and have similar row limits share one threshold.
_RANGE_GROUP_KEYS = ("level", "first_cell", "last_cell", "last_page")
_ROW_BYTES = 160


def count_top_ip_candidates(
    logs: DataFrame, calls: DataFrame, max_limit: int
) -> DataFrame:
    """Return the exact `request_count` for a superset of each range's top IPs.

    Each row of `calls` has a range and a positive `row_limit`. `max_limit` is the largest limit.
    """
    # Null IPs are ranked too. Wrapping the IP in a struct lets null match as a join key.
    ip_key = {"address": struct("ip")}
    candidates = checkpoint_dataframe(
        _find_candidates(logs, calls, max_limit)
    ).withColumns(ip_key)
    sums = Sums(request_count=count("*"))
    counts = aggregate_ranges(
        logs.withColumns(ip_key), Ranges.of(candidates, "address"), sums
    )
    return counts.select(*RANGE_COLUMNS, "address.ip", "request_count").dropna(
        subset="request_count"
    )


def rank_to_page(rank_col: str) -> Column:
    """Map a rank to its page number, where each page is twice the size of the previous one."""
    return F.length(F.bin(rank_col))


def _find_candidates(logs: DataFrame, calls: DataFrame, max_limit: int) -> DataFrame:
    """Return the candidate top IPs for each range.

    Cell counts at or below a range group's cutoff (`floor`) are pruned. Across all cells they sum
    to at most half the threshold (`bar`), so an IP needs an unpruned count to reach it.
    """
    ranges_df = calls.groupBy(*RANGE_COLUMNS).agg(F.max("row_limit").alias("row_limit"))
    ranges_df = checkpoint_dataframe(_assign_grid_cells(ranges_df))
    ranges = Ranges.of(ranges_df)
    cover_bytes = ranges.count * _MAX_CELLS * _ROW_BYTES
    range_groups = ranges_df.groupBy(*_RANGE_GROUP_KEYS).agg(
        F.max("row_limit").alias("row_limit")
    )
    cell_counts = checkpoint_dataframe(
        _count_requests_per_cell(
            filter_by_look_back(logs, ranges.extent), range_groups, cover_bytes
        )
    )

    num_cells = col("last_cell") - col("first_cell") + 1
    threshold = col("bar")
    cutoff = col("floor")
    group_thresholds = _with_count_lower_bounds(
        range_groups, cell_counts, max_limit, cover_bytes
    )
    group_thresholds = group_thresholds.withColumn(
        "floor", floor(threshold / (2 * num_cells))
    )
    candidates = (
        fan_out_join(
            cell_counts, _explode_cells(group_thresholds), _CELL_KEYS, "ip", cover_bytes
        )
        .filter(col("request_count") > cutoff)
        .groupBy(*_RANGE_GROUP_KEYS, threshold, cutoff, "ip")
        .agg(F.sum(col("request_count") - cutoff).alias("above_floor"))
        .filter(col("above_floor") + num_cells * cutoff >= threshold)
    )
    return fan_out_join(
        candidates, ranges_df, _RANGE_GROUP_KEYS, "ip", cover_bytes
    ).select("ip", *RANGE_COLUMNS)


def _cell_index(time_col: Column | str) -> Column:
    return call_function("shiftright", time_col, "level")


def _assign_grid_cells(ranges_df: DataFrame) -> DataFrame:
    length = col("range_end") - col("range_start") + 1
    level = greatest(F.length(F.bin(length)) - 3, lit(0)).bitwiseAND(-2)
    return (
        ranges_df.filter(length > 0)
        .withColumn("level", level)
        .withColumns(
            {
                "first_cell": _cell_index("range_start"),
                "last_cell": _cell_index("range_end"),
            }
        )
        .withColumn("last_page", rank_to_page("row_limit"))
    )


def _explode_cells(range_groups: DataFrame) -> DataFrame:
    return range_groups.withColumn("cell", explode(sequence("first_cell", "last_cell")))


def _count_requests_per_cell(
    logs: DataFrame, range_groups: DataFrame, cover_bytes: int
) -> DataFrame:
    """Count requests per IP in each cell that overlaps a range. At most 32 levels are collected."""
    levels = lit(
        [row.level for row in range_groups.select("level").distinct().collect()]
    )
    bucketed_logs = logs.select(
        "ip", "timestamp", explode(levels.cast("array<int>")).alias("level")
    )
    bucketed_logs = bucketed_logs.withColumn(
        "cell", _cell_index(epoch_micros(col("timestamp")))
    )
    required_cells = _explode_cells(range_groups).select(*_CELL_KEYS).distinct()
    matched_logs = lookup_join(
        bucketed_logs, required_cells, _CELL_KEYS, max_bytes=cover_bytes
    )
    return matched_logs.groupBy(*_CELL_KEYS, "ip").agg(
        count("*").alias("request_count")
    )


def _with_count_lower_bounds(
    range_groups: DataFrame, cell_counts: DataFrame, max_limit: int, cover_bytes: int
) -> DataFrame:
    """Add `bar`, a lower bound on the count at rank `row_limit` for every range in the group.

    The bound sums the counts of each cell's top IPs, over the cells fully contained in all of the
    group's ranges. It is 0 if there are fewer than `row_limit` such IPs.
    """
    is_interior = col("cell").between(col("first_cell") + 1, col("last_cell") - 1)
    pages = _explode_cells(range_groups).filter(is_interior | (col("level") == 0))
    pages = pages.withColumn("page", explode(sequence(lit(1), "last_page")))
    cell_top_ips = rank_top_ips(cell_counts, _CELL_KEYS, max_limit).withColumn(
        "page", rank_to_page("ip_rank")
    )
    partial_counts = (
        fan_out_join(
            cell_top_ips, pages, [*_CELL_KEYS, "page"], "ip", cover_bytes * _MAX_PAGES
        )
        .groupBy(*_RANGE_GROUP_KEYS, "row_limit", "ip")
        .agg(F.sum("request_count").alias("request_count"))
    )
    counts_at_limit = rank_top_ips(partial_counts, _RANGE_GROUP_KEYS, max_limit).filter(
        "ip_rank = row_limit"
    )
    return (
        range_groups.unionByName(counts_at_limit, allowMissingColumns=True)
        .groupBy(*_RANGE_GROUP_KEYS)
        .agg(zeroifnull(F.max("request_count")).alias("bar"))
    )
