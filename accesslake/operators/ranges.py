"""Aggregations over many overlapping time ranges at once.

A direct range join would cost O(rows * ranges). Instead, time is bucketed into ticks, which roll up
into blocks of 16 ticks, then 256 and so on. Rows are pre-aggregated per block, and each range is
assembled from a few dozen blocks and its two edges, the boundary ticks in which it starts and
ends. A range that starts in tick 13 and ends in tick 50 decomposes into:

    edge 13 | tick 14 | tick 15 | block 16-31 | block 32-47 | tick 48 | tick 49 | edge 50

Partial aggregates are only ever merged. Subtracting prefix sums would be simpler, but doesn't
support min or max, and lets one extreme value corrupt the sums of all later ranges.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from accesslake.functions.measures import floor_div
from accesslake.functions.summaries import Summary
from accesslake.functions.times import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    SECOND,
    LookBack,
    epoch_micros,
    to_micros,
)
from accesslake.operators.joins import (
    fan_out_join,
    lookup_join,
    bloom_prefilter,
    estimate_row_bytes,
)
from accesslake.operators.lookback import filter_by_look_back

# Range bounds in epoch microseconds. Both are inclusive.
RANGE_COLUMNS = ("range_start", "range_end")

_LEVEL_BITS = 4
_BRANCHING_FACTOR = 1 << _LEVEL_BITS
# A block ID is position * _LEVELS + level. The last level is reserved for edges.
_LEVELS = 17
_EDGE_LEVEL = _LEVELS - 1

# Sentinel that is further from the epoch than any valid timestamp.
_MAX_TIME = 2**63 - 1


@dataclass(frozen=True)
class Ranges:
    """Distinct, non-empty time ranges, with statistics computed once and reused across joins.

    `shortest` and `longest` are in microseconds, and `shortest` ignores single-instant ranges.
    `extent` covers all of the ranges.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    count: int
    size_bytes: int
    shortest: int | None
    longest: int
    extent: LookBack

    @classmethod
    def of(cls, calls: DataFrame, *keys: str) -> "Ranges":
        """Build ranges from `calls`. With `keys`, a range applies only to rows with matching keys.

        Null keys never match, so calls with a null key are dropped.
        """
        length = col("range_end") - col("range_start")
        ranges_df = (
            calls.filter(length >= 0).select(*keys, *RANGE_COLUMNS).dropna().distinct()
        )
        count, size_bytes, shortest, longest, min_start, max_end = ranges_df.agg(
            F.count("*"),
            zeroifnull(F.sum(estimate_row_bytes(ranges_df))),
            F.min(nullifzero(length)),
            zeroifnull(F.max(length)),
            zeroifnull(F.min("range_start")),
            zeroifnull(F.max("range_end")),
        ).first()
        extent = LookBack.between(
            EPOCH + min_start * MICROSECOND, EPOCH + max_end * MICROSECOND
        )
        return cls(ranges_df, keys, count, size_bytes, shortest, longest, extent)


class _TimeGrid:
    """A hierarchy of ticks and blocks, sized to fit both the shortest and the longest range.

    The tick length is capped at the shortest range, so only a single-instant range starts and ends
    in the same tick.
    """

    def __init__(self, ranges: Ranges, tick: timedelta) -> None:
        self.ranges = ranges
        self.tick = min(to_micros(tick), ranges.shortest or to_micros(tick))
        self.levels = (ranges.longest // self.tick).bit_length() // _LEVEL_BITS + 1

    @property
    def max_cover_bytes(self) -> int:
        """An upper bound on the size of the ranges when exploded to one row per block."""
        blocks_per_range = 2 * _BRANCHING_FACTOR * self.levels
        return 2 * self.ranges.size_bytes * blocks_per_range

    def tick_of(self, time_col: str) -> Column:
        return floor_div(col(time_col), self.tick)

    def place(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the extent of the ranges, and add `time` in microseconds and `tick`."""
        df = filter_by_look_back(df, self.ranges.extent).withColumn(
            "time", epoch_micros(col("timestamp"))
        )
        return df.withColumn("tick", self.tick_of("time"))

    def enclosing_blocks(self) -> list[Column]:
        """Return the ID of the block that contains a row's `tick` at each level."""
        return [
            _block_id(shiftright("tick", _LEVEL_BITS * level), level)
            for level in range(self.levels)
        ]

    def edge_cover(self) -> DataFrame:
        """Return one row per range and edge `block`, with the interval in which they overlap."""
        edges = array_distinct(array(*map(self.tick_of, RANGE_COLUMNS)))
        tick_start = col("tick") * self.tick
        return self.ranges.frame.withColumn("tick", explode(edges)).select(
            *self.ranges.frame.columns,
            _block_id(col("tick"), _EDGE_LEVEL).alias("block"),
            greatest("range_start", tick_start).alias("since"),
            least("range_end", tick_start + (self.tick - 1)).alias("until"),
        )

    def inner_cover(self) -> DataFrame:
        """Split each range's interior into the largest blocks that fit, one row per `block`."""
        shift_bits = col("level") * _LEVEL_BITS
        first_tick = self.tick_of("range_start") + 1
        # At each level, the blocks in [low, high) are fully contained in the range.
        levels = self.ranges.frame.withColumn(
            "level", explode(lit(list(range(self.levels))))
        )
        levels = levels.withColumns(
            {
                "low": -call_function("shiftright", -first_tick, shift_bits),
                "high": call_function(
                    "shiftright", self.tick_of("range_end"), shift_bits
                ),
            }
        )
        low, high = col("low"), col("high")
        parents_low = least(
            high, -floor_div(-low, _BRANCHING_FACTOR) * _BRANCHING_FACTOR
        )
        parents_high = greatest(
            parents_low, floor_div(high, _BRANCHING_FACTOR) * _BRANCHING_FACTOR
        )
        positions = concat(_numbers(low, parents_low), _numbers(parents_high, high))
        block = _block_id(col("position"), col("level")).alias("block")
        blocks = levels.withColumn("position", explode(positions))
        return blocks.select(*self.ranges.frame.columns, block)


def _block_id(position: Column, level: Column | int) -> Column:
    return position * _LEVELS + level


def _numbers(low: Column, high: Column) -> Column:
    """Return an array of the integers from `low` (inclusive) to `high` (exclusive)."""
    return when(low < high, sequence(low, high - 1)).otherwise(array())


def aggregate_ranges(
    df: DataFrame, ranges: Ranges, summary: Summary, tick: timedelta = SECOND
) -> DataFrame:
    """Compute one summary per range in O(rows + ranges). A range without rows yields all nulls.

    `tick` affects only performance. A shorter tick needs more blocks, and a longer one makes tasks
    larger: a traffic spike can fill every microsecond of an edge, which is sorted in one task.
    """
    grid = _TimeGrid(ranges, tick)
    keys = ranges.keys
    df = grid.place(bloom_prefilter(df, ranges.frame, keys) if keys else df)

    block_aggs = (
        df.groupBy(*keys, "tick")
        .agg(*summary.of_rows())
        .withColumn("block", explode(array(*grid.enclosing_blocks())))
        .groupBy(*keys, "block")
        .agg(*summary.merged())
    )
    inner_aggs = grid.inner_cover().join(block_aggs.hint("merge"), [*keys, "block"])
    partial_aggs = inner_aggs.drop("block").unionByName(
        _aggregate_boundary_ticks(df, grid, summary)
    )
    return partial_aggs.groupBy(*keys, *RANGE_COLUMNS).agg(*summary.merged())


def _aggregate_boundary_ticks(
    df: DataFrame, grid: _TimeGrid, summary: Summary
) -> DataFrame:
    """Compute each range's partial aggregates for its first and last tick.

    Many ranges may end in one hot tick, so they are not joined to its rows. Instead, range bounds
    are unioned with the rows and read from a running aggregate. `direction` is 1 to accumulate
    forwards to a range end, -1 backwards to a range start, and 0 for a single-instant range. Rows
    are pre-aggregated per microsecond, which bounds the row count per tick.
    """
    ranges = grid.ranges
    tick_keys = [*ranges.keys, "tick"]

    def make_bound(time_col: str, direction: int) -> Column:
        return struct(col(time_col).alias("time"), lit(direction).alias("direction"))

    is_instant = col("range_start") == col("range_end")
    start_and_end = array(make_bound("range_start", -1), make_bound("range_end", 1))
    bounds = ranges.frame.select(
        "*",
        inline(
            when(is_instant, array(make_bound("range_end", 0))).otherwise(start_and_end)
        ),
    ).withColumn("tick", grid.tick_of("time"))

    per_microsecond = bloom_prefilter(df, bounds, tick_keys).groupBy(*tick_keys, "time")
    directions = bounds.select(*tick_keys, "direction").distinct()
    per_microsecond = lookup_join(
        per_microsecond.agg(*summary.of_rows()),
        directions,
        tick_keys,
        max_bytes=2 * ranges.size_bytes,
    )

    direction = col("direction")
    time = col("time")
    window_spec = Window.partitionBy(*tick_keys, direction, when(direction == 0, time))
    return (
        per_microsecond.unionByName(bounds, allowMissingColumns=True)
        .select(
            *ranges.keys,
            *RANGE_COLUMNS,
            *summary.merged(window_spec.orderBy(direction * time)),
        )
        .filter(col("range_end").isNotNull())
    )


def aggregate_ranges_by(
    df: DataFrame,
    ranges: Ranges,
    summary: Summary,
    group_col: str,
    tick: timedelta = MINUTE,
) -> DataFrame:
    """Compute one summary per range and `group_col` value present in it, for ranges without keys.

    The cost is the input plus the output size, which can reach ranges * groups, so this suits a
    limited number of ranges. Their edges are few enough to pre-aggregate like blocks before the
    first shuffle, which limits a skewed group to one row per segment (block or edge).
    """
    grid = _TimeGrid(ranges, tick)
    segment_keys = ["block", "since", "until"]
    unbounded = {"since": lit(-_MAX_TIME), "until": lit(_MAX_TIME)}
    cover = grid.edge_cover().unionByName(grid.inner_cover().withColumns(unbounded))

    block_ids = array(_block_id(col("tick"), _EDGE_LEVEL), *grid.enclosing_blocks())
    df = grid.place(df).withColumn("block", explode(block_ids))
    segment_aggs = (
        lookup_join(
            df,
            cover.select(*segment_keys).distinct(),
            ["block"],
            "inner",
            grid.max_cover_bytes,
        )
        .filter(col("time").between(col("since"), col("until")))
        .groupBy(group_col, *segment_keys)
        .agg(*summary.of_rows())
    )
    return (
        fan_out_join(segment_aggs, cover, segment_keys, group_col, grid.max_cover_bytes)
        .groupBy(*RANGE_COLUMNS, group_col)
        .agg(*summary.merged())
    )
