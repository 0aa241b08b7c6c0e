"""Topic delivery quality metrics: offset gaps, delivery delays, clock skew and late events."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    shiftleft,
    shiftright,
    stack,
    struct,
    when,
    zeroifnull,
)

from accesslake.functions.measures import percent, single_bit_mask
from accesslake.functions.messages import is_malformed
from accesslake.functions.times import (
    HOUR,
    MICROSECOND,
    SECOND,
    epoch_micros,
    floor_time,
    to_micros,
    parse_event_time,
    window_start,
)
from accesslake.operators.joins import lookup_join
from accesslake.operators.parsing import parse_messages, parse_timestamped_events
from accesslake.operators.windows import ALLOWED_LATENESS, WINDOW_LENGTH
from accesslake.schema import POSITION_FIELDS
from accesslake.sources.storage import checkpoint_dataframe

ALLOWED_LATENESS_SECONDS = (0, 60, 300, 1800, 7200)

# A block is 2^6 = 64 consecutive offsets, one for each bit of a long.
_BLOCK_BITS = 6


def reconcile_partitions(messages: DataFrame) -> DataFrame:
    """Reconcile message counts and missing offsets for each topic partition.

    Each message is classified as malformed, lacking a valid timestamp, or timestamped. A gap is a
    contiguous run of missing offsets. Gaps are found by counting runs of set bits in offset
    bitmaps, which avoids a per-partition sort that would be slow for skewed partitions.
    """
    mask = col("mask")
    blocks = _with_carry(_build_offset_bitmaps(messages))
    has_predecessor = shiftleft(mask, 1).bitwiseOR(col("carry"))
    run_count = F.sum(bit_count(mask.bitwiseAND(bitwise_not(has_predecessor))))
    return blocks.groupBy("msg_partition").agg(
        F.sum("messages").alias("message_count"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.max("last") - F.min("first") - F.sum(bit_count(mask)) + 1).alias(
            "missing_offsets"
        ),
        (run_count - 1).alias("gap_count"),
        F.sum("junk").alias("junk_rows"),
        (F.sum("messages") - F.sum("junk") - F.sum("timed")).alias("untimed_rows"),
        F.sum("timed").alias("timed_rows"),
    )


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    """Build an offset bitmap (`mask`) and message counts for each partition and block."""
    offset = col("msg_offset")
    return (
        parse_messages(messages, keep=POSITION_FIELDS)
        .groupBy("msg_partition", shiftright(offset, _BLOCK_BITS).alias("block"))
        .agg(
            bit_or(single_bit_mask(offset)).alias("mask"),
            count("*").alias("messages"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            count_if(is_malformed()).alias("junk"),
            count(parse_event_time(col("timestamp"))).alias("timed"),
        )
    )


def _with_carry(blocks: DataFrame) -> DataFrame:
    """Add `carry`, which is 1 if the offset just before a block exists, so runs can span blocks.

    A block's last offset is the sign bit, so a negative mask emits a carry row for the next block.
    """
    value_cols = [
        name for name in blocks.columns if name not in ("msg_partition", "block")
    ]
    steps = when(col("mask") < 0, lit([0, 1])).otherwise(lit([0]))
    value_aggs = (
        F.max(when(col("step") == 0, col(name))).alias(name) for name in value_cols
    )
    return (
        blocks.withColumn("step", explode(steps))
        .groupBy("msg_partition", (col("block") + col("step")).alias("block"))
        .agg(F.max("step").alias("carry"), *value_aggs)
    )


def delivery_delays(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Report the delay in seconds from event time to broker time, per hour of arrival.

    `slow_messages` were delayed by more than `lateness` and may miss their window. `early_messages`
    have an event time after their broker time: the producer's clock is ahead, which makes a stream
    close windows prematurely. The minimum delay indicates the size of that clock skew.
    """
    events = parse_timestamped_events(messages, keep=["broker_time"], fields=[])
    delay_micros = epoch_micros(col("broker_time")) - epoch_micros(col("timestamp"))
    delay = col("delay")
    return (
        events.withColumn("delay", delay_micros / to_micros(SECOND))
        .groupBy(window_start("broker_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("timed_messages"),
            F.min(delay).alias("min_delay"),
            avg(delay).alias("avg_delay"),
            F.max(delay).alias("max_delay"),
            count_if(delay < 0).alias("early_messages"),
            count_if(delay > lateness.total_seconds()).alias("slow_messages"),
        )
    )


def lateness_audit(
    messages: DataFrame,
    allowance_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
    length: timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Count the messages that would arrive after their window closed, per allowed lateness.

    Assumes the worst case, in which the watermark advances after every message. A message is late
    if a strictly earlier arrival had an event time at least the allowance past its window's end.

    Two passes avoid sorting the messages: the first computes when each window closes, and the
    second counts the messages that arrived after that.
    """
    events = parse_timestamped_events(messages, keep=["broker_time"], fields=[])
    events = checkpoint_dataframe(events.select("broker_time", "timestamp"))
    close_times = checkpoint_dataframe(
        _compute_window_close_times(events, allowance_seconds, length)
    )
    arrivals = events.select(
        "broker_time", window_start("timestamp", length).alias("window_start")
    )

    late_counts = [
        count_if(col("broker_time") > col("closed_at")[index])
        for index in range(len(allowance_seconds))
    ]
    window_counts = (
        lookup_join(arrivals, close_times, ["window_start"])
        .groupBy("window_start")
        .agg(count("*").alias("messages"), array(*late_counts).alias("late"))
    )
    allowance_stats = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            zeroifnull(F.sum("messages")).alias("timed_messages"),
            zeroifnull(F.sum(col("late")[index])).alias("late_messages"),
            count_if(col("late")[index] > 0).alias("windows_affected"),
        )
        for index, seconds in enumerate(allowance_seconds)
    ]
    audit = window_counts.agg(array(*allowance_stats).alias("rows")).select(
        inline("rows")
    )
    return audit.withColumn("late_rate", percent("late_messages", "timed_messages"))


def _compute_window_close_times(
    events: DataFrame, allowance_seconds: Sequence[int], length: timedelta
) -> DataFrame:
    """Compute each window's `closed_at`: per allowance, the broker time it closes at, or null.

    Events within one tick close the same windows, so after the first aggregation the row count
    depends on the number of ticks rather than the number of messages.
    """
    allowance_micros = (to_micros(seconds * SECOND) for seconds in allowance_seconds)
    tick = gcd(to_micros(length), *allowance_micros) * MICROSECOND
    allowance = col("allowance")
    ticks = (
        events.groupBy(window_start("timestamp", tick).alias("tick"))
        .agg(F.min("broker_time").alias("arrival"))
        .withColumn("allowance", explode(lit(list(allowance_seconds))))
    )

    # Emit each tick for the last window it closes, and with a null arrival for its own window.
    last_closed = floor_time(
        col("tick") - allowance * lit(SECOND) - lit(length), length
    )
    tick_window = floor_time(col("tick"), length)
    entries = stack(lit(2), last_closed, col("arrival"), tick_window, lit(None))
    window_spec = Window.partitionBy(allowance).orderBy(desc("window_start"))
    closed_at = (
        F.min(when(allowance == seconds, col("closing")))
        for seconds in allowance_seconds
    )
    return (
        ticks.select(allowance, entries.alias("window_start", "arrival"))
        .withColumn("closing", F.min("arrival").over(window_spec))
        .groupBy("window_start")
        .agg(array(*closed_at).alias("closed_at"))
    )
