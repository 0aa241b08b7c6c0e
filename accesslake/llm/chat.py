"""Rebuild conversations from their event logs and render them for training, in plain Spark SQL.

Each event has a `conv_id`, a sequence number `seq` within its conversation, a `message_id`, a
`kind`, a `role` and a `text`. The kinds are:

- `message`, `edit` and `regenerate`: replace the message's text with this event's text.
- `delta`: append this event's text, as in a streamed response.
- `delete`: remove the message, unless a later event replaces its text.

Logs are partitioned by conversation once, and all steps reuse that partitioning. To handle skew,
conversations too large for one task are instead resolved per message and rendered per segment
across many tasks. Only `join_segments` combines them into one row, from a few rendered strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    floor,
    ifnull,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from accesslake.llm.chat_template import ChatTemplate
from accesslake.operators.joins import split_hot_keys

EVENT_COLUMNS = ("conv_id", "seq", "message_id", "kind", "role", "text")
# Events with the same `seq` are applied in this order.
KINDS = ("message", "regenerate", "edit", "delta", "delete")


def format_chats(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    to_events: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per conversation: conv_id, `n_turns`, `formatted` text and `loss_spans`.

    `df` must contain events unless `to_events` (e.g. `turn_events`) is given to convert its rows
    after partitioning. See `resolve_messages` for how duplicate and malformed events are handled.
    Conversations with no remaining messages are omitted.
    """
    hot_df, regular_df = split_hot_keys(df, "conv_id")
    parts = (regular_df.repartition("conv_id"), hot_df)
    messages = (
        resolve_messages(to_events(part) if to_events else part) for part in parts
    )
    return DataFrame.unionByName(
        *(join_segments(render_segments(m, template)) for m in messages)
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one `message` event per row.

    Duplicate rows remain separate turns. Rows with the same turn are ordered by role, then text.
    """
    turn_window = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return turns.select("conv_id", "turn", "role", "text").select(
        "conv_id",
        col("turn").alias("seq"),
        struct("turn", row_number().over(turn_window).alias("copy")).alias(
            "message_id"
        ),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def resolve_messages(events: DataFrame) -> DataFrame:
    """Return each message's final state: conv_id, message_id, first event's `seq`, role and text.

    Events are deduplicated, and those with a null or unknown kind are ignored. A null seq sorts
    last, and ties are broken by `KINDS` order, then by text. Null text is treated as empty. The
    role is the first non-null role among the message's events, or empty if there is none. Null ids
    are grouped like any other value. Invalid UTF-8 is replaced with U+FFFD after the deltas are
    concatenated. Other columns are ignored.
    """
    message_keys = ["conv_id", "message_id"]
    message_window = Window.partitionBy(*message_keys)
    sort_key = struct(
        isnull("seq").alias("is_last"),
        "seq",
        array_position(lit(list(KINDS)), col("kind")).alias("rank"),
        ifnull("text", lit("")).alias("text"),
    )
    last_reset = F.max(when(col("kind") != "delta", col("order"))).over(message_window)
    # Collect only events from the last reset onward, so a group is no larger than its result.
    live_event = when(
        ifnull(col("order") >= col("last_start"), lit(True)), col("order")
    )
    role_candidate = when(col("role").isNotNull(), struct(isnull("seq"), "seq", "role"))
    return (
        events.select(*EVENT_COLUMNS)
        .filter(col("kind").isin(*KINDS))
        .select(*message_keys, "seq", "kind", "role", sort_key.alias("order"))
        .withColumn("last_start", last_reset)
        .groupBy(*message_keys)
        .agg(
            F.min("seq").alias("seq"),
            ifnull(F.min(role_candidate)["role"], lit("")).alias("role"),
            array_join(sort_array(collect_set(live_event))["text"], "").alias("text"),
            F.max("last_start.rank").alias("last_rank"),
        )
        .filter(~col("last_rank").eqNullSafe(KINDS.index("delete") + 1))
        .select(
            *message_keys,
            "seq",
            *(make_valid_utf8(c).alias(c) for c in ("role", "text"))
        )
    )


def render_segments(
    messages: DataFrame, template: ChatTemplate, span: int = 1024
) -> DataFrame:
    """Compute the `format_chats` columns per conversation and `segment` of `span` sequence numbers.

    Messages are ordered by seq, nulls last, then by message_id. A loss span is the zero-based
    `start` and the `length`, in code points, of the escaped text of one turn by a trained role.
    """
    keys = ["conv_id", "segment"]
    window = Window.partitionBy(*keys).orderBy("seq", "message_id")
    turn = concat(template.header(col("role")), "text", lit(template.turn_end))
    end = F.sum(F.length("turn")).over(window.rowsBetween(Window.unboundedPreceding, 0))
    text_start = col("end") - len(template.turn_end) - col("length")
    loss_span = when(col("is_trained"), _span_struct(text_start, col("length")))
    return (
        messages.withColumn("text", template.escape(col("text")))
        .select(
            "conv_id",
            floor(col("seq") / span).alias("segment"),
            "seq",
            "message_id",
            turn.alias("turn"),
            F.length("text").alias("length"),
            col("role").isin(*template.trained_roles).alias("is_trained"),
        )
        .withColumn("end", end)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_turns"),
            _concat_ordered("turn", by="end").alias("formatted"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """Concatenate rendered segments into one row per conversation."""
    window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("segment"))
    start = F.sum(F.length("formatted")).over(window) - F.length("formatted")
    shifted_spans = transform(
        "loss_spans", lambda span: _span_struct(span.start + col("start"), span.length)
    )
    return (
        segments.withColumn("start", start)
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            _concat_ordered("formatted", by="start").alias("formatted"),
            sort_array(flatten(collect_list(shifted_spans))).alias("loss_spans"),
        )
    )


def _span_struct(start: Column, length: Column) -> Column:
    return struct(start.cast("int").alias("start"), length.alias("length"))


def _concat_ordered(text_col: str, by: str) -> Column:
    return array_join(sort_array(collect_list(struct(by, text_col)))[text_col], "")
