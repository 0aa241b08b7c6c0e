"""Tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from accesslake.llm.chat import (
    KINDS,
    resolve_messages,
    format_chats,
    join_segments,
    render_segments,
    turn_events,
)
from accesslake.llm.chat_template import ChatTemplate
from tests.llm.support import get_executed_plan, with_conflicting_columns

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id string, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ("<|turn|>", "<|text|>", "</s>", "<s>", "[INST]", "[/INST]")


def parse_rendered_chats(chats) -> dict:
    formatted = col("formatted")
    spans = TEMPLATE.read_spans(formatted, col("loss_spans"))
    rows = chats.select(
        "conv_id", "n_turns", TEMPLATE.read_turns(formatted), spans
    ).collect()
    for _, n_turns, turns, loss_texts in rows:
        assert n_turns == len(turns)
        assert loss_texts == [text for role, text in turns if role == "assistant"]
    return {row[0]: row[2] for row in rows}


def replay_events(events: list[tuple]) -> dict:
    chats = {}
    for conv_id, _, message_id, kind, role, text in sorted(set(events)):
        message = chats.setdefault(conv_id, {}).setdefault(message_id, [role, "", True])
        if kind == "delta":
            message[1] += text
        else:
            message[1:] = text, kind != "delete"
    resolved = {
        key: [(r, t) for r, t, active in chat.values() if active]
        for key, chat in chats.items()
    }
    return {key: turns for key, turns in resolved.items() if turns}


def test_resolves_and_renders_event_log(spark):
    events = [
        (1, 1, "q", "message", "user", "Helo"),
        (1, 2, "a", "delta", "assistant", "No"),
        (1, 3, "q", "edit", None, "Hello </s>"),
        (1, 4, "a", "regenerate", None, None),
        (1, 5, "a", "delta", None, "Hi "),
        (1, 6, "a", "delta", None, "😀"),
    ]
    chats = format_chats(spark.createDataFrame(events[::-1], EVENT_SCHEMA))
    text = r"<|turn|>user<|text|>Hello <\/s></s><|turn|>assistant<|text|>Hi 😀</s>"
    assert chats.collect() == [(1, 2, text, [(text.index("Hi"), 4)])]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(chats))


def test_random_event_logs_match_replay_across_segments(spark, as_if_large):
    rng, events = random.Random(18), []
    fragments = [
        *CONTROL_TOKENS,
        "\\",
        "<",
        "[",
        "/s>",
        "<\\/s>",
        "[\\\\INST]",
        "\n",
        "é😀",
        "word",
        "$1",
    ]
    for seq in range(3000):
        conv_id = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        message_idx = rng.randrange(12)
        role = ("user", "assistant", "tool<|text|>\n")[message_idx % 3]
        text = "".join(rng.choices(fragments, k=rng.randrange(5)))
        kind = rng.choice([*KINDS, "delta", "delta"])
        events.append((conv_id, seq, f"{seq // 500}-{message_idx}", kind, role, text))
    events += rng.sample(events, 300)
    rng.shuffle(events)
    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    segments = render_segments(resolve_messages(events_df), TEMPLATE, span=64)
    chats = join_segments(segments)
    assert parse_rendered_chats(chats) == replay_events(events)
    assert sorted(format_chats(events_df).collect()) == sorted(chats.collect())
    for chat in chats.collect():
        assert (
            list(map(chat.formatted.count, CONTROL_TOKENS))
            == [chat.n_turns] * 3 + [0] * 3
        )


def test_handles_edge_case_events(spark):
    events = [
        (1, None, "late", "message", "assistant", "last"),
        (1, 5, "b", "delta", None, "!"),
        (1, 5, "b", "edit", "user", "tied"),
        (1, 5, "a", "message", None, None),
        (1, 6, "c", "typing", "user", "ignored"),
        (1, 7, "d", None, "user", "ignored"),
        (None, -1, None, "message", "assistant", "x" * 2_000_000),
    ]
    events_df = with_conflicting_columns(
        spark.createDataFrame(events, EVENT_SCHEMA), "order", "segment", "end"
    )
    assert parse_rendered_chats(format_chats(events_df)) == {
        1: [("", ""), ("user", "tied!"), ("assistant", "last")],
        None: [("assistant", "x" * 2_000_000)],
    }
    assert format_chats(events_df.limit(0)).collect() == []


def test_split_characters_and_invalid_utf8_do_not_shift_loss_spans(spark):
    # The malformed UTF-8 is intentional.
    chunks = [
        ("a", "é".encode()[:1]),
        ("a", "é".encode()[1:]),
        ("b", b"\xf0cut"),
        ("c", b"whole"),
    ]
    events = [
        (1, seq, message_id, "delta", "assistant", chunk)
        for seq, (message_id, chunk) in enumerate(chunks)
    ]
    events_df = spark.createDataFrame(
        events, EVENT_SCHEMA.replace("text string", "text binary")
    )
    actual = parse_rendered_chats(
        format_chats(events_df.withColumn("text", col("text").cast("string")))
    )
    assert [text for _, text in actual[1]] == ["é", "\ufffdcut", "whole"]


def test_formats_very_long_conversation(spark):
    n_turns, turn = 60_000, col("id")
    turns = spark.range(n_turns).select(
        lit(1).alias("conv_id"),
        turn.alias("turn"),
        lit("assistant").alias("role"),
        concat(turn, repeat(lit("é😀\r\n"), (turn % 9).cast("int"))).alias("text"),
    )
    actual = parse_rendered_chats(format_chats(turns, to_events=turn_events))
    assert actual == {
        1: [("assistant", str(n) + "é😀\r\n" * (n % 9)) for n in range(n_turns)]
    }


def test_turn_events_yields_one_turn_per_row(spark):
    rows = [
        (1, 1, "assistant", ""),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    actual = parse_rendered_chats(
        format_chats(turn_events(with_conflicting_columns(turns, "seq", "kind")))
    )
    assert actual == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")]
    }


@pytest.mark.parametrize("reserved", ["###", "<", "a\\b", "</s>", "x</s>", "</s>x"])
def test_rejects_unescapable_control_tokens(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
