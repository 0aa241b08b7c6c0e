"""Fuzz message parsing against Python's JSON parser with synthetic, mostly malformed messages."""

import json
import random
import re
from collections import Counter

import pytest

from accesslake.operators.audits import find_malformed_messages, field_census
from accesslake.operators.parsing import parse_messages
from accesslake.schema import LOG_FIELDS
from tests.support import make_raw_request, create_messages_df

TEXT_FIELDS = ("timestamp", "ip", "endpoint", "user_agent")
EDGE_CASE_VALUES = [
    *(None, True, 0, -7, 2**31 - 1, 2**31, 2**70, 0.5, 200.0),
    *("", " ", "200", "NaN", "Infinity", 'a"\\\n\t', "é\U0001f600"),
    *([], [1, "]"], {}, {"ip": "x", "more": [{"status_code": 1}]}),
]
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def values() -> list[bytes]:
    rng = random.Random(11)
    payloads = []
    for _ in range(1500):
        fields = make_raw_request("10:00")
        for name in rng.sample([*LOG_FIELDS, "IP", "extra", ""], rng.randrange(4)):
            fields[name] = rng.choice(EDGE_CASE_VALUES)
        sampled_fields = rng.sample(
            list(fields.items()), rng.choice([1, 3, len(fields)])
        )
        payload = json.dumps(
            dict(sampled_fields),
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        payloads += [payload, payload[: rng.randrange(len(payload))]]
    full_payload = json.dumps(
        make_raw_request("10:00", bytes_sent={"a": [1, "}"]}, ip=["\\"], extra={"b": 1})
    )
    payloads += [full_payload[:length] for length in range(len(full_payload))] + [
        f"[{full_payload}]",
        json.dumps(full_payload),
    ]
    return [payload.encode() for payload in payloads]


def parse_json_object(payload: bytes) -> dict | None:
    try:
        document = json.loads(payload)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def parse_field(name: str, raw_value):
    if raw_value is None:
        return None
    if name in TEXT_FIELDS:
        return (
            raw_value
            if isinstance(raw_value, str)
            else json.dumps(raw_value, separators=(",", ":"))
        )
    if name == "response_time":
        return float(raw_value) if type(raw_value) in (int, float) else None
    return (
        raw_value if type(raw_value) is int and -(2**31) <= raw_value < 2**31 else None
    )


def parse_fields(payload: bytes) -> dict:
    document = parse_json_object(payload) or {}
    return {name: parse_field(name, document.get(name)) for name in LOG_FIELDS}


def expected_error_reason(payload: bytes) -> str | None:
    document = parse_json_object(payload)
    fields = parse_fields(payload)
    if not payload:
        return "empty"
    if document is None:
        return "not_object"
    if any(
        document.get(name) is not None and fields[name] is None for name in LOG_FIELDS
    ):
        return "wrong_type"
    if all(field is None for field in fields.values()):
        return "no_fields"
    return None if re.match(r"\d{4}-", fields["timestamp"] or "") else "bad_time"


def test_parsed_fields_match_reference_parser(spark, values):
    rows = parse_messages(create_messages_df(spark, values), keep=["value"]).collect()
    assert len(rows) == len(values)
    for row in rows:
        assert row.asDict() == {"value": row.value, **parse_fields(row.value)}


def test_error_reasons_match_reference_parser(spark, values):
    reason_by_payload = dict(
        find_malformed_messages(create_messages_df(spark, values))
        .select("value", "reason")
        .collect()
    )
    for payload in values:
        assert reason_by_payload.get(payload) == expected_error_reason(payload), payload


def test_field_type_counts_match_reference_parser(spark, values):
    expected = Counter(
        (name, JSON_TYPES[type(raw_value)])
        for payload in values
        for name, raw_value in (parse_json_object(payload) or {}).items()
    )
    field_type_counts = field_census(create_messages_df(spark, values)).collect()
    assert {row[:2]: row.message_count for row in field_type_counts} == expected
