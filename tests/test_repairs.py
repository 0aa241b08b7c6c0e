"""Tests for repairing quarantined messages. The malformed messages in this file are synthetic."""

import json
import re
from pathlib import Path

import pytest

from accesslake.jobs.quality import quarantine_messages, repair_messages
from accesslake.operators.audits import find_malformed_messages
from accesslake.operators.parsing import parse_messages
from accesslake.operators.repairs import repaired_messages
from accesslake.plans.quality import repair_quarantined_messages
from accesslake.schema import LOG_FIELDS
from accesslake.sources.data_folder import DataFolder
from accesslake.sources.topics import JsonLinesTopic
from tests.support import Broker, message, collect_sorted_rows, create_messages_df

TIME = "2025-03-05T10:00:00Z"
JSON_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")

# JSON fields sent with a valid timestamp, mapped to their repaired values (None if unrepairable).
CASES = {
    '"status_code": "200"': {"status_code": 200},
    '"Status_Code": "2e2", "bytes_sent": -0.0': {"status_code": 200, "bytes_sent": 0},
    '"response_time": "0.25", "ip": "7", "IP": 8': {
        "response_time": 0.25,
        "ip": "7",
        "IP": 8,
    },
    '"bytes_sent": 1.0, "é\\"": {"b": [true]}': {"bytes_sent": 1, 'é"': {"b": [True]}},
    '"ip": null, "Endpoint": "\\n"': {"ip": None, "endpoint": "\n"},
    '"bytes_sent": "1", "IP": "a", "Ip": "b"': None,
    '"status_code": " 200"': None,
    '"status_code": "0200"': None,
    '"status_code": "200\\n"': None,
    '"status_code": 200.5': None,
    '"status_code": "1e-40"': None,
    '"bytes_sent": "2147483648"': None,
    '"bytes_sent": "1e400"': None,
    '"response_time": "NaN"': None,
}


def reference_repair(payload: bytes | None) -> bytes | None:
    try:
        fields = dict(json.loads(payload).items())
    except (AttributeError, TypeError, ValueError):
        return None
    for name in set(LOG_FIELDS) - set(fields):
        case_variants = [key for key in fields if key.isascii() and key.lower() == name]
        if len(case_variants) > 1:
            return None
        fields |= {name: fields[key] for key in case_variants}
    for name in ("status_code", "response_time", "bytes_sent"):
        if isinstance(fields.get(name), str) and JSON_NUMBER_PATTERN.fullmatch(
            fields[name]
        ):
            fields[name] = json.loads(fields[name])
        is_integral_float = (
            isinstance(fields.get(name), float) and fields[name].is_integer()
        )
        if is_integral_float and name != "response_time":
            fields[name] = int(fields[name])
    return json.dumps(fields).encode()


def test_repairs_only_unambiguous_errors(spark):
    payloads = [
        f'{{"timestamp": "{TIME}", {fields_json}}}'.encode() for fields_json in CASES
    ]
    payloads += [
        None,
        b"",
        b"[]",
        b"{}",
        b'{"Timestamp": "soon"}',
        b'{"ip": 1, "ip": 2}',
    ]
    actual = collect_sorted_rows(
        repaired_messages(create_messages_df(spark, payloads)), "msg_offset", "repaired"
    )
    assert {offset: json.loads(repaired_json) for offset, repaired_json in actual} == {
        offset: {"timestamp": TIME, **fields}
        for offset, fields in enumerate(CASES.values())
        if fields
    }


def test_repairs_match_python_reference(spark, data_dir):
    malformed_rows = find_malformed_messages(
        DataFolder(spark, data_dir).edge_topic.read(spark)
    ).collect()
    reference_df = create_messages_df(
        spark, (reference_repair(row.value) for row in malformed_rows)
    )
    unrepaired_offsets = {
        row.msg_offset for row in find_malformed_messages(reference_df).collect()
    }
    expected = {
        malformed_rows[offset][:2]: (
            ("kept", *[None] * 7)
            if offset in unrepaired_offsets
            else ("resent", *fields)
        )
        for offset, *fields in parse_messages(reference_df, ["msg_offset"]).collect()
    }
    assert {outcome[0] for outcome in expected.values()} == {"kept", "resent"}
    actual = collect_sorted_rows(repair_quarantined_messages(spark, data_dir))
    assert [(row[:2], row[2:]) for row in actual] == sorted(expected.items())


@pytest.mark.parametrize("runs", [1, 2])
def test_publishes_repaired_messages_once_and_keeps_others_quarantined(
    spark, tmp_path, runs
):
    broker = Broker(tmp_path / "topic")
    repairable_message = message("10:00", status_code="200")
    broker.deliver(
        message("09:00"), repairable_message, repairable_message, b"\xff junk"
    )
    paths = (f"{tmp_path}/quarantine", f"{tmp_path}/resent")
    destination = f"{tmp_path}/out"
    for _ in range(runs):
        quarantine_messages(spark, broker.topic, paths[0])
        outcomes_df = repair_messages(spark, *paths, JsonLinesTopic(destination))
    expected = [
        ("kept", b"\xff junk"),
        ("resent", repairable_message),
        ("resent", repairable_message),
    ]
    assert collect_sorted_rows(outcomes_df, "outcome", "value") == expected
    published_lines = [
        line for file in Path(destination).glob("part-*") for line in file.open()
    ]
    assert list(map(json.loads, published_lines)) == [json.loads(message("10:00"))] * 2
