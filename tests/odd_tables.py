"""Generate small test tables of mostly edge cases. All data, valid or malformed, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from accesslake.schema import (
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_SCHEMA,
    WINDOW_TYPE,
    columns,
)
from tests.support import arrow_table, parse_test_time, make_raw_request

SCHEMAS = {
    "access_logs": LOG_SCHEMA,
    "raw_logs": RAW_SCHEMA,
    "log_messages": MESSAGE_SCHEMA,
    "edge_messages": MESSAGE_SCHEMA,
    "endpoint_windows": columns(
        endpoint=StringType(),
        time_window=WINDOW_TYPE,
        request_count=LongType(),
        avg_response_time=DoubleType(),
    ),
    "metric_requests": columns(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        route=StringType(),
        ip=StringType(),
        look_back_hours=IntegerType(),
        row_limit=IntegerType(),
    ),
    "allowed_values": columns(field_name=StringType(), allowed_value=StringType()),
}

_INT32_MAX = 2**31 - 1
_FIELD_VALUES = {
    "ip": ["203.0.113.7"] * 5
    + [
        None,
        "",
        " 203.0.113.7",
        "192.0.2.1",
        "192.0.2.1\n",
        "192.0.2.256",
        "001.2.3.4",
        "::1",
    ],
    "endpoint": ["/"] * 5
    + [None, "", "/a", "/A", "/a ", "/café", "/café", '/"\\\n', "/￮", "/\U0001f600"],
    "user_agent": ["agent/1", "agent/1", "Agent/1", "", None, "x" * 8000],
    "status_code": [200, 200, 201, 199, 399, 400, 499, 500, 599, 600, 0, None],
    "response_time": [0.1, 5.0, 0.099, 0.5, 0.5, 0.75, 1.234, 0.0, -1.0, 60.0, None],
    "bytes_sent": [100, 10000, 99, -1, _INT32_MAX, None],
}

# Lookback window boundaries, midnights, and a time in New York's daylight saving gap.
_HISTORY_BOUNDARY_TIMES = [
    "2025-03-03 23:02",
    "2025-03-04 23:02",
    "00:00",
    "23:02",
    "2025-03-09 02:30",
]
_TOPIC_BOUNDARY_TIMES = [
    "23:05",
    "2025-03-06 00:00",
    "2025-03-06 08:00",
    "2025-03-06 23:00",
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=5),
    timedelta(minutes=30),
]

_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-03-05",
    "2025-03-05 10:00:00",
    "2025-02-30T10:00:00Z",
    "2025-03-05T24:00:00Z",
    "2025-03-05T10:00:00.1234567Z",
    "2025-03-05T10:00:00Z\n",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b"oops",
    b"\xff\xfe\x00",
    b'{"ip": "192.',
]
_EDGE_CASE_FIELDS = [
    {"status_code": "200"},
    {"status_code": 200.0},
    {"bytes_sent": 2**31},
    {"response_time": "NaN"},
    {"response_time": 3},
    {"timestamp": 1741220839837},
    {"IP": "192.0.2.9", "edge": {"ip": "192.0.2.8"}, "tags": [], "cached": False},
    {"serial": 10**40, "ratio": 1e20, "note": "[1]", "flag": "true"},
]


def _random_timestamp(rng: random.Random, boundary_times: list[str]) -> datetime:
    if rng.random() < 0.5:
        return parse_test_time(rng.choice(boundary_times)) + rng.randint(
            -2, 2
        ) * rng.choice(_TIME_OFFSETS)
    return parse_test_time(rng.choice(boundary_times)) + timedelta(
        seconds=rng.uniform(-4000, 4000)
    )


def _random_request(rng: random.Random, boundary_times: list[str]) -> dict:
    fields = {name: rng.choice(values) for name, values in _FIELD_VALUES.items()}
    return {"timestamp": _random_timestamp(rng, boundary_times), **fields}


def _to_raw_request(rng: random.Random, request: dict) -> dict:
    timestamp = request["timestamp"]
    if timestamp is None or rng.random() < 0.1:
        return request | {"timestamp": rng.choice(_INVALID_TIMESTAMPS)}
    iso_strings = [
        timestamp.isoformat(),
        timestamp.isoformat() + "Z",
        (timestamp + timedelta(hours=5.5)).isoformat() + "+05:30",
        (timestamp - timedelta(hours=3)).isoformat() + "-03:00",
    ]
    return request | {"timestamp": rng.choice(iso_strings)}


def _random_messages(rng: random.Random, boundary_times: list[str]) -> list[dict]:
    events = [_random_request(rng, boundary_times) for _ in range(500)]
    records = [_to_raw_request(rng, event) for event in events + events[:60]]
    records += [rng.choice(records) | fields for fields in _EDGE_CASE_FIELDS]
    payloads = [
        json.dumps(record, indent=rng.choice([None, 1])).encode() for record in records
    ]
    payloads += _MALFORMED_PAYLOADS + [json.dumps(records[:1]).encode()]
    rng.shuffle(payloads)
    offsets = {0: 0, 1: 60, 7: 2**40 - 3}
    messages = []
    for payload in payloads:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 12 + [2, 64, 65, 1000])
        broker_time = datetime(
            2025, 3, 6, rng.randrange(0, 24, 2), microsecond=rng.randrange(3)
        )
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        messages.append({**position, "broker_time": broker_time, "value": payload})
    return messages


def _random_metrics_row(rng: random.Random) -> dict:
    timestamp = _random_timestamp(rng, _HISTORY_BOUNDARY_TIMES)
    window_length = timedelta(minutes=5)
    window_start = timestamp - (timestamp - datetime.min) % window_length
    return {
        "endpoint": rng.choice(_FIELD_VALUES["endpoint"]),
        "time_window": {"start": window_start, "end": window_start + window_length},
        "request_count": rng.choice([1, 1, 2, 7, 900]),
        "avg_response_time": rng.choice(_FIELD_VALUES["response_time"]),
    }


def _call(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": _random_timestamp(rng, _HISTORY_BOUNDARY_TIMES),
        "route": rng.choice(["ip", "endpoints", "top-ips", "response-times", "IP"]),
        "ip": rng.choice(_FIELD_VALUES["ip"] + ["198.51.100.1"]),
        "look_back_hours": rng.choice(
            [None, 0, 0, 1, 24, 48, -6, _INT32_MAX, -_INT32_MAX]
        ),
        "row_limit": rng.choice([None, 0, -1, 1, 3, 4, _INT32_MAX]),
    }


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    logs = [_random_request(rng, _HISTORY_BOUNDARY_TIMES) for _ in range(1200)]
    logs += [row | {"timestamp": None} for row in logs[:10]] + [dict.fromkeys(logs[0])]
    logs += logs[-80:]
    ingested_rows = (
        logs[-150:]
        + [_random_request(rng, _TOPIC_BOUNDARY_TIMES) for _ in range(200)] * 2
    )
    windows = [_random_metrics_row(rng) for _ in range(300)]
    allowed = [("endpoint", "/"), ("endpoint", "/"), ("endpoint", "/café")]
    allowed += [("user_agent", "agent/1"), ("user_agent", "/a")]
    all_null_rows = [dict.fromkeys(logs[0])] * 3
    hot_key_rows = [make_raw_request("12:00", ip="192.0.2.99")] * 200
    tables = {
        "access_logs": logs,
        "raw_logs": [_to_raw_request(rng, row) for row in ingested_rows]
        + all_null_rows
        + hot_key_rows,
        "log_messages": _random_messages(rng, _TOPIC_BOUNDARY_TIMES),
        "endpoint_windows": windows
        + windows[:20]
        + [windows[0] | {"endpoint": "/once"}],
        "metric_requests": [_call(rng, request_id) for request_id in range(400)],
        "allowed_values": [
            {"field_name": name, "allowed_value": value} for name, value in allowed
        ],
        "edge_messages": _random_messages(
            rng, [*_TOPIC_BOUNDARY_TIMES, "1970-01-01 00:00", "2099-01-01 00:00"]
        ),
    }
    return _write(folder, tables)


def write_empty_tables(folder: Path) -> str:
    return _write(folder, dict.fromkeys(SCHEMAS, []))


def _write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)
