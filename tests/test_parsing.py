"""Tests for message parsing and serialization. Malformed messages are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from accesslake.functions.times import LookBack, parse_event_time
from accesslake.operators.audits import find_malformed_messages, field_census
from accesslake.operators.parsing import (
    serialize_messages,
    parse_messages,
    parse_timestamped_events,
)
from accesslake.plans.streams import stream_publish_logs
from accesslake.plans.tables import publish_log_messages
from accesslake.schema import LOG_FIELDS
from accesslake.sources.data_folder import DataFolder
from tests.support import (
    parse_test_time,
    frame,
    create_logs_df,
    message,
    physical_plan,
    request,
    collect_sorted_rows,
    create_messages_df,
)


def test_parsed_messages_have_expected_schema(spark):
    assert parse_messages(create_messages_df(spark, [])).dtypes == [
        ("timestamp", "string"),
        ("ip", "string"),
        ("endpoint", "string"),
        ("user_agent", "string"),
        ("status_code", "int"),
        ("response_time", "double"),
        ("bytes_sent", "int"),
    ]


def test_each_message_produces_one_row_with_parseable_fields(spark):
    cases = {
        b'{"ip": "a", "status_code": "200"}': {"ip": "a"},
        b'{"status_code": 200.0, "ip": "a"}': {"ip": "a"},
        b'{"bytes_sent": 3000000000, "response_time": 2}': {"response_time": 2.0},
        b'{"response_time": "NaN", "bytes_sent": -1}': {"bytes_sent": -1},
        b'{"status_code": {"ip": "b"}, "IP": "c", "endpoint": 12}': {"endpoint": "12"},
        b'{\n "ip": " a "\n}': {"ip": " a "},
        b'{"ip": "a", "endpoint": "/': {},
        b'[{"ip": "a"}]': {},
        b"\xff\xfe": {},
        b"": {},
        None: {},
    }
    parsed_df = parse_messages(
        create_messages_df(spark, cases), keep=["msg_offset"]
    ).orderBy("msg_offset")
    actual = [row.asDict() for row in parsed_df.drop("msg_offset").collect()]
    assert actual == [dict.fromkeys(LOG_FIELDS) | fields for fields in cases.values()]


def test_parse_event_time(spark):
    cases = {
        "2025-03-05T10:00:00": parse_test_time("10:00"),
        "2025-03-05T10:00:00.5Z": parse_test_time("10:00:00.500"),
        "2025-03-05T10:00:00.000001+05:30": parse_test_time("04:30:00.000001"),
        "2025-03-04T22:00:00-03:00": parse_test_time("01:00"),
        "2025-03-05T23:59:00+23:59": parse_test_time("00:00"),
        "2025-03-05T10:00:00-00:30": parse_test_time("10:30"),
        "2025-03-05T10:00:00+24:00": None,
        "2025-03-09T02:30:00": parse_test_time("2025-03-09 02:30"),
        "2024-02-29T00:00:00Z": parse_test_time("2024-02-29 00:00"),
        "2025-02-29T00:00:00Z": None,
        "2025-03-05T10:00:60Z": None,
        "2025-03-05T10:00:00+05:60": None,
        "2025-03-05T10:00:00+0530": None,
        "2025-03-05T10:00:00z": None,
        " 2025-03-05T10:00:00": None,
        "2025-03-05T10:00": None,
        "-bogus": None,
    }
    df = frame(spark, [{"text": text} for text in cases], "text string")
    assert dict(df.select("text", parse_event_time(col("text"))).collect()) == cases


def test_filters_do_not_duplicate_json_parsing(spark, odd_dir):
    events_df = parse_timestamped_events(DataFolder(spark, odd_dir).messages())
    filtered_df = events_df.filter("ip = 'a' OR status_code = 200")
    assert physical_plan(filtered_df).count("from_json") == 1


def test_malformed_message_reports_first_matching_reason(spark):
    cases = {
        None: "empty",
        b"": "empty",
        b" ": "not_object",
        b"[]": "not_object",
        b'{"status_code": "200"}': "wrong_type",
        b'{"other": 1, "ip": null}': "no_fields",
        b'{"ip": "a", "timestamp": "soon"}': "bad_time",
    }
    messages_df = create_messages_df(
        spark, [*cases, message("10:00", status_code=999, extra=1)]
    )
    assert (
        dict(find_malformed_messages(messages_df).select("value", "reason").collect())
        == cases
    )


def test_json_type_inference_distinguishes_numbers_of_any_size_from_strings(spark):
    payload = (
        b'{"a": 1e400, "b": 200.0, "c": -100000000000000000000, "d": "1", "e": "\\"x"}'
    )
    assert collect_sorted_rows(
        field_census(create_messages_df(spark, [payload])), "field_name", "json_type"
    ) == [
        ("a", "decimal"),
        ("b", "decimal"),
        ("c", "integer"),
        ("d", "string"),
        ("e", "string"),
    ]


def test_wire_format_uses_microsecond_timestamps_and_three_decimal_response_times(
    spark,
):
    logs_df = create_logs_df(spark, [request("08:09:10.120", response_time=0.12349)])
    payload = json.loads(serialize_messages(logs_df).first().value)
    assert (payload["timestamp"], payload["response_time"]) == (
        "2025-03-05T08:09:10.120000Z",
        0.123,
    )


@pytest.mark.parametrize("publish", [publish_log_messages, stream_publish_logs])
def test_published_messages_round_trip_to_source_logs(spark, data_dir, publish):
    published = publish(spark, data_dir).collect()
    for row in published:
        payload = json.loads(row.value)
        assert dict.fromkeys(LOG_FIELDS) | payload == {
            name: row[name] for name in LOG_FIELDS
        }

    logs = pq.read_table(DataFolder(spark, data_dir).logs_path).to_pylist()
    for row in logs:
        if row["timestamp"]:
            row["timestamp"] = row["timestamp"].isoformat("T", "microseconds") + "Z"

    def count_by_lossless_fields(rows: list) -> Counter:
        names = [name for name in LOG_FIELDS if name != "response_time"]
        return Counter(tuple(row[name] for name in names) for row in rows)

    def get_sorted_response_times(rows: list) -> list[float]:
        return sorted(row["response_time"] or 0 for row in rows)

    assert count_by_lossless_fields(published) == count_by_lossless_fields(logs)
    assert get_sorted_response_times(published) == pytest.approx(
        get_sorted_response_times(logs), abs=0.00051
    )


def test_look_back_accepts_timezone_aware_end_and_clamps_on_overflow():
    tz_aware_end = datetime(2025, 3, 5, 12, tzinfo=timezone(timedelta(hours=2)))
    assert LookBack(tz_aware_end, 1).start == parse_test_time("09:00")
    assert LookBack(tz_aware_end, 2**31).start == datetime.min
