"""Tests for batch job output, idempotency and crash recovery."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from accesslake.anomaly.model import AnomalyModel, ModelStore
from accesslake.jobs import detection, logs, metrics, quality, retention
from accesslake.operators.parsing import with_log_date
from accesslake.operators.validation import ValueRules
from accesslake.operators.windows import select_metric_columns
from accesslake.schema import LOG_SCHEMA, RAW_SCHEMA
from accesslake.sources.catalog import all_null_rows_table, logs_table, metrics_table
from accesslake.sources.storage import SHARED_FOLDER_SETTING, new_work_folder
from accesslake.sources.table import Table
from accesslake.sources.topics import JsonLinesTopic
from tests.support import (
    Broker,
    append_parquet_file,
    parse_test_time,
    frame,
    create_logs_df,
    message,
    make_raw_request,
    request,
    collect_sorted_rows,
)

YESTERDAY = "2025-03-04 10:00"


def import_test_logs(spark, tmp_path: Path, rows: list[dict]) -> str:
    return logs.import_logs(
        spark,
        append_parquet_file(tmp_path / "source", rows, LOG_SCHEMA),
        f"{tmp_path}/logs",
    ).path


def list_part_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_build_logs_is_idempotent(spark, tmp_path):
    raw_path = append_parquet_file(
        tmp_path / "raw",
        [make_raw_request("10:00"), {"timestamp": "soon"}, {}],
        RAW_SCHEMA,
    )
    for _ in range(2):
        table = logs.build_logs(spark, raw_path, f"{tmp_path}/logs", f"{tmp_path}/junk")
        assert collect_sorted_rows(table.read(), "log_date") == [
            (None,),
            (date(2025, 3, 5),),
        ]
        (quarantined_row,) = (
            all_null_rows_table(spark, f"{tmp_path}/junk").read().collect()
        )
        assert quarantined_row.source_file.endswith(
            list_part_files(raw_path).pop().name
        )


def test_import_refuses_to_overwrite_unrelated_or_source_data(spark, tmp_path):
    source = append_parquet_file(tmp_path / "source", [request("10:00")], LOG_SCHEMA)
    unrelated_path = append_parquet_file(
        tmp_path / "other", [request("10:00")], LOG_SCHEMA
    )
    with pytest.raises(ValueError, match="no part of this table"):
        logs.import_logs(spark, source, unrelated_path)
    for target in (str(tmp_path), source):
        with pytest.raises(ValueError, match="would overwrite"):
            logs.import_logs(spark, source, target)
    assert len(list_part_files(source)) == len(list_part_files(unrelated_path)) == 1


@pytest.mark.parametrize(
    "job", [logs.import_logs, logs.dedupe_logs, metrics.build_ip_sketches]
)
def test_job_refuses_to_overwrite_its_source(spark, tmp_path, job):
    path = import_test_logs(spark, tmp_path, [request("10:00")])
    files_before = list_part_files(path)
    with pytest.raises(ValueError, match="would overwrite"):
        job(spark, path, f"file://{path}/")
    assert list_part_files(path) == files_before


def test_dedupe_writes_one_file_per_date_partition(spark, tmp_path, as_if_large):
    rows = [
        request(parse_test_time("00:00") + timedelta(hours=hour)) for hour in range(240)
    ]
    source = append_parquet_file(tmp_path / "logs", rows * 2, LOG_SCHEMA)
    assert (
        collect_sorted_rows(
            logs.dedupe_logs(spark, source, f"{tmp_path}/out"), "copies"
        )
        == [(2,)] * 240
    )
    assert len(list_part_files(tmp_path / "out")) == 10


def test_merge_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    existing_rows = [request("10:00"), request("10:00"), request(None, ip=None)]
    path = import_test_logs(spark, tmp_path, existing_rows)
    files_before = list_part_files(path)
    batch_df = create_logs_df(spark, existing_rows + [request("10:00", ip=None)] * 2)
    logs.merge_logs(batch_df, path, "first")
    table = logs.merge_logs(batch_df, path, "second")
    assert collect_sorted_rows(table.read(), "merged_by") == [(None,)] * 3 + [
        ("first",)
    ]
    assert files_before < list_part_files(path)


def test_merge_ignores_uncommitted_files_from_failed_run(spark, tmp_path):
    path = import_test_logs(spark, tmp_path, [request("10:00")])
    batch_rows = [request("11:00")]
    uncommitted_dir = Path(
        path, "_temporary/0/task_20250305_0001_m_000000/log_date=2025-03-05"
    )
    append_parquet_file(uncommitted_dir, batch_rows, LOG_SCHEMA)
    table = logs.merge_logs(create_logs_df(spark, batch_rows), path, "retry")
    assert collect_sorted_rows(table.read(), "timestamp") == [
        (parse_test_time("10:00"),),
        (parse_test_time("11:00"),),
    ]


def test_backfill_overwrites_only_target_partition(spark, tmp_path):
    path = import_test_logs(
        spark, tmp_path, [request(YESTERDAY, ip="kept"), request("10:00", ip="old")]
    )
    untouched_files = list_part_files(f"{path}/log_date=2025-03-04")
    broker = Broker(tmp_path / "topic")
    broker.deliver(message("11:00", ip="new"), message(YESTERDAY, ip="ignored"), None)
    for _ in range(2):
        table = logs.backfill_day(spark, broker.topic, path, date(2025, 3, 5))
        assert collect_sorted_rows(table.read(), "ip") == [("kept",), ("new",)]
    assert untouched_files < list_part_files(path)


def test_backfill_without_events_clears_target_partition(spark, tmp_path):
    path = import_test_logs(
        spark, tmp_path, [request(YESTERDAY, ip="kept"), request("10:00", ip="old")]
    )
    table = logs.backfill_day(
        spark, Broker(tmp_path / "topic").topic, path, date(2025, 3, 5)
    )
    assert collect_sorted_rows(table.read(), "ip") == [("kept",)]


def test_batch_jobs_preserve_hourly_partitioning(spark, tmp_path):
    path = f"{tmp_path}/logs"
    broker = Broker(tmp_path / "topic")
    logs.merge_logs(
        create_logs_df(spark, [request("10:00")]), path, "live", hourly=True
    )
    logs.merge_logs(
        create_logs_df(spark, map(request, ["10:00", YESTERDAY, None])), path, "by hand"
    )
    broker.deliver(message("11:00"))
    table = logs.backfill_day(spark, broker.topic, path, date(2025, 3, 5))
    assert collect_sorted_rows(table.read(), "timestamp") == [
        (None,),
        (parse_test_time(YESTERDAY),),
        (parse_test_time("11:00"),),
    ]
    assert all(
        file.parent.name.startswith("hour_of_day=") for file in list_part_files(path)
    )


@pytest.mark.parametrize("hourly, swaps", [(False, 1), (False, 2), (True, 2)])
def test_interrupted_expiry_recovers_on_next_run(
    spark, tmp_path, monkeypatch, hourly, swaps
):
    times = [
        None,
        "2025-03-01 10:00",
        "09:00",
        "10:01:59",
        "10:02",
        "10:04",
        "2025-03-06 09:00",
    ]
    paths = (f"{tmp_path}/logs", f"{tmp_path}/metrics")
    logs_df = with_log_date(create_logs_df(spark, map(request, times)))
    logs_table(spark, paths[0], hourly).overwrite(logs_df)
    untouched_files = list_part_files(f"{paths[0]}/log_date=2025-03-06")
    original_overwrite = Table.overwrite_partitions
    completed_overwrites = []

    def failing_overwrite(table, df):
        completed_overwrites.append(original_overwrite(table, df))
        if len(completed_overwrites) == swaps:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite_partitions", failing_overwrite)
        retention.expire_logs(
            spark, *paths, parse_test_time("12:02"), retention_hours=2
        )
    for _ in range(2):
        retention.expire_logs(
            spark, *paths, parse_test_time("12:04"), retention_hours=2
        )
    retained = collect_sorted_rows(logs_table(spark, paths[0]).read(), "timestamp")
    assert retained == [
        (None,),
        (parse_test_time("10:04"),),
        (parse_test_time(times[-1]),),
    ] and untouched_files < list_part_files(paths[0])
    expired = collect_sorted_rows(
        metrics_table(spark, paths[1]).read(), "time_window.start", "request_count"
    )
    assert expired == [
        (parse_test_time(times[1]), 1),
        (parse_test_time("09:00"), 1),
        (parse_test_time("10:00"), 2),
    ]


def test_replay_quarantines_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    lines = [
        message("10:00"),
        b"",
        b" \t",
        b'{"timestamp": "soon"}',
        b"[]",
        b"\xff junk",
        b"{}",
    ]
    (tmp_path / "dump.jsonl").write_bytes(b"\n".join(lines))
    tables = logs.replay_topic(
        spark, JsonLinesTopic(f"{tmp_path}/dump.jsonl"), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(tables.clean(), "timestamp") == [
        (None,),
        (parse_test_time("10:00"),),
    ]
    assert collect_sorted_rows(tables.quarantine(), "value") == [
        (b"[]",),
        (b"{}",),
        (b"\xff junk",),
    ]


def test_validation_quarantines_rows_violating_custom_rules(spark, tmp_path):
    rows = [
        request("10:00", status_code=302),
        request(None, ip="1.2.3", bytes_sent=1001),
    ]
    allowed_by_field = {"endpoint": "/", "user_agent": "agent/1"}
    allowed = [
        {"field_name": name, "allowed_value": value}
        for name, value in allowed_by_field.items()
    ] * 2
    allowed = frame(spark, allowed, "field_name string, allowed_value string")
    rules = ValueRules(allowed, status_codes=(302,), bytes_sent=(0, 1000))
    source = append_parquet_file(tmp_path / "logs", rows, LOG_SCHEMA)
    tables = quality.validate_logs(spark, source, f"{tmp_path}/out", rules)
    assert collect_sorted_rows(tables.clean(), "status_code") == [(302,)]
    assert collect_sorted_rows(tables.quarantine(), "violations") == [
        ("ip,status_code,bytes_sent",)
    ]


def test_build_metrics_uses_custom_window_length(spark, tmp_path):
    source = append_parquet_file(
        tmp_path / "logs", map(request, ["10:00", "10:59", "11:00"]), LOG_SCHEMA
    )
    for _ in range(2):
        table = metrics.build_metrics(
            spark, source, f"{tmp_path}/metrics", timedelta(hours=1)
        )
        assert collect_sorted_rows(select_metric_columns(table.read())) == [
            (parse_test_time("10:00"), parse_test_time("11:00"), "/", 2, 1.0),
            (parse_test_time("11:00"), parse_test_time("12:00"), "/", 1, 1.0),
        ]


@pytest.fixture
def metrics_path(spark, tmp_path) -> str:
    rows = [request(YESTERDAY), request("10:00"), request("10:01", response_time=None)]
    source = append_parquet_file(tmp_path / "logs", rows, LOG_SCHEMA)
    return metrics.build_metrics(spark, source, f"{tmp_path}/metrics").path


def read_metrics(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "request_count", "avg_response_time")


def test_upsert_ignores_batch_replayed_after_later_batches(spark, metrics_path):
    untouched_files = list_part_files(f"{metrics_path}/window_date=2025-03-04")
    late_df = create_logs_df(spark, [request("10:02", response_time=4.0)])
    for batch_id in ("a/1", "b", "a/1"):
        table = metrics.upsert_metrics(late_df, metrics_path, batch_id)
    assert read_metrics(table) == [(1, 1.0), (4, 3.0)]
    assert untouched_files < list_part_files(metrics_path)
    assert not list_part_files(f"{metrics_path}/_journal")


@pytest.mark.parametrize(
    "crash_at", ["before the swap", "during the swap", "after the swap"]
)
def test_interrupted_upsert_recovers_on_next_run(
    spark, metrics_path, monkeypatch, crash_at
):
    original_overwrite = Table.overwrite_partitions

    def failing_overwrite(table, df):
        if crash_at == "during the swap":
            for file in list_part_files(f"{metrics_path}/window_date=2025-03-05"):
                file.unlink()
        if crash_at == "after the swap":
            original_overwrite(table, df)
        raise ConnectionError

    late_df = create_logs_df(spark, [request("10:02", response_time=4.0)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite_partitions", failing_overwrite)
        metrics.upsert_metrics(late_df, metrics_path, "a")
    metrics.upsert_metrics(late_df, metrics_path, "b")
    assert read_metrics(metrics.upsert_metrics(late_df, metrics_path, "a")) == [
        (1, 1.0),
        (4, 3.0),
    ]


def test_export_anomalies_writes_one_json_partition_per_run(spark, tmp_path):
    rows = [request(time, response_time=9.0) for time in ("09:59:59", "10:00")]
    paths = (
        import_test_logs(spark, tmp_path, rows),
        f"{tmp_path}/model",
        f"{tmp_path}/out",
    )
    ModelStore(spark, paths[1]).save(AnomalyModel(((1.0, 1.0),)))
    for _ in range(2):
        detection.export_anomalies(
            spark,
            *paths,
            run_time=parse_test_time("10:03"),
            until=parse_test_time("10:03"),
        )
    detection.export_anomalies(
        spark, *paths, run_time=parse_test_time("11:00"), after=parse_test_time("10:03")
    )
    assert collect_sorted_rows(
        detection.read_anomalies(spark, paths[2]), "window_end", "run_stamp"
    ) == [
        (parse_test_time("10:00"), "20250305_100300"),
        (parse_test_time("10:05"), "20250305_110000"),
    ]
    (file,) = list_part_files(f"{paths[2]}/run_stamp=20250305_100300")
    assert json.loads(file.read_text()) == {
        "window": {
            "start": "2025-03-05T09:55:00.000",
            "end": "2025-03-05T10:00:00.000",
        },
        "ip": "192.0.2.1",
        "request_count": 1,
        "avg_response_time": 9.0,
        "cluster": 0,
        "distance": 8.0,
    }


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    shared_folder = spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(shared_folder)
