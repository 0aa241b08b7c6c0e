"""Tests for streaming jobs with incremental input, restarts and replayed micro-batches."""

import os
from dataclasses import replace
from datetime import timedelta, timezone
from itertools import product
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from accesslake.anomaly.model import AnomalyModel, ModelMissingError, ModelStore
from accesslake.anomaly.training import TrainingSet
from accesslake.functions.times import LookBack
from accesslake.jobs.detection import read_anomalies
from accesslake.jobs.logs import merge_logs
from accesslake.jobs.reports import endpoint_report
from accesslake.operators.parsing import parse_timestamped_events
from accesslake.operators.validation import ValueRules
from accesslake.operators.windows import ip_features, select_metric_columns
from accesslake.schema import LOG_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from accesslake.sources.catalog import (
    future_dated_messages_table,
    episodes_table,
    ip_features_table,
    all_null_rows_table,
    logs_table,
    metrics_table,
    raw_table,
    scored_windows_table,
    top_ips_table,
)
from accesslake.sources.routed import validated_messages_tables
from accesslake.sources.table import Table
from accesslake.sources.topics import (
    EARLIEST,
    ArchivedTopic,
    JsonLinesTopic,
    KafkaTopic,
)
from accesslake.streaming import (
    chain,
    clock_guard,
    detection,
    ingest,
    metrics,
    retraining,
)
from accesslake.streaming.run import StreamRun, await_queries, await_query
from tests.support import (
    Broker,
    append_parquet_file,
    parse_test_time,
    delete_last_commit,
    frame,
    create_logs_df,
    message,
    make_raw_request,
    request,
    collect_sorted_rows,
)


@pytest.fixture
def broker(tmp_path) -> Broker:
    return Broker(tmp_path / "topic")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(f"{tmp_path}/checkpoint", EARLIEST, drain=True)


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.mark.parametrize("backlog", [0, 2])
def test_ingest_skips_backlog_only_on_first_start(
    spark, broker, tmp_path, out, backlog
):
    def ingest_and_get_offsets() -> list[int]:
        run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
        await_query(ingest.start_ingest(spark, broker.topic, out, run, positions=True))
        return [
            row[0]
            for row in collect_sorted_rows(
                raw_table(spark, out, True).read(), "msg_offset"
            )
        ]

    broker.deliver(*[message("10:00")] * backlog)
    assert ingest_and_get_offsets() == []
    broker.deliver(message("10:00"), None)
    assert ingest_and_get_offsets() == [backlog, backlog + 1]
    delete_last_commit(f"{tmp_path}/checkpoint")
    assert (
        ingest_and_get_offsets() == ingest_and_get_offsets() == [backlog, backlog + 1]
    )


def test_ingest_streams_json_lines_directory_until_stopped(spark, tmp_path, out):
    (tmp_path / "lines").mkdir()
    topic = JsonLinesTopic(f"{tmp_path}/lines")
    query = ingest.start_ingest(spark, topic, out, StreamRun(f"{tmp_path}/checkpoint"))
    for expected_count in (1, 2):
        topic.publish(
            frame(spark, [{"value": message("10:00").decode()}], "value string")
        )
        query.processAllAvailable()
        assert raw_table(spark, out).read().count() == expected_count
    query.stop()
    assert await_query(query).input_rows == 2


def test_starting_at_latest_skips_backlog_by_identity_not_timestamp(
    spark, tmp_path, out
):
    def deliver_and_ingest(*positions: tuple[int, int, str]) -> list[tuple]:
        rows = [
            dict(zip(MESSAGE_SCHEMA.names, (*p[:2], parse_test_time(p[2]), b"{}")))
            for p in positions
        ]
        topic = ArchivedTopic(
            append_parquet_file(tmp_path / "a topic", rows, MESSAGE_SCHEMA)
        )
        run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
        await_query(ingest.start_ingest(spark, topic, out, run, positions=True))
        return collect_sorted_rows(
            raw_table(spark, out, True).read(), "msg_partition", "msg_offset"
        )

    assert deliver_and_ingest((0, 5, "10:00"), (1, 5, "09:00")) == []
    assert deliver_and_ingest((0, 6, "10:00"), (1, 6, "09:59:59")) == [(0, 6), (1, 6)]
    assert deliver_and_ingest((2, 0, "08:00")) == [(0, 6), (1, 6), (2, 0)]


def test_ingests_new_json_lines_file_regardless_of_mtime(
    spark, tmp_path, out, as_if_large
):
    (tmp_path / "lines").mkdir()
    topic = JsonLinesTopic(f"{tmp_path}/lines")
    run = StreamRun(f"{tmp_path}/checkpoint", drain=True)
    for name, file_times in [
        ("waiting", None),
        ("fresh", None),
        ("rotated", (86_400, 86_400)),
    ]:
        (tmp_path / "lines" / name).write_bytes(message("10:00", ip=name))
        os.utime(tmp_path / "lines" / name, file_times)
        await_query(ingest.start_ingest(spark, topic, out, run))
    assert collect_sorted_rows(raw_table(spark, out).read(), "ip") == [
        ("fresh",),
        ("rotated",),
    ]


def test_kafka_options_and_record_conversion(spark):
    topic = KafkaTopic("broker:9092", options={"minPartitions": "64"})
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "web-logs",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert topic.sink_options()["topic"] == "web-logs"
    sent_at = parse_test_time("10:00").replace(tzinfo=timezone.utc)
    record = {"value": b"{}", "partition": 3, "offset": 7, "timestamp": sent_at}
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = topic.as_messages(frame(spark, [record], schema))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df) == [(3, 7, parse_test_time("10:00"), b"{}")]


def test_restart_reads_only_new_raw_files(spark, tmp_path, run, out):
    for time in ("10:00", "11:00"):
        raw_path = append_parquet_file(
            tmp_path / "raw", [make_raw_request(time), {}], RAW_SCHEMA
        )
        reports = await_queries(
            *ingest.start_raw_to_logs(spark, raw_path, out, f"{tmp_path}/junk", run)
        )
        assert reports[0].input_rows == 2
    assert collect_sorted_rows(logs_table(spark, out).read(), "timestamp") == [
        (parse_test_time("10:00"),),
        (parse_test_time("11:00"),),
    ]
    assert all_null_rows_table(spark, f"{tmp_path}/junk").read().count() == 2
    with pytest.raises(ValueError, match="streaming sink"):
        merge_logs(create_logs_df(spark, [request("12:00")]), out, "by hand")


def test_open_windows_survive_restart_and_closed_windows_drop_late_rows(
    spark, broker, run, out
):
    def deliver_and_aggregate(*times: str) -> tuple[int, list]:
        broker.deliver(*map(message, times))
        report = await_query(metrics.start_ip_features(spark, broker.topic, out, run))
        windows_df = ip_features_table(spark, out).read()
        return report.late_groups_dropped, collect_sorted_rows(
            windows_df, "window_start", "request_count"
        )

    assert deliver_and_aggregate("00:00:30", "00:05:59.999") == (0, [])
    assert deliver_and_aggregate("00:06", "00:04") == (
        0,
        [(parse_test_time("00:00"), 2)],
    )
    assert deliver_and_aggregate("00:03", "00:05:30") == (
        1,
        [(parse_test_time("00:00"), 2)],
    )
    assert deliver_and_aggregate("00:20") == (
        0,
        [(parse_test_time("00:00"), 2), (parse_test_time("00:05"), 3)],
    )


def test_max_clock_lead_stops_future_dated_events_advancing_watermark(
    spark, broker, run, out
):
    guarded_run = replace(run, max_clock_lead=timedelta(minutes=10))
    for times in (["10:00", "2099-01-01 00:00"], ["10:01", "10:30"]):
        broker.deliver(*map(message, times))
        await_query(metrics.start_ip_features(spark, broker.topic, out, guarded_run))
    windows_df = ip_features_table(spark, out).read()
    assert collect_sorted_rows(windows_df, "window_start", "request_count") == [
        (parse_test_time("10:00"), 2)
    ]


@pytest.mark.parametrize("minutes", [5, 11])
def test_streaming_windows_match_batch_for_pre_epoch_events(
    spark, broker, run, out, minutes
):
    times = ["0002-01-01 00:00", "1969-12-31 23:00", "09:00"]
    window_duration = timedelta(minutes=minutes)
    broker.deliver(*map(message, [*times, "10:00"]))
    await_query(
        metrics.start_ip_features(spark, broker.topic, out, run, window_duration)
    )
    expected_df = ip_features(
        create_logs_df(spark, map(request, times)), window_duration
    )
    assert collect_sorted_rows(
        ip_features_table(spark, out).read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_clock_guard_message_counts_reconcile(spark, broker, tmp_path, run, out):
    guarded_run = replace(run, max_clock_lead=timedelta(minutes=1))
    quarantine_path = f"{tmp_path}/early"
    future_messages = [message("2099-01-01 00:00"), message("2025-03-06 00:01:01")]
    for payloads in (
        [message("10:00"), future_messages[0], None, message("10:07")],
        [
            *map(message, ["10:01", "10:01", "10:06"]),
            future_messages[1],
            message("2025-03-06 00:01"),
        ],
    ):
        broker.deliver(*payloads)
        for expected_skipped in (1, 0):
            table_paths = (out, quarantine_path)
            queries = clock_guard.start_guarded_ip_features(
                spark, broker.topic, *table_paths, guarded_run
            )
            assert await_queries(*queries)[1].too_early_rows == expected_skipped
            delete_last_commit(f"{run.checkpoint}/quarantine")
    quarantined_rows = collect_sorted_rows(
        future_dated_messages_table(spark, quarantine_path).read(),
        "msg_offset",
        "value",
    )
    assert quarantined_rows == [(1, future_messages[0]), (7, future_messages[1])]
    window_rows = collect_sorted_rows(
        ip_features_table(spark, out).read(), "window_start", "request_count"
    )
    assert window_rows == [(parse_test_time("10:00"), 1), (parse_test_time("10:05"), 2)]
    messages_df = broker.topic.read(spark)
    reconciliation_df = clock_guard.account_for_messages(
        messages_df, out, quarantine_path, guarded_run.max_clock_lead
    )
    assert reconciliation_df.first().asDict() == {
        "messages": 9,
        "kept": 4,
        "quarantined": 2,
        "late": 2,
        "without_time": 1,
        "unaccounted": 0,
    }


def test_publishing_sends_each_new_row_once(spark, tmp_path, run, out):
    for time in ("10:00", "11:00"):
        logs_path = append_parquet_file(tmp_path / "logs", [request(time)], LOG_SCHEMA)
        await_query(ingest.start_publishing(spark, logs_path, JsonLinesTopic(out), run))
        delete_last_commit(run.checkpoint)
    published_df = parse_timestamped_events(JsonLinesTopic(out).read(spark))
    assert collect_sorted_rows(published_df, "timestamp") == [
        (parse_test_time("10:00"),),
        (parse_test_time("11:00"),),
    ]


def test_window_metrics_stream_from_partitioned_logs_table(spark, tmp_path, run, out):
    for time in ("2025-03-04 23:59", "10:00"):
        merge_logs(create_logs_df(spark, [request(time)]), f"{tmp_path}/logs", time)
        await_query(metrics.start_window_metrics(spark, f"{tmp_path}/logs", out, run))
    assert collect_sorted_rows(
        select_metric_columns(metrics_table(spark, out).read())
    ) == [(parse_test_time("2025-03-04 23:55"), parse_test_time("00:00"), "/", 1, 1.0)]


def test_streaming_metrics_report_is_empty_before_first_window_closes(
    spark, tmp_path, run, out
):
    logs_path = append_parquet_file(tmp_path / "logs", [request("10:00")], LOG_SCHEMA)
    await_query(metrics.start_window_metrics(spark, logs_path, out, run))
    assert (
        collect_sorted_rows(endpoint_report(spark, out, parse_test_time("11:00"))) == []
    )


def test_max_clock_lead_skips_rows_far_ahead_of_file_mtime(spark, tmp_path, run, out):
    rows = [request(time) for time in ("10:00", "10:10", "2999-01-01 00:00", None)]
    logs_path = append_parquet_file(tmp_path / "logs", rows, LOG_SCHEMA)
    guarded_run = replace(run, max_clock_lead=timedelta(minutes=10))
    await_query(metrics.start_window_metrics(spark, logs_path, out, guarded_run))
    assert collect_sorted_rows(
        metrics_table(spark, out).read(), "time_window.start"
    ) == [(parse_test_time("10:00"),)]


def deliver_and_replay(broker, run, start_job, *batches: list[bytes]) -> None:
    """Run a job on each batch of messages, then replay it to simulate a crash before commit."""
    for payloads in batches:
        broker.deliver(*payloads)
        await_query(start_job())
        delete_last_commit(run.checkpoint)
        await_query(start_job())


def test_upsert_accepts_late_events_and_is_idempotent_on_replay(
    spark, broker, run, out
):
    deliver_and_replay(
        broker,
        run,
        lambda: metrics.start_metrics_upsert(spark, broker.topic, out, run),
        [message("01:00"), message("23:00")],
        [message("01:01", response_time=3.0)],
    )
    metrics_df = select_metric_columns(metrics_table(spark, out).read())
    assert collect_sorted_rows(
        metrics_df, "window_start", "request_count", "avg_response_time"
    ) == [
        (parse_test_time("01:00"), 2, 2.0),
        (parse_test_time("23:00"), 1, 1.0),
    ]


def test_second_stream_into_same_metrics_table_is_not_treated_as_replay(
    spark, broker, run, out
):
    broker.deliver(message("01:00"))
    for name in ("first", "second"):
        await_query(
            metrics.start_metrics_upsert(spark, broker.topic, out, run.part(name))
        )
    assert collect_sorted_rows(metrics_table(spark, out).read(), "request_count") == [
        (2,)
    ]


def test_ingest_deduplicates_resent_events(spark, broker, run, out):
    resent_message = message("01:00", attempt=2).replace(
        b"01:00:00Z", b"06:30:00.000+05:30"
    )
    deliver_and_replay(
        broker,
        run,
        lambda: ingest.start_deduped_ingest(spark, broker.topic, out, run),
        [message("01:00"), message("01:00"), message("23:00")],
        [resent_message, message("00:30")],
    )
    ingested_rows = collect_sorted_rows(logs_table(spark, out).read(), "timestamp")
    assert ingested_rows == [
        (parse_test_time("00:30"),),
        (parse_test_time("01:00"),),
        (parse_test_time("23:00"),),
    ]


def test_ip_entering_top_n_retains_counts_from_earlier_batches(spark, broker, run, out):
    deliver_and_replay(
        broker,
        run,
        lambda: metrics.start_hourly_top_ips(spark, broker.topic, out, run, limit=2),
        [message("10:00", ip=ip) for ip in "aaabbbcc"] + [message("20:00", ip="d")],
        [message("10:59", ip=ip) for ip in "cc"],
    )
    assert collect_sorted_rows(top_ips_table(spark, out).read().drop("log_date")) == [
        (parse_test_time("10:00"), 1, "c", 4),
        (parse_test_time("10:00"), 2, "a", 3),
        (parse_test_time("20:00"), 1, "d", 1),
    ]


@pytest.mark.parametrize(
    "start_job",
    [
        ingest.start_deduped_ingest,
        metrics.start_metrics_upsert,
        metrics.start_hourly_top_ips,
    ],
)
def test_micro_batch_reads_stay_bounded_as_table_grows(
    spark, broker, run, out, monkeypatch, start_job
):
    original_read_partitions = Table.read_partitions
    read_stats = []

    def spy_read_partitions(table: Table, partitions: list) -> DataFrame:
        df = original_read_partitions(table, partitions)
        files = [urlparse(uri).path for uri in df.inputFiles()]
        read_stats.append(
            (len(files), sum(pq.read_metadata(file).num_rows for file in files))
        )
        return df

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    query = start_job(spark, broker.topic, out, replace(run, drain=False))
    try:
        for hour, minute in product(range(0, 20, 2), (0, 30)):
            broker.deliver(
                *(message(f"{hour:02}:{minute:02}", ip=ip, endpoint=ip) for ip in "abc")
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(read_stats) >= 20 and set(read_stats) == {(0, 0), (1, 3)}
    assert len(list(Path(out).parent.rglob("applied/[!.]*"))) <= 2


def test_each_message_is_routed_to_exactly_one_table(spark, broker, run, out):
    allowed_by_field = {"endpoint": "/", "user_agent": "agent/1"}
    allowlist = [
        {"field_name": name, "allowed_value": value}
        for name, value in allowed_by_field.items()
    ]
    allowlist = frame(spark, allowlist, "field_name string, allowed_value string")
    rules = ValueRules(allowlist, require_time=True)
    invalid_message = message("10:01", endpoint="/x")
    deliver_and_replay(
        broker,
        run,
        lambda: ingest.start_validation(spark, broker.topic, out, rules, run),
        [message("10:00"), invalid_message],
    )
    tables = validated_messages_tables(spark, out)
    assert collect_sorted_rows(tables.clean(), "msg_offset", "timestamp") == [
        (0, parse_test_time("10:00"))
    ]
    assert collect_sorted_rows(tables.quarantine(), "value", "violations") == [
        (invalid_message, "endpoint")
    ]


def test_restarted_detector_writes_no_duplicate_anomalies(spark, broker, run, out):
    with pytest.raises(ModelMissingError):
        detection.start_scoring(spark, broker.topic, None, out, run)
    deliver_and_replay(
        broker,
        run,
        lambda: detection.start_scoring(
            spark, broker.topic, AnomalyModel(((1, 1),)), out, run
        ),
        [message("10:00", response_time=9.0), message("10:06", response_time=8.0)],
        [message("10:30")],
    )
    anomalies = collect_sorted_rows(
        read_anomalies(spark, out), "window_start", "distance"
    )
    assert anomalies == [
        (parse_test_time("10:00"), 8.0),
        (parse_test_time("10:05"), 7.0),
    ]


def test_episode_spans_restarts_and_is_emitted_when_closed(spark, broker, run, out):
    def deliver_and_get_episodes(*payloads: bytes) -> list[tuple]:
        broker.deliver(*payloads)
        model = AnomalyModel(((1, 1),))
        await_query(detection.start_episodes(spark, broker.topic, model, out, run))
        return collect_sorted_rows(
            episodes_table(spark, out).read(), "episode_start", "window_count"
        )

    def make_slow_message(time: str) -> bytes:
        return message(time, ip="slow", response_time=9.0)

    assert (
        deliver_and_get_episodes(make_slow_message("10:00"), message("10:10:59.999"))
        == []
    )
    assert (
        deliver_and_get_episodes(
            make_slow_message("10:09"),
            make_slow_message("10:15"),
            message("10:15:59.999"),
        )
        == []
    )
    assert deliver_and_get_episodes(message("10:16")) == [(parse_test_time("10:00"), 2)]
    assert deliver_and_get_episodes(message("11:00")) == [
        (parse_test_time("10:00"), 2),
        (parse_test_time("10:15"), 1),
    ]


def test_running_detector_retrains_on_new_traffic_without_dropping_windows(
    spark, broker, tmp_path, out
):
    logs_path = append_parquet_file(tmp_path / "logs", [request("09:30")], LOG_SCHEMA)
    query = retraining.start_retraining_detector(
        spark,
        broker.topic,
        logs_path,
        f"{tmp_path}/model",
        out,
        StreamRun(f"{tmp_path}/checkpoint"),
        LookBack(parse_test_time("10:00"), hours=2),
        retrain_every=timedelta(hours=1),
        wait_for_refits=True,
    )
    try:
        for times in (["11:00", "11:10"], ["11:11", "13:00", "13:10"], ["13:20"]):
            broker.deliver(*(message(time, response_time=9.0) for time in times))
            query.processAllAvailable()
    finally:
        query.stop()
    scored_df = scored_windows_table(spark, out).read()
    assert collect_sorted_rows(
        scored_df, "window_start", "request_count", "model_version", "is_anomaly"
    ) == [
        (parse_test_time("11:00"), 1, 1, True),
        (parse_test_time("11:10"), 2, 2, False),
        (parse_test_time("13:00"), 1, 2, False),
        (parse_test_time("13:10"), 1, 3, False),
    ]
    model_store = ModelStore(spark, f"{tmp_path}/model")
    assert model_store.load(2).centres == ((1.0, 1.0), (1.0, 9.0))
    assert model_store.load(3).centres == ((1.0, 9.0), (2.0, 9.0))


def test_refit_does_not_block_window_scoring(spark, broker, tmp_path, out, monkeypatch):
    model_store = ModelStore(spark, f"{tmp_path}/model")
    model_store.save(AnomalyModel(((1, 1),), trained_until=parse_test_time("09:00")))
    save_allowed = Event()
    save_completed = Event()
    original_save = ModelStore.save

    def blocking_save(store: ModelStore, model: AnomalyModel) -> None:
        assert save_allowed.wait(120)
        original_save(store, model)
        save_completed.set()

    def deliver_and_get_model_versions(*times: str) -> list[int]:
        broker.deliver(*map(message, times))
        query.processAllAvailable()
        scored_df = scored_windows_table(spark, out).read()
        return [
            version
            for _, version in collect_sorted_rows(
                scored_df, "window_start", "model_version"
            )
        ]

    monkeypatch.setattr(ModelStore, "save", blocking_save)
    query = retraining.start_retraining_detector(
        spark,
        broker.topic,
        append_parquet_file(tmp_path / "logs", [], LOG_SCHEMA),
        f"{tmp_path}/model",
        out,
        StreamRun(f"{tmp_path}/checkpoint"),
        LookBack(parse_test_time("09:00")),
    )
    try:
        assert deliver_and_get_model_versions("11:00", "11:10") == [1]
        assert deliver_and_get_model_versions("11:20") == [1, 1]
        save_allowed.set()
        assert save_completed.wait(120)
        assert deliver_and_get_model_versions("11:30") == [1, 1, 2]
    finally:
        save_allowed.set()
        query.stop()


@pytest.fixture
def start_retraining(spark, broker, tmp_path, run, out):
    ModelStore(spark, f"{tmp_path}/model").save(
        AnomalyModel(((1, 1),), trained_until=parse_test_time("09:00"))
    )
    paths = (
        append_parquet_file(tmp_path / "logs", [], LOG_SCHEMA),
        f"{tmp_path}/model",
        out,
    )
    broker.deliver(message("11:00", response_time=9.0), message("11:10"))
    look_back = LookBack(parse_test_time("09:00"))
    return lambda: retraining.start_retraining_detector(
        spark, broker.topic, *paths, run, look_back
    )


def test_refit_failure_after_last_batch_is_propagated(start_retraining, monkeypatch):
    batches_completed = Event()

    def failing_fit(training_set: TrainingSet, k: int) -> None:
        assert batches_completed.wait(120)
        raise MemoryError

    monkeypatch.setattr(TrainingSet, "fit", failing_fit)
    query = start_retraining()
    query.processAllAvailable()
    batches_completed.set()
    with pytest.raises(MemoryError):
        await_query(query)


def test_replayed_batch_is_not_scored_by_model_trained_on_it(
    spark, start_retraining, tmp_path, run, out
):
    await_query(start_retraining())
    assert ModelStore(spark, f"{tmp_path}/model").versions() == [1, 2]
    delete_last_commit(run.checkpoint)
    await_query(start_retraining())
    scored_df = scored_windows_table(spark, out).read()
    assert collect_sorted_rows(scored_df, "model_version", "is_anomaly") == [(1, True)]


def test_pipeline_report_is_unchanged_after_replaying_any_stage(spark, broker, out):
    def run_pipeline() -> list[tuple]:
        return collect_sorted_rows(
            chain.catch_up_and_report(
                spark, broker.topic, out, LookBack(parse_test_time("12:00"))
            )
        )

    assert run_pipeline() == []
    broker.deliver(message("10:00"), message("11:00", response_time=3.0), None)
    assert run_pipeline() == [("/", 2, 2.0)]
    for stage in ("raw", "logs", "quarantine", "metrics"):
        delete_last_commit(f"{out}/checkpoints/{stage}")
        assert run_pipeline() == [("/", 2, 2.0)]
    broker.deliver(message("10:01", response_time=5.0))
    assert run_pipeline() == [("/", 3, 3.0)]
    assert all_null_rows_table(spark, f"{out}/quarantine").read().count() == 1
