"""End-to-end CLI tests covering argument parsing, output files and printed reports."""

from pathlib import Path

import pytest

from accesslake import cli
from accesslake.cli.commands import COMMANDS
from accesslake.schema import LOG_SCHEMA
from tests.support import (
    Broker,
    append_parquet_file,
    message,
    request,
    collect_sorted_rows,
)


@pytest.fixture
def accesslake(spark):
    return lambda command_line: cli.run(
        spark, cli.build_parser().parse_args(command_line.split())
    )


def test_pipeline_from_ingestion_to_reports(spark, accesslake, tmp_path, capsys):
    Broker(tmp_path / "topic").deliver(
        message("10:00"), message("10:20", response_time=3.0)
    )
    raw_arg, logs_arg, metrics_arg = (
        f"--{name}-path {tmp_path}/{name}" for name in ("raw", "logs", "metrics")
    )
    stream_args = f"--checkpoint {tmp_path}/checkpoint --start earliest --drain"
    accesslake(f"ingest --archive-path {tmp_path}/topic {raw_arg} {stream_args}")
    accesslake(f"build-logs {raw_arg} {logs_arg} --quarantine-path {tmp_path}/junk")
    accesslake(f"build-metrics {logs_arg} {metrics_arg} --length 1h")
    accesslake(
        f"endpoints {metrics_arg} --end 2025-03-05T12:00+01:00 --hours 1 --save {tmp_path}/out"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [("/", 2, 2.0)]
    accesslake(f"top-ips {logs_arg} --end 2025-03-05T11:00 --limit 5")
    assert "192.0.2.1" in capsys.readouterr().out


def test_overlapping_detector_runs_raise_one_alert(spark, accesslake, tmp_path):
    baseline_rows = [
        request("09:00", ip=str(host), response_time=host / 10) for host in range(9)
    ]
    slow_rows = [request(time, response_time=9.0) for time in ("10:00", "10:05")]
    logs_arg = "--logs-path " + append_parquet_file(
        tmp_path / "logs", baseline_rows + slow_rows, LOG_SCHEMA
    )
    model_arg = f"--model-path {tmp_path}/model"
    accesslake(f"train {logs_arg} {model_arg} --end 2025-03-05T09:30")
    for day in ("2025-03-06", "2025-03-07"):
        accesslake(
            f"detect {logs_arg} {model_arg} --output-path {tmp_path}/found --run-time {day}"
        )
    accesslake(
        f"episodes --anomalies-path {tmp_path}/found --save {tmp_path}/out --format json"
    )
    alerts = spark.read.json(f"{tmp_path}/out")
    assert collect_sorted_rows(alerts, "ip", "window_count") == [("192.0.2.1", 2)]


def test_missing_topic_source_raises_error(accesslake):
    with pytest.raises(ValueError, match="--brokers"):
        accesslake("census")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([command, "--help"])
    assert f"usage: accesslake {command}" in capsys.readouterr().out


def test_every_command_is_documented_with_its_function():
    jobs_doc = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    for command, function in COMMANDS.items():
        module = function.__module__.removeprefix("accesslake.")
        assert f"| `{command}` | `{module}.{function.__name__}` |" in jobs_doc


@pytest.mark.parametrize(
    "topic, packages", [("--brokers b:9092", 1), ("--lines-path lines", 0)]
)
def test_brokers_option_adds_kafka_connector_package(
    spark, monkeypatch, topic, packages
):
    session_settings = []
    monkeypatch.setattr(
        cli.app,
        "create_session",
        lambda name, settings: session_settings.append(settings),
    )
    monkeypatch.setattr(cli.app, "run", lambda session, arguments: None)
    cli.main(f"ingest {topic} --raw-path raw --checkpoint checkpoint".split())
    connector = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{spark.version}"
    assert (
        list(session_settings[0].items())
        == [("spark.jars.packages", connector)] * packages
    )
