"""Tests for look-back report edge cases and their Spark physical plans."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import count, lit, window

from accesslake.functions.times import utc_now
from accesslake.jobs import reports
from accesslake.jobs.logs import import_logs
from accesslake.jobs.metrics import build_metrics
from accesslake.operators.sessions import ip_sessions
from accesslake.operators.trends import outages
from accesslake.plans.reports import top_ips_per_endpoint
from accesslake.schema import LOG_SCHEMA
from tests.support import (
    append_parquet_file,
    parse_test_time,
    create_logs_df,
    physical_plan,
    request,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    rows = [
        request("2025-03-01 10:00", ip="old"),
        request("10:01:59.999999", ip="early"),
        request("10:02", ip="b", status_code=500, response_time=1.0),
        request("10:30", ip="b", status_code=None, response_time=2.0),
        request("10:31", ip="a", response_time=4.0),
        request("10:40", ip=None, response_time=9.0),
        request("11:02", ip="c", response_time=None),
        request("11:02:00.000001", ip="late"),
        request(None, ip="b"),
    ]
    import_logs(
        spark,
        append_parquet_file(lake_dir / "source", rows, LOG_SCHEMA),
        f"{lake_dir}/logs",
    )
    build_metrics(spark, f"{lake_dir}/logs", f"{lake_dir}/metrics")
    return lake_dir


def test_top_ips_uses_inclusive_bounds_and_breaks_ties_by_ip(spark, lake):
    top_ips_df = reports.top_ips_report(
        spark, f"{lake}/logs", 10, parse_test_time("11:02"), hours=1
    )
    assert collect_sorted_rows(top_ips_df) == [
        (1, "b", 2),
        (2, None, 1),
        (3, "a", 1),
        (4, "c", 1),
    ]


@pytest.mark.parametrize(
    ("limit", "hours", "rows"), [(2, 1, 2), (0, 1, 0), (-1, 1, 0), (5, -1, 0)]
)
def test_top_ips_handles_unvalidated_limit_and_hours(spark, lake, limit, hours, rows):
    assert (
        reports.top_ips_report(
            spark, f"{lake}/logs", limit, parse_test_time("11:02"), hours
        ).count()
        == rows
    )


def test_ip_report_counts_error_status_in_success_rate_but_not_ok_rate(spark, lake):
    report_df = reports.ip_report(
        spark, f"{lake}/logs", "b", parse_test_time("11:02"), hours=1
    )
    assert collect_sorted_rows(report_df) == [("b", 2, 1.5, 50.0, 0.0)]


def test_unknown_ip_has_zero_requests_and_null_rates(spark, lake):
    report_df = reports.ip_report(spark, f"{lake}/logs", " b", parse_test_time("11:02"))
    assert collect_sorted_rows(report_df) == [(" b", 0, None, None, None)]


def test_stddev_is_null_for_single_response_time(spark, lake):
    report_df = reports.response_time_report(
        spark, f"{lake}/logs", parse_test_time("10:31"), hours=0
    )
    assert collect_sorted_rows(report_df) == [(4.0, 4.0, 4.0, None)]


@pytest.mark.parametrize(("weighted", "mean"), [(False, 6.0), (True, 5.0)])
def test_endpoint_report_excludes_partially_covered_windows(
    spark, lake, weighted, mean
):
    report_df = reports.endpoint_report(
        spark, f"{lake}/metrics", parse_test_time("11:02"), 1, weighted
    )
    assert collect_sorted_rows(report_df) == [("/", 3, mean)]


def test_endpoint_report_accepts_alternate_window_column_name(spark, lake, tmp_path):
    metrics_df = spark.read.parquet(f"{lake}/metrics").withColumnRenamed(
        "time_window", "window"
    )
    metrics_df.drop("window_date").write.parquet(f"{tmp_path}/metrics")
    report_df = reports.endpoint_report(
        spark, f"{tmp_path}/metrics", parse_test_time("11:02"), 1
    )
    assert collect_sorted_rows(report_df) == [("/", 3, 6.0)]


def test_timezone_aware_timestamps_are_read_in_utc(spark, tmp_path):
    logs_df = spark.sql(
        "SELECT TIMESTAMP '2025-03-05 10:00:00Z' timestamp, 'a' ip, '/' endpoint"
    )
    metrics_df = logs_df.groupBy(window("timestamp", "5 minutes"), "endpoint").agg(
        count("*").alias("request_count"), lit(1.5).alias("avg_response_time")
    )
    logs_df.write.parquet(f"{tmp_path}/logs")
    metrics_df.write.parquet(f"{tmp_path}/metrics")
    top_ips_df = reports.top_ips_report(
        spark, f"{tmp_path}/logs", 10, parse_test_time("10:30"), hours=1
    )
    assert collect_sorted_rows(top_ips_df) == [(1, "a", 1)]
    report_df = reports.endpoint_report(
        spark, f"{tmp_path}/metrics", parse_test_time("10:30"), hours=1
    )
    assert collect_sorted_rows(report_df) == [("/", 1, 1.5)]


def test_look_back_lists_only_matching_date_partitions(spark, lake):
    report_df = reports.response_time_report(
        spark, f"{lake}/logs", parse_test_time("11:02")
    )
    assert {file.split("/")[-2] for file in report_df.inputFiles()} == {
        "log_date=2025-03-05"
    }


def test_reports_default_to_last_24_hours(spark, tmp_path):
    rows = [
        request(utc_now() - timedelta(hours=hours), ip=str(hours))
        for hours in (-1, 23, 25)
    ]
    report_df = reports.top_ips_report(
        spark, append_parquet_file(tmp_path, rows, LOG_SCHEMA)
    )
    assert collect_sorted_rows(report_df, "ip") == [("23",)]


def test_top_ips_prunes_columns_and_partitions_and_avoids_global_sort(spark, lake):
    plan = physical_plan(
        reports.top_ips_report(
            spark, f"{lake}/logs", 10, parse_test_time("11:02"), hours=1
        )
    )
    assert "ReadSchema: struct<timestamp:timestamp_ntz,ip:string>" in plan
    assert "GreaterThanOrEqual(timestamp,2025-03-05T10:02)" in plan
    assert (
        ">= 2025-03-05)" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    )
    assert "TakeOrderedAndProject" in plan


def test_endpoint_report_pushes_down_window_predicates(spark, lake):
    plan = physical_plan(
        reports.endpoint_report(spark, f"{lake}/metrics", parse_test_time("11:02"), 1)
    )
    assert "LessThanOrEqual(time_window.end,2025-03-05T11:02)" in plan
    assert "PartitionFilters: [isnotnull(window_date" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        top_ips_per_endpoint(spark, odd_dir)
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    times = ["2025-03-04 23:45", "00:15", "00:15", "00:45:00.000001"]
    sessions_df = ip_sessions(create_logs_df(spark, map(request, times)))
    assert collect_sorted_rows(
        sessions_df, "session_start", "session_end", "request_count"
    ) == [
        (parse_test_time(times[0]), parse_test_time("00:15"), 3),
        (parse_test_time(times[3]), parse_test_time(times[3]), 1),
    ]


def test_outage_spans_consecutive_failing_windows(spark):
    def make_window_requests(
        time: str, server_errors: int, client_errors: int
    ) -> list[dict]:
        return [request(time, status_code=503)] * server_errors + [
            request(time, status_code=404)
        ] * client_errors

    rows = (
        make_window_requests("10:00", 3, 9)
        + make_window_requests("10:05", 4, 0)
        + make_window_requests("10:10", 3, 10)
    )
    rows += make_window_requests("10:15", 3, 0) + make_window_requests("10:20", 2, 0)
    assert collect_sorted_rows(outages(create_logs_df(spark, rows))) == [
        ("/", parse_test_time("10:00"), parse_test_time("10:10"), 16, 7, 43.75),
        ("/", parse_test_time("10:15"), parse_test_time("10:20"), 3, 3, 100.0),
    ]
