"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter
from datetime import date

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    make_dt_interval,
    rand,
    sqrt,
    when,
)

from accesslake.functions.times import time_literal
from accesslake.operators import sketches
from accesslake.plans import sql_parts as sql
from accesslake.plans import streams, traffic
from tests.support import parse_test_time, run_sql


def query_exact_results(data_dir: str, query: str, num_key_columns: int) -> dict:
    rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def assert_close_counts(actual: dict, expected: dict) -> None:
    """Assert that request counts match exactly and distinct IP counts are within tolerance.

    Both arguments map a key to (request count, distinct IP count).
    """
    assert actual.keys() == expected.keys() and actual
    for key, (request_count, distinct_ip_count) in expected.items():
        assert actual[key][0] == request_count
        assert abs(actual[key][1] - distinct_ip_count) <= max(
            1, 0.05 * distinct_ip_count
        )


def test_hourly_percentiles(spark, data_dir):
    query = """SELECT date_trunc('hour', timestamp), list(response_time) FROM access_logs
        WHERE timestamp IS NOT NULL AND response_time IS NOT NULL GROUP BY 1"""
    response_times_by_hour = query_exact_results(data_dir, query, 1)
    rows = traffic.approx_response_percentiles(spark, data_dir).collect()
    assert {row[:1] for row in rows} == response_times_by_hour.keys()
    for row in rows:
        response_times = np.array(response_times_by_hour[row[:1]][0])
        assert row.timed_requests == len(response_times)
        for quantile, estimate in zip((0.5, 0.95, 0.99), (row.p50, row.p95, row.p99)):
            assert (response_times < estimate).sum() <= (quantile + 0.002) * len(
                response_times
            ) + 1
            assert (response_times <= estimate).sum() >= (quantile - 0.002) * len(
                response_times
            ) - 1


def test_distinct_ips_per_look_back(spark, data_dir):
    query = """SELECT hours, endpoint, count(*), count(DISTINCT ip)
        FROM (SELECT *, unnest([1, 6, 24, 72]) AS hours FROM access_logs)
        WHERE timestamp >= TIMESTAMP '2025-03-06' - to_hours(hours)
            AND timestamp < TIMESTAMP '2025-03-06' GROUP BY 1, 2"""
    actual = {
        row[:2]: row[2:]
        for row in traffic.approx_distinct_ips(spark, data_dir).collect()
    }
    assert_close_counts(actual, query_exact_results(data_dir, query, 2))


def test_distinct_ips_per_closed_window(spark, data_dir):
    query = f"""SELECT {sql.WINDOW_START}, {sql.WINDOW_END} AS window_end, count(*),
        count(DISTINCT ip) FROM {sql.EVENTS} WHERE {sql.is_window_closed_sql(sql.EVENTS)} GROUP BY 1, 2"""
    rows = streams.stream_approx_distinct_ips(spark, data_dir).collect()
    assert_close_counts(
        {row[:2]: row[2:] for row in rows}, query_exact_results(data_dir, query, 2)
    )


def assert_heavy_hitters(rows: list, exact_counts: dict[tuple[date, str], int]) -> None:
    daily_totals = Counter()
    for (day, _), count in exact_counts.items():
        daily_totals[day] += count
    rows_by_key = {row[:2]: row for row in rows}
    heavy_hitter_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    }
    assert heavy_hitter_keys <= rows_by_key.keys()
    for key, row in rows_by_key.items():
        assert row.day_requests == daily_totals[row.log_date]
        assert exact_counts[key] >= 0.0025 * row.day_requests
        assert (
            abs(row.estimated_requests - exact_counts[key])
            <= 0.00125 * row.day_requests
        )


def test_heavy_hitter_ips(spark, data_dir):
    query = """SELECT CAST(timestamp AS DATE), ip, count(*) FROM access_logs
        WHERE timestamp IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2"""
    exact_counts = {
        key: count for key, (count,) in query_exact_results(data_dir, query, 2).items()
    }
    assert_heavy_hitters(
        traffic.approx_heavy_ips(spark, data_dir).collect(), exact_counts
    )


def test_sketch_size_and_error_stay_bounded_at_high_cardinality(spark):
    rand_col = rand(5)
    ip_col = when(rand_col < 0.3, floor(sqrt(rand_col) * 250)).otherwise(-col("id"))
    logs_df = spark.range(200_000).select(
        (
            time_literal(parse_test_time("00:00"))
            + make_dt_interval(secs=col("id") / 4)
        ).alias("timestamp"),
        ip_col.cast("string").alias("ip"),
        lit("/").alias("endpoint"),
    )
    exact_counts = {
        (date(2025, 3, 5), ip): count
        for ip, count in logs_df.groupBy("ip").count().collect()
    }
    assert_heavy_hitters(sketches.daily_heavy_ips(logs_df).collect(), exact_counts)

    hourly_sketches_df = sketches.hourly_ip_sketches(logs_df)
    assert hourly_sketches_df.agg(F.max(length("ip_sketch"))).first()[0] < 9000
    daily_row = sketches.distinct_ips_by_look_back(
        hourly_sketches_df, parse_test_time("2025-03-06 00:00"), [24]
    ).first()
    assert_close_counts({"/": daily_row[2:]}, {"/": (200_000, len(exact_counts))})
