"""Tests for deduplication results, shuffle volume and file layout. All requests are synthetic."""

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from accesslake.jobs.logs import dedupe_logs
from accesslake.operators.joins import SORT_TASK_SETTING
from accesslake.operators.parsing import with_log_date
from accesslake.schema import LOG_FIELDS, LOG_SCHEMA
from accesslake.session import temporary_settings
from accesslake.sources.catalog import read_logs
from tests.support import (
    append_parquet_file,
    parse_test_time,
    create_logs_df,
    request,
    collect_sorted_rows,
)

# About 150 typical requests per task.
SMALL_SORT_TASK_CONF = {SORT_TASK_SETTING: "20000"}


def generate_requests(count: int, start: str = "00:00", **fields) -> list[dict]:
    return [
        request(parse_test_time(start) + timedelta(seconds=second), **fields)
        for second in range(count)
    ]


def count_shuffled_rows(spark, tmp_path: Path, rows: list[dict]) -> int:
    """Deduplicate `rows`, verify the output, and return shuffle records written by all stages."""
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with temporary_settings(spark, {SORT_TASK_SETTING: "500000"}):
            result = dedupe_logs(
                spark,
                append_parquet_file(tmp_path / "in", rows, LOG_SCHEMA),
                f"{job_group}/out",
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = Counter(tuple(row[name] for name in LOG_FIELDS) for row in rows)
    assert collect_sorted_rows(result.drop("log_date")) == sorted(
        (*key, n) for key, n in expected.items()
    )

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def collect_as_strings(df: DataFrame) -> list[tuple]:
    """Collect sorted rows with every column cast to string.

    Casting distinguishes -0.0 from 0.0, makes NaN equal to itself, and supports timestamps
    outside Python's datetime range.
    """
    return collect_sorted_rows(
        df.select([col(name).cast("string") for name in df.columns])
    )


def test_each_request_is_shuffled_once(spark, tmp_path):
    rows = generate_requests(40_000) + generate_requests(400)
    assert count_shuffled_rows(spark, tmp_path, rows) < 1.2 * len(rows)


@pytest.mark.parametrize("copies", [10_000, 80_000])
def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, tmp_path, copies):
    assert (
        count_shuffled_rows(
            spark, tmp_path, generate_requests(40_000) + generate_requests(1) * copies
        )
        < 1.2 * 40_000
    )


def test_heavily_duplicated_logs_are_aggregated_before_shuffle(spark, tmp_path):
    rows = generate_requests(4000) * 10
    assert count_shuffled_rows(spark, tmp_path, rows) < len(rows) / 3


@pytest.mark.parametrize(
    ("count", "path_length", "most_rows"),
    [(1000, 1, 200), (4000, 1, 200), (1000, 500, 50)],
)
def test_only_large_date_partitions_are_split_across_files(
    spark, tmp_path, count, path_length, most_rows
):
    fields = {"endpoint": "/" * path_length}
    null_timestamp_rows = [
        request(None, bytes_sent=size, **fields) for size in range(count)
    ]
    small_partition_rows = [
        row
        for day in range(1, 10)
        for row in generate_requests(40, f"2020-01-0{day} 00:00")
    ]
    source = append_parquet_file(
        tmp_path / "in",
        generate_requests(count, **fields) + null_timestamp_rows + small_partition_rows,
        LOG_SCHEMA,
    )
    with temporary_settings(spark, SMALL_SORT_TASK_CONF):
        dedupe_logs(spark, source, f"{tmp_path}/out")
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("out/*/part-*")
    ]
    assert (
        sum(rows_per_file) == 2 * count + len(small_partition_rows)
        and max(rows_per_file) <= most_rows
    )
    assert len(list(tmp_path.glob("out/log_date=2020-*/part-*"))) == 9


@pytest.mark.parametrize(
    ("copies", "others"),
    [(2, 500), (300, 500), (20, 0)],
    ids=["few", "hot", "mostly copies"],
)
def test_dedupe_matches_group_by_on_edge_cases(spark, tmp_path, copies, others):
    edge_case_rows = [
        {},
        *(request("10:00") | {name: None} for name in LOG_FIELDS),
        *(
            request("10:00", endpoint=path)
            for path in ("", " ", "/a", "/A", "\xe9", "e\u0301")
        ),
        *(
            request("10:00", response_time=latency)
            for latency in (-0.0, 0.0, math.nan, -math.nan)
        ),
        *(
            request("11:00", response_time=latency)
            for latency in (-0.0, math.inf, 5e-324)
        ),
        # These two rows cause a hash collision because the hash function skips nulls.
        request("10:00", ip="x", endpoint=None),
        request("10:00", ip=None, endpoint="x"),
        request("1969-12-31 23:59:59.999999"),
    ]
    source = append_parquet_file(
        tmp_path / "in", edge_case_rows * copies + generate_requests(others), LOG_SCHEMA
    )
    far_future = lit("+12025-03-05").cast("timestamp_ntz")
    create_logs_df(spark, edge_case_rows).withColumn(
        "timestamp", far_future
    ).write.parquet(source, "append")
    grouped = read_logs(spark, source).groupBy(*LOG_FIELDS)
    expected = with_log_date(grouped.agg(F.count("*").alias("copies")))

    with temporary_settings(spark, SMALL_SORT_TASK_CONF):
        result = dedupe_logs(spark, source, f"{tmp_path}/out")
        second_pass = dedupe_logs(spark, f"{tmp_path}/out", f"{tmp_path}/again")
    assert result.dtypes == expected.dtypes
    assert collect_as_strings(result) == collect_as_strings(expected)
    assert collect_as_strings(second_pass) == collect_as_strings(
        expected.withColumn("copies", lit(1))
    )


def test_empty_input_produces_empty_table(spark, tmp_path):
    result = dedupe_logs(
        spark, append_parquet_file(tmp_path / "in", [], LOG_SCHEMA), f"{tmp_path}/out"
    )
    assert result.columns == [*LOG_FIELDS, "copies", "log_date"] and result.isEmpty()
