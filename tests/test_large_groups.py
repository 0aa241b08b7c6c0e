"""Test operators that distribute a large group across tasks against plain Python results."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id, when

from accesslake.functions.summaries import Moments, Sums
from accesslake.functions.times import EPOCH, MICROSECOND
from accesslake.operators import leaders
from accesslake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    SORT_TASK_SETTING,
    fan_out_join,
    fits_broadcast,
    lookup_join,
    null_safe_join,
    bloom_prefilter,
    split_hot_keys,
)
from accesslake.operators.ranges import (
    RANGE_COLUMNS,
    Ranges,
    aggregate_ranges,
    aggregate_ranges_by,
)
from accesslake.operators.ranking import exact_percentile, rank_distinct_values
from accesslake.operators.running import running_sum
from accesslake.operators.sessions import ip_sessions
from accesslake.operators.transitions import endpoint_transitions
from accesslake.plans.calls import ANSWER_TOP_IP_REQUESTS_SQL, answer_top_ip_requests
from accesslake.plans.traffic import ENDPOINT_TRANSITIONS_SQL, IP_SESSIONS_SQL
from accesslake.schema import CALL_SCHEMA
from accesslake.session import temporary_settings
from accesslake.sources.data_folder import DataFolder
from tests.support import (
    arrow_table,
    assert_same_table,
    parse_test_time,
    frame,
    create_logs_df,
    physical_plan,
    request,
    collect_sorted_rows,
    run_sql,
)

TICK = timedelta(seconds=1)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_running_sum_carries_across_slices(spark, as_if_large):
    rng = random.Random(1)
    group_sizes = {"hot": 900, None: 200, "one": 1}
    groups = {
        key: [rng.randint(-9, 999) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        {"key": key, "place": position, "value": value}
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    df = frame(spark, rows, "key string, place int, value long")
    sums = running_sum(df, ["key"], ["place"], col("value")).collect()
    assert len(sums) == len(rows)
    for row in sums:
        values = groups[row.key]
        assert (row.preceding, row.overall) == (sum(values[: row.place]), sum(values))


def test_exact_percentiles_for_hot_key_with_narrow_value_range(spark, as_if_large):
    values = [*np.random.default_rng(2).normal(30, 1e-6, 3000).tolist(), *[30.0] * 1500]
    df = frame(spark, [{"value": value} for value in values], "key int, value double")
    quantiles = [0, 0.01, 0.5, 0.95, 1]
    ranked_df = rank_distinct_values(df, ["key"], "value")
    actual = (
        ranked_df.groupBy("key")
        .agg(*(exact_percentile("value", p) for p in quantiles))
        .first()
    )
    assert actual[1:] == pytest.approx(np.quantile(values, quantiles), abs=1e-13)


def random_ranges_and_logs(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate ranges and logs at positive and negative epoch offsets of varied magnitude.

    Many log timestamps fall exactly on range boundaries.
    """
    rng = random.Random(seed)
    epoch_micros = [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 12)) for _ in range(60)
    ]
    epoch_micros += [seconds * 10**6 for seconds in (-16, 0, 15, 16, 256, 4096)]
    ips = ["hot"] * 12 + ["a", "b", "c", None]
    ranges = [
        {"ip": rng.choice(ips), "range_start": start, "range_end": end}
        for start, end in (
            [rng.choices(epoch_micros, k=2) for _ in range(150)]
            + [epoch_micros[:1] * 2]
        )
    ]
    logs = [
        request(
            EPOCH
            + (rng.choice(epoch_micros) + rng.choice([-1, 0, 0, 1])) * MICROSECOND,
            ip=rng.choice(ips),
            response_time=1e9 + rng.randrange(5),
        )
        for _ in range(600)
    ]
    return ranges, logs


def logs_in_range(call: dict, logs: list[dict]) -> list[dict]:
    start, end = (EPOCH + call[name] * MICROSECOND for name in RANGE_COLUMNS)
    return [row for row in logs if start <= row["timestamp"] <= end]


def test_range_variance_is_numerically_stable_with_large_mean(spark, either_size):
    calls, logs = random_ranges_and_logs(3)
    ranges = Ranges.of(
        frame(spark, calls, "ip string, range_start long, range_end long"), "ip"
    )
    moments_df = aggregate_ranges(
        create_logs_df(spark, logs), ranges, Moments("response_time"), TICK
    )
    actual = {row[:3]: row for row in moments_df.collect() if row.size}
    expected = {
        tuple(call.values()): values
        for call in calls
        if call["ip"]
        and (
            values := [
                r["response_time"]
                for r in logs_in_range(call, logs)
                if r["ip"] == call["ip"]
            ]
        )
    }
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        row = actual[key]
        assert (row.size, row.least, row.greatest) == (
            len(values),
            min(values),
            max(values),
        )
        assert row.deviation / row.size == pytest.approx(
            statistics.pvariance(values), abs=1e-5
        )


def test_aggregates_ranges_by_group(spark, either_size):
    calls, logs = random_ranges_and_logs(4)
    ranges = Ranges.of(frame(spark, calls, "range_start long, range_end long"))
    counts_df = aggregate_ranges_by(
        create_logs_df(spark, logs), ranges, Sums(n=F.count("*")), "ip", TICK
    )
    expected = {
        (call["range_start"], call["range_end"], ip): count
        for call in calls
        for ip, count in Counter(row["ip"] for row in logs_in_range(call, logs)).items()
    }
    assert {tuple(row[:3]): row.n for row in counts_df.collect()} == expected


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    df = frame(spark, [{"key": "a"}, {"key": None}, {"key": "b"}], "key string")
    small_df = frame(spark, [{"key": None, "note": "x"}], "key string, note string")
    large_df = small_df.withColumn("note", repeat("note", 5000))
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(small_df) and not fits_broadcast(large_df)
        assert "BroadcastHashJoin" in physical_plan(lookup_join(df, small_df, ["key"]))
        assert "SortMergeJoin" in physical_plan(lookup_join(df, large_df, ["key"]))
        assert collect_sorted_rows(lookup_join(df, large_df, ["key"]), "key") == [
            (None,)
        ]
        assert collect_sorted_rows(bloom_prefilter(df, small_df, ["key"])) == [(None,)]


def test_fan_out_join_distributes_single_key_across_tasks(spark, either_size):
    left_df = spark.range(400, numPartitions=1).withColumn("key", col("id") * 0)
    right_df = spark.range(50).select(
        col("id").alias("partner"), (col("id") * 0).alias("key")
    )
    joined_df = fan_out_join(left_df, right_df, ["key"], "id").withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in joined_df.collect())
    assert rows_per_task.total() == 400 * 50
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 10)
    filtered_df = bloom_prefilter(spark.range(1_000_000), keys_df, ["id"])
    is_match = col("id") % 10 == 0
    true_positives, false_positives = filtered_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 100_000
    assert false_positives < 1000


def test_split_hot_keys_isolates_all_hot_key_rows(spark):
    keys = [None] * 30 + ["a"] * 6 + ["b"] * 5 + [f"c{i:02d}" for i in range(59)]
    df = frame(spark, [{"key": key} for key in keys], "key string")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        hot_df, remaining_df = split_hot_keys(df, "key")
    assert [
        key
        for (key,) in collect_sorted_rows(hot_df) + collect_sorted_rows(remaining_df)
    ] == keys
    assert hot_df.count() == 36


@pytest.mark.parametrize("tasks", [1, 50])
def test_sessions_are_independent_of_hot_key_selection(spark, odd_dir, tasks):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        sessions_df = ip_sessions(DataFolder(spark, odd_dir).logs())
    assert_same_table(sessions_df.toArrow(), run_sql(odd_dir, IP_SESSIONS_SQL))


@pytest.mark.parametrize("tasks", [1, 50])
def test_transitions_are_independent_of_hot_key_selection(spark, odd_dir, tasks):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        transitions_df = endpoint_transitions(DataFolder(spark, odd_dir).logs())
    assert_same_table(
        transitions_df.toArrow(), run_sql(odd_dir, ENDPOINT_TRANSITIONS_SQL)
    )


SMALL_SORT_TASK_CONF = {"spark.sql.shuffle.partitions": "1", SORT_TASK_SETTING: "20000"}


def create_visitor_logs_df(spark, num_visitors: int, path: str = "/") -> DataFrame:
    """Create logs where each visitor requests `path` then `/basket`, plus 10% more from a crawler."""
    rows = [
        request(time, ip=f"2001:db8::{visitor_id:x}", endpoint=endpoint)
        for visitor_id in range(num_visitors)
        for time, endpoint in (("10:00", path), ("10:01", "/basket"))
    ]
    return create_logs_df(
        spark, rows + [request("10:00", endpoint="/feed")] * (num_visitors // 5)
    ).coalesce(1)


@pytest.mark.parametrize(
    ("count", "path_length", "most_visitors"),
    [(500, 1, 150), (2000, 1, 150), (500, 500, 50)],
)
def test_session_task_size_stays_bounded_as_input_grows(
    spark, count, path_length, most_visitors
):
    with temporary_settings(spark, SMALL_SORT_TASK_CONF):
        sessions_df = ip_sessions(
            create_visitor_logs_df(spark, count, "/" * path_length)
        )
        rows = sessions_df.select(spark_partition_id(), "request_count").collect()
    assert Counter(request_count for _, request_count in rows) == {
        2: count,
        count // 5: 1,
    }
    visitors_per_task = Counter(
        task for task, request_count in rows if request_count == 2
    )
    assert max(visitors_per_task.values()) <= most_visitors
    (crawler_task,) = (task for task, request_count in rows if request_count > 2)
    assert crawler_task not in visitors_per_task


def test_transition_task_count_scales_with_input_size(spark):
    sc, max_stage_tasks = spark.sparkContext, {}
    for count in (500, 2000):
        job_group = f"transitions of {count} visitors"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            with temporary_settings(spark, SMALL_SORT_TASK_CONF):
                transitions = collect_sorted_rows(
                    endpoint_transitions(create_visitor_logs_df(spark, count))
                )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert [row[:4] for row in transitions] == [
            ("/", "/basket", count, count),
            ("/basket", None, count, count),
            ("/feed", None, 1, 1),
            ("/feed", "/feed", count // 5 - 1, 1),
        ]
        tracker = sc.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        max_stage_tasks[count] = max(stage.numTasks for stage in stages if stage)
    assert max_stage_tasks[2000] >= 3 * max_stage_tasks[500]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_distributes_hot_keys_across_tasks(spark, as_if_large, how):
    skewed_key = when(col("id") % 3 == 1, 7).when(col("id") % 3 == 2, col("id"))
    df = spark.range(3000).withColumn("key", skewed_key)
    lookup_rows = [{"key": key, "note": 1} for key in (None, 7, *range(8, 99))]
    lookup_df = frame(spark, lookup_rows, "key int, note int")
    joined_df = lookup_join(df, lookup_df, ["key"], how).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(joined_df.drop("task")) == collect_sorted_rows(
        null_safe_join(df, lookup_df, ["key"], how)
    )
    assert len(set(collect_sorted_rows(joined_df.filter("key = 7"), "task"))) >= 6


def test_candidate_pruning_preserves_top_ips(spark, data_dir, either_size):
    top_ips_df = answer_top_ip_requests(spark, data_dir)
    assert_same_table(
        top_ips_df.toArrow(), run_sql(data_dir, ANSWER_TOP_IP_REQUESTS_SQL)
    )


def test_top_ips_match_sql_for_many_distinct_request_times(spark, sample_dir, tmp_path):
    rng = random.Random(5)
    calls = [
        {
            "request_id": request_id,
            "requested_at": parse_test_time("23:00") - rng.uniform(0, 260_000) * TICK,
            "route": "top-ips",
            "look_back_hours": rng.choice([0, 1, 2, 6, 24, 72, 10**6]),
            "row_limit": rng.choice([1, 3, 10, 40]),
        }
        for request_id in range(1500)
    ]
    pq.write_table(
        arrow_table(calls, CALL_SCHEMA), tmp_path / "metric_requests.parquet"
    )
    (tmp_path / "access_logs.parquet").symlink_to(f"{sample_dir}/access_logs.parquet")
    top_ips_df = answer_top_ip_requests(spark, str(tmp_path))
    assert_same_table(
        top_ips_df.toArrow(), run_sql(str(tmp_path), ANSWER_TOP_IP_REQUESTS_SQL)
    )


@pytest.mark.parametrize("ranges", [3, 1001])
def test_range_counts_include_only_candidate_ips(spark, ranges):
    micros_per_day = 86_400 * 10**6
    frequent_ip_logs = [
        request(EPOCH + step * 600 * TICK, ip="steady") for step in range(288)
    ]
    one_off_ip_logs = [
        request(EPOCH + step * 300 * TICK, ip=str(step)) for step in range(500)
    ]
    calls_df = spark.range(ranges).select(
        (col("id") * 60_000_001).alias("range_start"),
        (col("id") * 60_000_001 + micros_per_day).alias("range_end"),
        lit(1).alias("row_limit"),
    )
    counts_df = leaders.count_top_ip_candidates(
        create_logs_df(spark, frequent_ip_logs + one_off_ip_logs), calls_df, 1
    )
    assert collect_sorted_rows(counts_df.groupBy("ip").count()) == [("steady", ranges)]
