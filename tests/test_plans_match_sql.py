"""Test that every plan with reference SQL matches the DuckDB result of that query."""

import pytest

from accesslake.plans import (
    anomalies,
    calls,
    quality,
    reports,
    streams,
    tables,
    traffic,
)
from tests.support import assert_same_table, physical_plan, run_sql

parametrize_plans = pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(plan, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in (anomalies, calls, quality, reports, streams, tables, traffic)
        for name, plan in vars(module).items()
        if callable(plan) and hasattr(module, f"{name.upper()}_SQL")
    ],
)


@parametrize_plans
def test_matches_sql_on_sample_tables(spark, sample_dir, plan, sql):
    result_df = plan(spark, sample_dir)
    assert_same_table(result_df.toArrow(), run_sql(sample_dir, sql))
    assert "CartesianProduct" not in physical_plan(result_df)
    assert "NestedLoopJoin" not in physical_plan(result_df)


@parametrize_plans
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, odd_dir, as_if_large, plan, sql
):
    expected = run_sql(odd_dir, sql)
    assert expected.num_rows > 0
    assert_same_table(plan(spark, odd_dir).toArrow(), expected)


@parametrize_plans
def test_matches_sql_on_empty_tables(spark, empty_dir, plan, sql):
    assert_same_table(plan(spark, empty_dir).toArrow(), run_sql(empty_dir, sql))
