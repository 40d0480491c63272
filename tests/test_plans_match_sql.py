"""Compare each plan that has a SQL equivalent with that query's result in DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, query_duckdb, physical_plan
from tillstream.plans import (
    activity_sql,
    ingest_sql,
    invoices_sql,
    sales_sql,
    topics_sql,
    user_stats_sql,
    windows_sql,
)
from tillstream.plans.catalog import get_all_plans

PLANS = get_all_plans()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        topics_sql,
        windows_sql,
        user_stats_sql,
        activity_sql,
        invoices_sql,
        sales_sql,
    )
    for name in PLANS
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_shop_data(spark, shop_dir, monkeypatch, name):
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    expected = query_duckdb(shop_dir, SQL[name])
    assert expected.num_rows > 0
    result_df = PLANS[name](spark, shop_dir)
    assert_same_rows(result_df, expected)
    for plan in (*write_plans, physical_plan(result_df)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_cases_with_skew_handling(spark, odd_dir, as_if_huge, name):
    expected = query_duckdb(odd_dir, SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(PLANS[name](spark, odd_dir), expected)
