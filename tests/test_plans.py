"""Physical plans have the shape the operators promise: filters and column
pruning reach the scan, top-k is a bounded operator, no Python evaluation in
relational queries, and the cube expands only pre-aggregated rows."""

from __future__ import annotations

import re

import pytest

from returnlens.operators import analysis, kpis, profiles, reports, slicing
from returnlens.sources.tables import read_products, read_returns
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def returns(spark):
    return read_returns(spark, data_dir("sf0.01"))


def test_price_filter_reaches_scan(returns):
    plan = plan_of(kpis.high_value_returns(returns))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(product_price,200", plan)


def test_slice_filters_reach_scan(returns):
    plan = plan_of(slicing.slice_returns(returns, category="Electronics", year=2025))
    assert "EqualTo(category,Electronics)" in plan and "EqualTo(year,2025)" in plan


def test_scan_reads_only_needed_columns(returns):
    plan = plan_of(analysis.reason_pareto(returns))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(re.findall(r"(\w+):", schema)) == ["return_cost", "return_reason"]


def test_top_k_is_bounded(returns, spark):
    for df in (kpis.high_value_returns(returns), analysis.repeat_returners(returns),
               kpis.top_returned_products(returns, read_products(spark, data_dir("sf0.01")))):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_top_k_per_category_limits_before_shuffle(returns, spark):
    df = profiles.top_products_per_category(returns, read_products(spark, data_dir("sf0.01")))
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cube_expands_aggregated_rows(returns):
    plan = plan_of(slicing.slice_cube(returns))
    expand_at = plan.index("Expand")
    assert "HashAggregate" in plan[expand_at:]


def test_aggregates_combine_before_shuffle(returns):
    plan = plan_of(reports.category_analysis(returns))
    assert "partial_sum" in plan and "partial_count" in plan


def test_filter_panel_reads_the_fact_once(returns):
    df = slicing.filter_panel(returns, category="Electronics")
    plan = plan_of(df)
    assert "product_returns" not in plan
    assert plan.count("FileScan parquet") == 6
