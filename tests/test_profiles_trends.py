"""Profiles and trends against their DuckDB statements."""

from __future__ import annotations

import pytest

from returnlens.operators import profiles, trends
from returnlens.sources.tables import read_customers, read_products, read_returns
from tests.conftest import assert_same

RETURNS_ONLY = [
    (profiles.reason_pareto_by_category, profiles.REASON_PARETO_BY_CATEGORY_SQL),
    (trends.monthly_category_growth, trends.MONTHLY_CATEGORY_GROWTH_SQL),
    (trends.daily_return_rolling, trends.DAILY_RETURN_ROLLING_SQL),
    (trends.region_month_sla_breach, trends.REGION_MONTH_SLA_BREACH_SQL),
    (trends.year_over_year_category, trends.YEAR_OVER_YEAR_CATEGORY_SQL),
]


@pytest.mark.parametrize("fn,sql", RETURNS_ONLY, ids=[c[0].__name__ for c in RETURNS_ONLY])
def test_matches_sql(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(read_returns(spark, folder)), con, sql)


def test_customer_profile(spark, dataset):
    folder, con = dataset
    df = profiles.customer_return_profile(read_customers(spark, folder), read_returns(spark, folder))
    assert_same(df, con, profiles.CUSTOMER_RETURN_PROFILE_SQL, ordered=False)


def test_product_profile(spark, dataset):
    folder, con = dataset
    df = profiles.product_return_profile(read_products(spark, folder), read_returns(spark, folder))
    assert_same(df, con, profiles.PRODUCT_RETURN_PROFILE_SQL, ordered=False)


def test_top_products_per_category(spark, dataset):
    folder, con = dataset
    df = profiles.top_products_per_category(read_returns(spark, folder), read_products(spark, folder))
    assert_same(df, con, profiles.TOP_PRODUCTS_PER_CATEGORY_SQL)


def test_pareto_by_category_ends_at_100(spark, dataset):
    folder, _ = dataset
    df = profiles.reason_pareto_by_category(read_returns(spark, folder))
    last = df.groupBy("category").agg({"cumulative_pct": "max"}).collect()
    assert all(r[1] == 100.0 for r in last)


def test_tier_reason_mix(spark, dataset):
    folder, con = dataset
    assert_same(profiles.tier_reason_mix(read_returns(spark, folder)), con, profiles.TIER_REASON_MIX_SQL)
