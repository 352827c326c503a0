"""The standalone KPI queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from returnlens.operators import kpis
from returnlens.sources.tables import read_products, read_returns
from tests.conftest import assert_same

CASES = [
    (kpis.return_rate, kpis.RETURN_RATE_SQL),
    (kpis.category_share, kpis.CATEGORY_SHARE_SQL),
    (kpis.region_cost, kpis.REGION_COST_SQL),
    (kpis.resolution_sla, kpis.RESOLUTION_SLA_SQL),
    (kpis.reason_csat, kpis.REASON_CSAT_SQL),
    (kpis.monthly_volume_cost, kpis.MONTHLY_VOLUME_COST_SQL),
    (kpis.resolution_effectiveness, kpis.RESOLUTION_EFFECTIVENESS_SQL),
    (kpis.high_value_returns, kpis.HIGH_VALUE_RETURNS_SQL),
    (kpis.customer_tier_analysis, kpis.CUSTOMER_TIER_ANALYSIS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_matches_sql(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(read_returns(spark, folder)), con, sql)


def test_top_returned_products(spark, dataset):
    folder, con = dataset
    df = kpis.top_returned_products(read_returns(spark, folder), read_products(spark, folder))
    assert_same(df, con, kpis.TOP_RETURNED_PRODUCTS_SQL)

