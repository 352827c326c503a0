"""The eight pipeline reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from returnlens.operators import reports
from returnlens.sources.tables import read_returns
from tests.conftest import assert_same

CASES = [
    (reports.kpi_summary, reports.KPI_SUMMARY_SQL),
    (reports.category_analysis, reports.CATEGORY_ANALYSIS_SQL),
    (reports.region_analysis, reports.REGION_ANALYSIS_SQL),
    (reports.reason_analysis, reports.REASON_ANALYSIS_SQL),
    (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    (reports.sla_buckets, reports.SLA_BUCKETS_SQL),
    (reports.resolution_types, reports.RESOLUTION_TYPES_SQL),
    (reports.category_reason_heatmap, reports.CATEGORY_REASON_HEATMAP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(read_returns(spark, folder)), con, sql)


def test_reports_roll_up_from_preaggregate(spark, dataset):
    from returnlens.sources.report_files import build_reports

    folder, _ = dataset
    returns = read_returns(spark, folder)
    direct = build_reports(returns)
    rolled = build_reports(returns, reports.report_base(returns))
    for name, df in direct.items():
        assert rolled[name].columns == df.columns
        assert rolled[name].collect() == df.collect(), name


def test_preaggregate_rejects_other_sla_bounds(spark, dataset):
    folder, _ = dataset
    base = reports.report_base(read_returns(spark, folder))
    with pytest.raises(ValueError):
        reports.sla_buckets(base, (3, 6, 9))
