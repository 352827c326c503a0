"""Root-cause analyses against their DuckDB statements."""

from __future__ import annotations

import pytest

from returnlens.operators import analysis
from returnlens.sources.tables import read_returns
from tests.conftest import assert_same

ANALYSES = [
    (analysis.reason_pareto, analysis.REASON_PARETO_SQL),
    (analysis.cost_heatmap_top, analysis.COST_HEATMAP_TOP_SQL),
    (analysis.seasonal_pattern, analysis.SEASONAL_PATTERN_SQL),
    (analysis.resolution_bottlenecks, analysis.RESOLUTION_BOTTLENECKS_SQL),
    (analysis.csat_by_resolution_days, analysis.CSAT_BY_RESOLUTION_DAYS_SQL),
    (analysis.repeat_returners, analysis.REPEAT_RETURNERS_SQL),
]


@pytest.mark.parametrize("fn,sql", ANALYSES, ids=[c[0].__name__ for c in ANALYSES])
def test_analysis_matches_sql(spark, dataset, fn, sql):
    folder, con = dataset
    assert_same(fn(read_returns(spark, folder)), con, sql)
