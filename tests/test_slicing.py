"""Dashboard slicing: slices, cards, panels, heatmap table, cube and options."""

from __future__ import annotations

from returnlens.operators import reports, slicing
from returnlens.sources.tables import read_returns
from tests.conftest import assert_same, rows_of


def test_slice_returns_exact_match(spark, dataset):
    folder, con = dataset
    df = slicing.slice_returns(read_returns(spark, folder), category="Electronics", year=2025)
    assert_same(df, con, slicing.SLICE_RETURNS_SQL, ordered=False)


def test_slice_without_filters_is_whole_table(spark, dataset):
    folder, con = dataset
    r = read_returns(spark, folder)
    assert slicing.slice_returns(r).count() == con.execute("SELECT COUNT(*) FROM product_returns").fetchone()[0]


def test_kpi_cards(spark, dataset):
    folder, con = dataset
    df = slicing.kpi_cards(read_returns(spark, folder), category="Apparel", region="North", year=2024)
    assert_same(df, con, slicing.KPI_CARDS_SQL)


def test_kpi_cards_empty_slice(spark, dataset):
    folder, _ = dataset
    row = slicing.kpi_cards(read_returns(spark, folder), category="no such category").collect()[0]
    assert tuple(row) == (0, 0, 0.0, None, None)


def test_filter_panel_honours_only_own_dimension(spark, dataset):
    folder, _ = dataset
    r = read_returns(spark, folder)
    got = rows_of(slicing.filter_panel(r, category="Electronics", region="West", year=2025, reason="Changed Mind"))
    panels = {}
    for panel, label, count in got:
        panels.setdefault(panel, []).append((label, count))
    assert [lab for lab, _ in panels["category"]] == ["Electronics"]
    assert [lab for lab, _ in panels["region"]] == ["West"]
    assert [lab for lab, _ in panels["reason"]] == ["Changed Mind"]
    assert all(lab.startswith("2025-") for lab, _ in panels["monthly"])
    assert len(panels["sla"]) == reports.sla_buckets(r).count()
    assert len(panels["resolution"]) == reports.resolution_types(r).count()


def test_heatmap_detail(spark, dataset):
    folder, con = dataset
    df = slicing.heatmap_detail(read_returns(spark, folder), category="Electronics")
    assert_same(df, con, slicing.HEATMAP_DETAIL_SQL)


def test_slice_cube(spark, dataset):
    folder, con = dataset
    assert_same(slicing.slice_cube(read_returns(spark, folder)), con, slicing.SLICE_CUBE_SQL, ordered=False)


def test_slice_cube_lookup_equals_kpi_cards(spark, dataset):
    folder, _ = dataset
    r = read_returns(spark, folder)
    cube = slicing.slice_cube(r)
    look = cube.where("grouping_id = 5 AND category = 'Apparel' AND year = 2024").collect()[0]
    cards = slicing.kpi_cards(r, category="Apparel", year=2024).collect()[0]
    assert look.returns == cards.total_returns
    assert round(float(look.cost_sum)) == cards.total_cost


def test_filter_options(spark, dataset):
    folder, con = dataset
    assert_same(slicing.filter_options(read_returns(spark, folder)), con, slicing.FILTER_OPTIONS_SQL)
