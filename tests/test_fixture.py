"""Hand-sized fixture whose values sit on both sides of every threshold, and
its defect variants (empty input, repeated rows, orphans, bad scores, nulls).

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from returnlens.operators import analysis, kpis, prepare, quality, reports, slicing
from returnlens.schema import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA

PRODUCTS = [
    ("PROD-0001", "Electronics Item 1", "Electronics", Decimal("200.01")),
    ("PROD-0002", "Electronics Item 2", "Electronics", Decimal("200.00")),
    ("PROD-0003", "Apparel Item 3", "Apparel", Decimal("65.00")),
    ("PROD-0004", "Books & Media Item 4", "Books & Media", Decimal("5.00")),
    ("PROD-0005", "Beauty Item 5", "Beauty", Decimal("40.00")),
]
CUSTOMERS = [
    ("CUST-00001", "Customer 1", "South", "Platinum"),
    ("CUST-00002", "Customer 2", "North", "Gold"),
    ("CUST-00003", "Customer 3", "Central", "Silver"),
    ("CUST-00004", "Customer 4", "South", "Bronze"),
    ("CUST-00005", "Customer 5", "West", "Bronze"),
]
RAW = [
    ("RET-000001", "ORD-0000001", "CUST-00001", "PROD-0001", "Defective / Damaged", "Refund", "2024-01-01", 2, "38.40", 2),
    ("RET-000002", "ORD-0000001", "CUST-00001", "PROD-0002", "Defective / Damaged", "Refund", "2024-02-28", 3, "38.41", 1),
    ("RET-000003", "ORD-0000002", "CUST-00001", "PROD-0001", "Item Not as Described", "Exchange", "2024-03-31", 5, "40.00", 3),
    ("RET-000004", "ORD-0000003", "CUST-00001", "PROD-0003", "Sizing / Fit Issue", "Exchange", "2024-04-01", 6, "7.02", 4),
    ("RET-000005", "ORD-0000004", "CUST-00002", "PROD-0003", "Item Not as Described", "Store Credit", "2024-06-30", 7, "7.00", 3),
    ("RET-000006", "ORD-0000005", "CUST-00002", "PROD-0003", "Changed Mind", "Refund", "2024-12-31", 8, "6.50", 5),
    ("RET-000007", "ORD-0000005", "CUST-00002", "PROD-0004", "Arrived Late", "Rejected", "2025-01-01", 10, "2.50", 2),
    ("RET-000008", "ORD-0000006", "CUST-00003", "PROD-0004", "Arrived Late", "Refund", "2025-03-15", 11, "2.51", 1),
    ("RET-000009", "ORD-0000007", "CUST-00003", "PROD-0002", "Wrong Item Sent", "Refund", "2025-07-01", 15, "36.00", 2),
    ("RET-000010", "ORD-0000008", "CUST-00003", "PROD-0004", "Gift / Unwanted", "Store Credit", "2025-12-31", 16, "2.50", 3),
    ("RET-000011", "ORD-0000009", "CUST-00004", "PROD-0003", "Duplicate Order", "Refund", "2025-10-01", 1, "7.00", 4),
    ("RET-000012", "ORD-0000010", "CUST-00004", "PROD-0003", "Sizing / Fit Issue", "Exchange", "2025-10-01", 0, "7.03", 3),
]
RAW_SCHEMA = (
    "return_id string, order_id string, customer_id string, product_id string, return_reason string, "
    "resolution_type string, return_date date, resolution_days int, return_cost decimal(10,2), "
    "customer_satisfaction smallint"
)


def _raw_rows(rows):
    return [(*r[:6], dt.date.fromisoformat(r[6]), r[7], Decimal(r[8]) if r[8] is not None else None, r[9])
            for r in rows]


@pytest.fixture(scope="module")
def dims(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA), spark.createDataFrame(CUSTOMERS, CUSTOMERS_SCHEMA)


def _returns(spark, dims, rows=RAW):
    products, customers = dims
    raw = spark.createDataFrame(_raw_rows(rows), RAW_SCHEMA)
    return prepare.enrich_returns(raw, products, customers)


@pytest.fixture(scope="module")
def fact(spark, dims):
    return _returns(spark, dims)


def test_kpi_summary(fact):
    assert tuple(reports.kpi_summary(fact).collect()[0]) == (
        12, 10, 120.0, 194.87, 16.24, 7.0, 2.75, dt.date(2024, 1, 1), dt.date(2025, 12, 31))


def test_sla_edges(fact):
    assert [r.return_count for r in reports.sla_buckets(fact).collect()] == [3, 2, 4, 3]
    assert [r.return_count for r in kpis.resolution_sla(fact).collect()] == [3, 2, 4, 3]


def test_high_value_threshold_is_strict(fact):
    rows = kpis.high_value_returns(fact).collect()
    assert len(rows) == 2 and all(r.return_count == 1 for r in rows)


def test_top_products_tie_break(fact, dims):
    got = [(r.product_id, r.total_returns) for r in kpis.top_returned_products(fact, dims[0]).collect()]
    assert got == [("PROD-0003", 5), ("PROD-0004", 3), ("PROD-0001", 2), ("PROD-0002", 2)]


def test_pareto_rows_frame_with_ties(fact):
    got = [r.cumulative_pct for r in analysis.reason_pareto(fact).collect()]
    assert got == [16.67, 33.33, 50.0, 66.67, 75.0, 83.33, 91.67, 100.0]


def test_heatmap_top_rounds_up(fact):
    assert tuple(analysis.cost_heatmap_top(fact).collect()[0]) == (
        "Electronics", "Defective / Damaged", 2, 76.81, 38.41, 1.5)


def test_bottleneck_delay_threshold(fact):
    assert sum(r.delayed_count for r in analysis.resolution_bottlenecks(fact).collect()) == 5


def test_csat_by_days_cutoff(fact):
    assert analysis.csat_by_resolution_days(fact).count() == 11


def test_repeat_returners_threshold(fact):
    assert [r.customer_id for r in analysis.repeat_returners(fact).collect()] == ["CUST-00001"]


def test_calendar_edges(fact):
    got = {r.return_id: (r.resolution_date, r.year) for r in fact.collect()}
    assert got["RET-000002"][0] == dt.date(2024, 3, 2)
    assert got["RET-000010"] == (dt.date(2026, 1, 16), 2025)


def _audit(fact, dims):
    rows = quality.constraint_audit(
        {"product_returns": fact, "product_catalog": dims[0], "customer_accounts": dims[1]}).collect()
    return {(r.table_name, r.rule, r.column_name): r.violations for r in rows}


def test_clean_fixture_passes_audit(fact, dims):
    assert all(v == 0 for v in _audit(fact, dims).values())


def test_repeated_row(fact, dims):
    doubled = fact.unionByName(fact.limit(1))
    assert _audit(doubled, dims)[("product_returns", "primary_key", "return_id")] == 1
    assert reports.kpi_summary(doubled).collect()[0].total_returns == 12
    assert sum(r.total_returns for r in reports.category_analysis(doubled).collect()) == 13


def test_orphan_product(spark, dims):
    rows = [RAW[0][:3] + ("PROD-9999",) + RAW[0][4:]] + RAW[1:]
    products, customers = dims
    raw = spark.createDataFrame(_raw_rows(rows), RAW_SCHEMA)
    fact = prepare.enrich_returns(raw, products, customers, keep_unmatched=True)
    assert _audit(fact, dims)[("product_returns", "foreign_key", "product_id")] == 1
    assert sum(r.total_returns for r in kpis.top_returned_products(fact, products).collect()) == 11
    assert sum(r.total_returns for r in reports.category_analysis(fact).collect()) == 12


def test_bad_scores_and_null_days(fact, dims):
    odd = fact.withColumn(
        "customer_satisfaction",
        F.when(F.col("return_id") == "RET-000001", F.lit(0)).when(F.col("return_id") == "RET-000002", F.lit(6))
        .otherwise(F.col("customer_satisfaction")).cast("smallint"),
    ).withColumn(
        "resolution_days", F.when(F.col("return_id") == "RET-000003", None).otherwise(F.col("resolution_days"))
    )
    audit = _audit(odd, dims)
    assert audit[("product_returns", "range", "customer_satisfaction")] == 2
    assert audit[("product_returns", "not_null", "resolution_days")] == 1
    assert reports.sla_buckets(odd).collect()[-1].return_count == 4
    assert analysis.csat_by_resolution_days(odd).agg(F.sum("return_count")).collect()[0][0] == 10


def test_unknown_tier_sorts_first(fact):
    odd = fact.withColumn("customer_tier", F.when(F.col("customer_id") == "CUST-00003", "Diamond")
                          .otherwise(F.col("customer_tier")))
    assert kpis.customer_tier_analysis(odd).collect()[0].customer_tier == "Diamond"


def test_heatmap_bands(spark):
    cells = [("A", "r", 2.29, "20000.00"), ("B", "r", 2.30, "20000.01"), ("C", "r", 2.79, "50000.00"),
             ("D", "r", 2.80, "50000.01")]
    rows = []
    for i, (cat, reason, csat, cost) in enumerate(cells):
        # One row per cell with the cell's cost; CSAT scores 2 and 3 mixed to hit the mean exactly.
        n = 100
        low = round((3 - csat) * n)
        for j in range(n):
            rows.append((f"R{i}-{j}", cat, reason, Decimal(cost) if j == 0 else Decimal("0.00"), 2 if j < low else 3))
    df = spark.createDataFrame(rows, "return_id string, category string, return_reason string, "
                                     "return_cost decimal(10,2), customer_satisfaction smallint")
    got = {r.category: (r.csat_risk, r.cost_band) for r in slicing.heatmap_detail(df).collect()}
    assert got == {"A": ("high", "low"), "B": ("med", "med"), "C": ("med", "med"), "D": ("low", "high")}
