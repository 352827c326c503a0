"""Returns against sales, cost trends, standard labels and the daily refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from returnlens import jobs
from returnlens.operators import feed, sales, standardise, trends
from returnlens.schema import RETURNS_COLUMNS
from returnlens.sources.tables import read_category_profile, read_customers, read_feed, read_products, read_returns
from tests.conftest import assert_same, data_dir, duck_for, rows_of

STATEMENTS = {
    "product_return_rate": sales.PRODUCT_RETURN_RATE_SQL,
    "returns_sales_check": sales.CHECK_AGAINST_SALES_SQL,
    "region_reason_cost_trend": trends.REGION_REASON_COST_TREND_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_same_as_statement(spark, tables, name):
    folder = data_dir(tables)
    assert_same(getattr(jobs, name)(spark, folder), duck_for(folder), STATEMENTS[name], ordered=False)


def test_sales_check_statuses(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "2025-01-05", 1)] * 2 + [("o2", 1, "p1", "2025-01-05", None)],
        "order_id string, line_no int, product_id string, order_date string, quantity int",
    ).withColumn("order_date", F.to_date("order_date"))
    returns = spark.createDataFrame(
        [("a", "o1", "p1", "2025-01-06"), ("b", "o1", "p1", "2025-01-04"), ("b", "o1", "p1", "2025-01-04"), ("c", "o1", "p2", "2025-01-06"),
         ("d", "o9", "p1", "2025-01-06"), ("e", "o2", "p1", "2025-01-06"), ("f", "o2", "p1", "2025-01-06")],
        "return_id string, order_id string, product_id string, return_date string",
    ).withColumn("return_date", F.to_date("return_date"))
    found = {r.return_id: r.status for r in sales.check_against_sales(returns, lines).collect()}
    assert found == {"a": "over_returned", "b": "before_order", "c": "other_product", "d": "no_sale", "e": "matched", "f": "matched"}


def test_standard_labels(spark):
    one = read_returns(spark, data_dir("sf0.001")).limit(1)
    categories = read_category_profile(spark, data_dir("sf0.001"))
    cases = {  # spelling variants made up for the test
        " changed MIND ": ("Changed Mind", None),
        "Arrived late - – two weeks - really ": ("Arrived Late", "two weeks - really"),
        "Changed Mind -": ("Changed Mind", None),
        "Changed Minds": ("Changed Minds", None),
        "": ("", None),
        None: (None, None),
    }
    rows = spark.createDataFrame([(k,) for k in cases], "reason string")
    returns = one.crossJoin(rows).withColumn("return_reason", F.col("reason")).drop("reason").withColumns(
        {"region": F.lit(" sOUTH"), "category": F.lit("ELECTRONICS "), "customer_tier": F.lit("Tin"), "resolution_type": F.lit(None).cast("string")})
    once = standardise.standardise_labels(returns, categories)
    assert sorted(rows_of(once.select("return_reason", "reason_note")), key=repr) == sorted(cases.values(), key=repr)
    assert rows_of(once.select("region", "category", "customer_tier", "resolution_type").distinct()) == [("South", "Electronics", "Tin", None)]
    again = standardise.standardise_labels(once, categories)
    assert sorted(rows_of(again.select(*RETURNS_COLUMNS)), key=repr) == sorted(rows_of(once.select(*RETURNS_COLUMNS)), key=repr)
    assert sorted(rows_of(standardise.unknown_labels(returns, categories))) == [
        ("customer_tier", "Tin", 6), ("return_reason", "", 1), ("return_reason", "Changed Minds", 1)]


def test_daily_refresh(spark):
    """Figures follow from merging the clean records only; every month of either table has a row."""
    folder = data_dir("odd")
    returns, products, customers = read_returns(spark, folder), read_products(spark, folder), read_customers(spark, folder)
    clean, _ = feed.split_feed(read_feed(spark, folder), products, customers)
    merged = feed.merge_feed(returns, clean, products, customers)
    expected = {}
    for side, table in enumerate((returns, merged)):
        for month, return_id, cost in rows_of(table.select(F.date_format("return_date", "yyyy-MM"), "return_id", "return_cost")):
            ids, costs = expected.setdefault(month, ([set(), set()], [0, 0]))
            ids[side].add(return_id)
            costs[side] += cost or 0
    found = {r[0]: r[1:] for r in rows_of(jobs.returns_daily_refresh(spark, folder))}
    assert found == {month: (*map(len, ids), *costs) for month, (ids, costs) in expected.items()}


def test_order_lines_are_grouped_after_the_shuffle(spark, capsys, monkeypatch):
    """Repeated lines are dropped in tasks whose number grows with the tables, not where the tables are read."""
    lines = spark.createDataFrame([(f"o{i % 50}", f"p{i % 7}") for i in range(400)], "order_id string, product_id string")
    stored = []
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(sales, "materialise", lambda df, folder: stored.append(df) or df)
    sales.products_returned_together(lines, lines)
    stored[0].explain()
    above, below = capsys.readouterr().out.rsplit("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "hashpartitioning(order_id" in below and ", 40)" in below
