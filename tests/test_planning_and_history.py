"""Closed months, reserves for returns to come, products returned together and drivers of cost."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from returnlens import jobs
from returnlens.operators import sales, standardise
from returnlens.plans import feed_history
from returnlens.schema import RETURNS_SCHEMA
from returnlens.sources.tables import read_category_profile, read_feed, read_returns
from tests.conftest import assert_same, data_dir, duck_for, rows_of


def test_closed_months(spark, dataset):
    folder, con = dataset
    assert_same(jobs.returns_month_close(spark, folder), con, feed_history.CLOSE_MONTHS_SQL)


def test_history_grows_by_new_records_only(spark):
    records = read_feed(spark, data_dir("odd"))
    cut = F.col("received_at") < F.lit("2025-01-01").cast("timestamp")
    folder = tempfile.mkdtemp(prefix="history-")
    early = rows_of(feed_history.close_months(feed_history.add_to_history(spark, folder, records.where(cut))))
    whole = feed_history.add_to_history(spark, folder, records)
    assert feed_history.latest_history(spark, folder)[0] == 1
    again = feed_history.add_to_history(spark, folder, records.where(~cut).union(records))
    assert feed_history.latest_history(spark, folder)[0] == 1
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(feed_history.state_history(records)), key=repr)
    assert rows_of(feed_history.close_months(whole))[:len(early)] == early
    assert rows_of(feed_history.close_months(whole.limit(0))) == []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("most_paired", [100, 2])
def test_products_returned_together(spark, tables, most_paired):
    folder = data_dir(tables)
    found = sales.products_returned_together(spark.read.parquet(f"{folder}/sales_lines.parquet"), read_returns(spark, folder), most_paired)
    assert_same(found, duck_for(folder), sales.PRODUCTS_RETURNED_TOGETHER_SQL, ordered=False)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_expected_returns(spark, tables):
    folder = data_dir(tables)
    expected = {r[0]: r[1:] for r in duck_for(folder).execute(sales.EXPECTED_RETURNS_RESERVE_SQL).fetchall()}
    found = {r[0]: r[1:] for r in rows_of(jobs.expected_returns_reserve(spark, folder))}
    assert found.keys() == expected.keys() and len(found) > 12
    for month, figures in expected.items():
        assert found[month] == pytest.approx(figures, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cost_change_drivers(spark, tables):
    folder = data_dir(tables)
    returns = standardise.standardise_labels(read_returns(spark, folder), read_category_profile(spark, folder))
    groups, totals = defaultdict(lambda: [0, 0, Fraction(0), Fraction(0)]), [0, 0]
    for *key, year, cost in rows_of(returns.where("return_cost IS NOT NULL AND year IN (2024, 2025)").select(
            "category", "region", "return_reason", "year", "return_cost")):
        groups[tuple(key)][year - 2024] += 1
        groups[tuple(key)][year - 2022] += Fraction(cost)
        totals[year - 2024] += 1
    cents = lambda x: float(Decimal(x.numerator * 10**6 // x.denominator if x >= 0 else -(-x.numerator * 10**6 // x.denominator)).scaleb(-6).quantize(Decimal("0.01"), ROUND_HALF_UP))
    expected = {}
    for key, (n0, n1, s0, s1) in groups.items():
        volume = (totals[1] - totals[0]) * s0 / totals[0] if n0 else Fraction(0)
        handling = s1 - n1 * s0 / n0 if n0 and n1 else Fraction(0)
        expected[key] = tuple(map(cents, (s1 - s0, volume, s1 - s0 - volume - handling, handling)))
    assert {r[:3]: r[3:] for r in rows_of(jobs.cost_change_drivers(spark, folder))} == expected


def test_reserve_groups_sales_in_tasks_of_equal_size(spark, monkeypatch):
    """More sales lines are grouped by more tasks, not by larger ones."""
    tasks = []
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(sales, "materialise", lambda df, folder: tasks.append(df.rdd.getNumPartitions()) or df)
    lines = spark.range(1_000).selectExpr("CAST(id AS STRING) AS order_id", "DATE'2024-01-05' AS order_date")
    returns = spark.createDataFrame([], RETURNS_SCHEMA)
    sales.expected_returns_reserve(lines, returns)
    assert max(tasks) == 100
