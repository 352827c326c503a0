"""Strict CSV reading, held-back records, the CSV reporting job, stored slices and sales rates."""

from __future__ import annotations

import os
import tempfile

import pytest

from returnlens import jobs
from returnlens.operators import feed, graph, sales, slicing
from returnlens.plans.workspace import run_folder
from returnlens.sources.tables import read_customers, read_feed, read_products, read_returns
from tests.conftest import assert_same, data_dir, duck_for, rows_of


def _edit(path: str, change) -> None:
    """Corrupt the CSV file on purpose; its checksum file no longer applies."""
    name = next(f for f in os.listdir(path) if f.endswith(".csv"))
    lines = open(os.path.join(path, name), encoding="utf-8").read().split("\n")
    with open(os.path.join(path, "changed.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(change(lines)))


def _swap_header(lines):
    return [lines[0].replace("category", "x").replace("region", "category").replace("x", "region", 1), *lines[1:]]


def _replace(column: int, value: str):
    def change(lines):
        fields = lines[1].split(",")
        fields[column] = value
        return [lines[0], ",".join(fields)]
    return change


def test_report_from_csv_equals_report_from_tables(spark):
    folder = data_dir("sf0.001")
    assert rows_of(jobs.returns_report_from_csv(spark, folder)) == rows_of(jobs.returns_report_run(spark, folder))


def test_held_records_can_be_merged_later(spark):
    folder = data_dir("odd")
    records = read_feed(spark, folder)
    clean, held = feed.split_feed(records, read_products(spark, folder), read_customers(spark, folder))
    both = clean.unionByName(held.drop("rules"))
    assert held.count() > 0
    assert sorted(rows_of(both), key=repr) == sorted(rows_of(records), key=repr)


def test_long_chain_is_one_group(spark):
    """2,000 customers, each sharing an order with the next, with shuffled ids."""
    name = lambda i: f"c{i * 7919 % 2000:04d}"
    returns = spark.createDataFrame(
        [(f"o{i}", name(j)) for i in range(1999) for j in (i, i + 1)] + [("p", "z1"), ("p", "z2"), ("q", "z3")], "order_id string, customer_id string")
    groups = graph.shared_order_customer_groups(returns).groupBy("group_id", "group_size").count()
    assert sorted(rows_of(groups)) == [("c0000", 2000, 2000), ("z1", 2, 2)]


def test_components_without_edges(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")
    assert rows_of(graph.connected_components(edges, run_folder(spark, "no-edges"))) == []


def test_stored_slices_equal_cards(spark, dataset):
    folder, _ = dataset
    returns = read_returns(spark, folder)
    slices = [("Electronics", None, 2025, None), (None, "South", None, "Changed Mind"), (None, None, None, None), ("Apparel", "Nowhere", None, None)]
    found = {r[:4]: r[4:] for r in rows_of(slicing.lookup_slices(slicing.slice_cube(returns), slices + slices[:1]))}
    assert len(found) == 4
    for chosen in slices:
        assert found[chosen] == rows_of(slicing.kpi_cards(returns, *chosen))[0]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_true_return_rate(spark, name):
    folder = data_dir(name)
    df = sales.true_return_rate(spark.read.parquet(os.path.join(folder, "sales_lines.parquet")), read_returns(spark, folder))
    assert_same(df, duck_for(folder), sales.TRUE_RETURN_RATE_SQL)
