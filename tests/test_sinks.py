"""Sources and sinks: CSV round trip, partitioned store, report folders,
dashboard bundle, the reporting job, the versioned feed merge and ad-hoc SQL."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from returnlens.operators import feed, slicing
from returnlens.plans import merge_job
from returnlens.schema import RETURNS_COLUMNS, RETURNS_SCHEMA
from returnlens.sources import report_files, store
from returnlens.sources.sql import CATEGORY_CATALOG_SQL, run_sql
from returnlens.sources.tables import read_base_tables, read_customers, read_feed, read_products, read_returns
from tests.conftest import data_dir


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="returnlens-sink-")


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _odd_returns(spark):
    """Made-up rows with awkward text: commas, quotes, edge spaces, non-ASCII, empty strings and nulls."""
    base = dict(
        return_id="RET-1", order_id="ORD-1", customer_id="CUST-1", product_id="PROD-1", category="Apparel",
        region="North", return_reason="Changed Mind", resolution_type="Refund",
        return_date=dt.date(2024, 2, 29), resolution_date=dt.date(2024, 3, 2), resolution_days=2,
        product_price=Decimal("12.50"), return_cost=Decimal("2.50"), customer_satisfaction=3,
        customer_tier="Gold", quarter="Q1", month="2024-02", year=2024,
    )
    rows = [
        base,
        {**base, "return_id": "RET-2", "category": " Apparel ", "return_reason": 'Said "too small", returned'},
        {**base, "return_id": "RET-3", "region": "Süd-Öst", "customer_tier": "", "return_cost": None},
        {**base, "return_id": "RET-4", "resolution_days": None, "resolution_date": None, "region": None},
        base,
    ]
    return spark.createDataFrame([tuple(r[c] for c in RETURNS_COLUMNS) for r in rows], RETURNS_SCHEMA)


def test_partitioned_store_round_trip_and_pruning(spark):
    tables = read_base_tables(spark, data_dir("odd"))
    paths = store.write_tables(tables, _fresh())
    back = store.read_stored_returns(spark, paths["product_returns"])
    assert back.schema == RETURNS_SCHEMA
    assert _same_rows(back, tables["product_returns"])
    filtered = back.where((F.col("year") == 2025) & (F.col("month") == "2025-03"))
    expected = tables["product_returns"].where((F.col("year") == 2025) & (F.col("month") == "2025-03"))
    assert _same_rows(filtered, expected)
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-03" in plan
    assert os.path.isdir(os.path.join(paths["product_returns"], "year=2025", "month=2025-03"))


def test_report_folders_have_headers_and_order(spark):
    returns = read_returns(spark, data_dir("sf0.01"))
    built = report_files.build_reports(returns)
    out = _fresh()
    counts = dict(tuple(r) for r in report_files.write_reports(spark, built, out).collect())
    assert list(counts) == list(report_files.REPORT_BUILDERS)
    for name, df in built.items():
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(files) == 1
        lines = open(os.path.join(out, name, files[0]), encoding="utf-8").read().splitlines()
        assert lines[0] == ",".join(df.columns)
        assert len(lines) - 1 == counts[name] == df.count()
    heat = open(os.path.join(out, "category_reason_heatmap",
                             [f for f in os.listdir(os.path.join(out, "category_reason_heatmap"))
                              if f.endswith(".csv")][0]), encoding="utf-8").read().splitlines()[1:]
    costs = [float(line.rsplit(",", 2)[1]) for line in heat if line.rsplit(",", 2)[1]]
    assert costs == sorted(costs, reverse=True)
    assert not re.search(r"\d[eE][+-]?\d", "\n".join(heat))


def test_bundle_is_ordered_json(spark):
    returns = read_returns(spark, data_dir("sf0.01"))
    built = report_files.build_reports(returns)
    row = report_files.dashboard_bundle(built, "2026-01-01T00:00:00+00:00").collect()[0]
    doc = json.loads(row.bundle)
    assert list(doc) == ["generated_at", "summary", "by_category", "by_region", "by_reason", "monthly", "sla",
                         "resolution", "heatmap", "recommendations"]
    assert doc["generated_at"] == "2026-01-01T00:00:00+00:00"
    assert doc["summary"]["total_returns"] == built["kpi_summary"].collect()[0].total_returns
    assert [r["category"] for r in doc["by_category"]] == [r.category for r in built["category_analysis"].collect()]
    assert len(doc["heatmap"]) == min(20, built["category_reason_heatmap"].count())
    assert [r["month"] for r in doc["monthly"]] == sorted(r["month"] for r in doc["monthly"])
    assert all("avg_csat" in r for r in doc["by_region"])


def test_merge_store_versions_and_resume(spark):
    folder = data_dir("odd")
    returns, f = read_returns(spark, folder), read_feed(spark, folder)
    p, c = read_products(spark, folder), read_customers(spark, folder)
    store_dir = _fresh()
    assert merge_job.current_version(spark, store_dir) == -1
    assert merge_job.write_version(spark, store_dir, returns) == 0
    assert merge_job.apply_feed(spark, store_dir, f, p, c) == 1
    once = merge_job.read_current(spark, store_dir)
    assert _same_rows(once, feed.merge_feed(returns, f, p, c))
    # A run stopped after writing data but before committing leaves version 1 current.
    store.write_returns_partitioned(returns.limit(5), merge_job.version_path(store_dir, 2))
    assert merge_job.current_version(spark, store_dir) == 1
    assert merge_job.apply_feed(spark, store_dir, f, p, c) == 2
    assert _same_rows(merge_job.read_current(spark, store_dir), once)


def test_ingest_holds_back_bad_records(spark):
    folder = data_dir("odd")
    p, c = read_products(spark, folder), read_customers(spark, folder)
    store_dir, quarantine = _fresh(), os.path.join(_fresh(), "quarantine")
    merge_job.write_version(spark, store_dir, read_returns(spark, folder))
    merge_job.ingest_feed(spark, store_dir, quarantine, read_feed(spark, folder), p, c)
    held = spark.read.parquet(quarantine)
    assert held.count() > 0
    clean, _ = feed.split_feed(read_feed(spark, folder), p, c)
    assert _same_rows(merge_job.read_current(spark, store_dir),
                      feed.merge_feed(read_returns(spark, folder), clean, p, c))


def test_run_sql(spark):
    tables = read_base_tables(spark, data_dir("sf0.01"))
    df = run_sql(spark, tables, CATEGORY_CATALOG_SQL)
    assert df.agg(F.sum("returns")).collect()[0][0] == tables["product_returns"].count()


def test_heatmap_export(spark):
    returns = read_returns(spark, data_dir("sf0.01"))
    path = report_files.export_heatmap_csv(returns, _fresh(), dt.date(2026, 3, 1), category="Electronics")
    assert path.endswith("returns_export_2026-03-01")
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    lines = open(os.path.join(path, part), encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(report_files.EXPORT_HEADERS)
    detail = slicing.heatmap_detail(returns, category="Electronics").collect()
    assert len(lines) - 1 == len(detail)
    for line, row in zip(lines[1:], detail):
        fields = line.split(",")
        assert fields[0] == row.category and int(fields[2]) == row.cnt
        assert fields[3] == f"{Decimal(str(row.total_cost)):.2f}" and fields[4] == f"{Decimal(str(row.avg_cost)):.2f}"


def test_store_spreads_large_months_over_files(spark):
    returns = read_returns(spark, data_dir("sf0.01"))
    path = os.path.join(_fresh(), "returns")
    store.write_returns_partitioned(returns, path, rows_per_file=500)
    per_month = {(r.year, r.month): r["count"] for r in returns.groupBy("year", "month").count().collect()}
    many = 0
    for (year, month), n in per_month.items():
        folder = os.path.join(path, f"year={year}", f"month={month}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert 1 <= len(files) <= -(-n // 500)
        many += len(files) > 1
    assert many > 0
    assert _same_rows(store.read_stored_returns(spark, path), returns)


def test_store_adopts_table_without_copying(spark):
    folder = data_dir("sf0.01")
    returns, f = read_returns(spark, folder), read_feed(spark, folder)
    p, c = read_products(spark, folder), read_customers(spark, folder)
    store_dir = _fresh()
    source = os.path.join(folder, "product_returns.parquet")
    assert merge_job.adopt_table(spark, store_dir, source) == 0
    assert not os.path.exists(merge_job.version_path(store_dir, 0))
    assert merge_job.apply_feed(spark, store_dir, f, p, c) == 1
    assert _same_rows(merge_job.read_current(spark, store_dir), feed.merge_feed(returns, f, p, c))
    with pytest.raises(Exception):
        merge_job.adopt_table(spark, store_dir, os.path.join(_fresh(), "missing"))


def test_merge_leaves_other_rows_where_they_are(spark):
    """Rows that the feed doesn't replace are neither shuffled nor sorted: each file holds them in the order of the old one."""
    folder, store_dir, source = data_dir("sf0.001"), _fresh(), f"{_fresh()}/returns"
    read_returns(spark, folder).dropDuplicates(["return_id"]).orderBy("return_id").coalesce(1).write.parquet(source)
    merge_job.adopt_table(spark, store_dir, source)
    merge_job.apply_feed(spark, store_dir, read_feed(spark, folder), read_products(spark, folder), read_customers(spark, folder))
    new = {row[0] for row in read_feed(spark, folder).select("return_id").collect()}
    merged = merge_job.read_current(spark, store_dir).select("return_id", F.input_file_name(), "_metadata.row_index").collect()
    files = {}
    for return_id, file, _ in sorted(merged, key=lambda row: row[1:]):
        files.setdefault(file, []).extend([return_id] * (return_id not in new))
    assert sum(map(len, files.values())) > 100
    assert all(ids == sorted(ids) for ids in files.values())
