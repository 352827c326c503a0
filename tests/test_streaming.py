"""Streaming jobs over the feed: results equal the batch computation when the
feed arrives in several files, out of order, and across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from returnlens.functions.dates import utc_date
from returnlens.operators import feed as feed_ops
from returnlens.sources.tables import read_feed, read_products
from returnlens.streaming import feed_stream as fs
from tests.conftest import data_dir, rows_of


def feed_glob(folder: str) -> str:
    """The feed table as a glob, which matches a file as well as a folder."""
    return os.path.join(folder, "return_feed.parque[t]")


def _feed_pieces(spark, folder: str, pieces: int) -> list[str]:
    """The feed split by arrival time into ``pieces`` single-file Parquet pieces."""
    stage = tempfile.mkdtemp(prefix="feed-stage-")
    ranked = read_feed(spark, folder).withColumn("_piece", F.ntile(pieces).over(Window.orderBy("received_at")))
    files = []
    for i in range(1, pieces + 1):
        out = os.path.join(stage, f"piece{i}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(out)
        files += [os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    return files


@pytest.fixture(scope="module")
def streamed(spark):
    """Run all four streams: later pieces first, a stop, the rest, and an idle restart."""
    folder = data_dir("sf0.01")
    files = _feed_pieces(spark, folder, 4)
    src = tempfile.mkdtemp(prefix="feed-src-")
    works = {k: tempfile.mkdtemp(prefix=f"feed-{k}-") for k in ("kpi", "cat", "day", "spike")}
    catalog = read_products(spark, folder)

    def add(indices):
        for i in indices:
            os.link(files[i], os.path.join(src, f"piece{i}.parquet"))

    def run_all():
        fs.stream_kpis(spark, src, works["kpi"], files_per_trigger=1)
        fs.stream_category_cost(spark, src, works["cat"], files_per_trigger=1)
        fs.stream_daily_arrivals(spark, src, works["day"], files_per_trigger=1)
        fs.stream_return_spikes(spark, src, works["spike"], files_per_trigger=1)

    add([3, 2])
    run_all()
    add([0, 1])
    run_all()
    run_all()
    return folder, works, catalog


def test_kpis_equal_batch(spark, streamed):
    folder, works, _ = streamed
    cur = feed_ops.latest_state(read_feed(spark, folder))
    exp = cur.agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("resolution_type").isNull()).alias("open_returns"),
        F.sum("return_cost").cast("double").alias("total_cost"),
    ).collect()[0]
    got = fs.final_kpis(spark, works["kpi"]).collect()[0]
    assert (got.returns, got.open_returns, got.closed_returns) == (
        exp.returns, exp.open_returns, exp.returns - exp.open_returns)
    assert abs(got.total_cost - exp.total_cost) < 1e-6


def test_category_cost_equals_batch(spark, streamed):
    folder, works, catalog = streamed
    cur = feed_ops.latest_state(read_feed(spark, folder)).join(
        catalog.select("product_id", "category"), "product_id", "left")
    exp = {r[0]: (r[1], r[2]) for r in cur.groupBy("category").agg(
        F.count(F.lit(1)), F.count("resolution_type")).collect()}
    got = {r.category: (r.returns, r.closed_returns) for r in fs.final_category_cost(spark, works["cat"], read_products(spark, folder)).collect()}
    assert got == exp


def test_daily_arrivals_equal_batch(spark, streamed):
    folder, works, _ = streamed
    f = read_feed(spark, folder)
    exp = rows_of(
        f.groupBy(utc_date("received_at").alias("arrival_date"))
        .agg(F.count(F.lit(1)), F.countDistinct("return_id"), F.count_if(feed_ops.lag_days() > 30))
        .orderBy("arrival_date")
    )
    assert rows_of(fs.final_daily_arrivals(spark, works["day"])) == exp


def test_spikes_equal_batch_and_alerts_not_repeated(spark, streamed):
    folder, works, _ = streamed
    batch = rows_of(fs.spikes_from(fs._spike_partial(read_feed(spark, folder))))
    assert rows_of(fs.final_return_spikes(spark, works["spike"])) == batch
    emitted = rows_of(fs.emitted_alerts(spark, works["spike"]))
    edge = read_feed(spark, folder).agg(F.max(utc_date("received_at"))).collect()[0][0]
    completed = [r for r in batch if (edge - r[0]).days > 1]
    assert emitted == completed
    assert len(emitted) > 0


def test_kpis_with_rocksdb_state_store(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        folder = data_dir("sf0.001")
        work = tempfile.mkdtemp(prefix="feed-rocks-")
        fs.stream_kpis(spark, feed_glob(folder), work)
        got = fs.final_kpis(spark, work).collect()[0]
        assert got.returns == read_feed(spark, folder).select("return_id").distinct().count()
    finally:
        spark.conf.set(key, before)


def test_streams_on_odd_tables_match_sql(spark):
    from tests.conftest import assert_same, duck_for

    folder = data_dir("odd")
    con = duck_for(folder)
    works = {k: tempfile.mkdtemp(prefix=f"feed-odd-{k}-") for k in ("kpi", "cat", "day", "spike")}
    fs.stream_kpis(spark, feed_glob(folder), works["kpi"])
    fs.stream_category_cost(spark, feed_glob(folder), works["cat"])
    fs.stream_daily_arrivals(spark, feed_glob(folder), works["day"])
    fs.stream_return_spikes(spark, feed_glob(folder), works["spike"])
    assert_same(fs.final_kpis(spark, works["kpi"]), con, fs.FEED_STREAM_KPIS_SQL)
    assert_same(fs.final_category_cost(spark, works["cat"], read_products(spark, folder)), con, fs.FEED_CATEGORY_COST_STREAM_SQL)
    assert_same(fs.final_daily_arrivals(spark, works["day"]), con, fs.FEED_DAILY_ARRIVALS_SQL)
    assert_same(fs.final_return_spikes(spark, works["spike"]), con, fs.FEED_RETURN_SPIKES_SQL)


def test_jobs_read_the_feed_as_one_file_or_as_part_files(spark):
    from returnlens import jobs

    one, parts = data_dir("sf0.001"), tempfile.mkdtemp(prefix="feed-parts-")
    read_feed(spark, one).repartition(3).write.parquet(os.path.join(parts, "return_feed.parquet"))
    read_products(spark, one).write.parquet(os.path.join(parts, "product_catalog.parquet"))
    for job in (jobs.feed_stream_kpis, jobs.feed_daily_arrivals, jobs.feed_return_spikes, jobs.feed_category_cost_stream):
        got = rows_of(job(spark, parts))
        assert got and got == rows_of(job(spark, one))
