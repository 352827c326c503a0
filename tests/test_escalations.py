"""Escalations of unresolved returns, and state tables that do not grow with the stream's past."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from returnlens import jobs
from returnlens.sources.tables import read_feed
from returnlens.streaming import feed_stream
from tests.conftest import assert_same, data_dir, duck_for, rows_of


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_same_as_statement(spark, tables):
    folder = data_dir(tables)
    assert_same(jobs.feed_sla_escalations(spark, folder), duck_for(folder), feed_stream.FEED_ESCALATIONS_SQL, ordered=False)


def test_raised_once_in_time_and_across_a_stop(spark, monkeypatch):
    """Files arrive in order of time; the stream stops in between and goes on."""
    monkeypatch.setattr(feed_stream, "MERGED_BATCHES", 2)
    feed, source, work = read_feed(spark, data_dir("odd")), tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    cuts = sorted(r[0] for r in feed.select(F.unix_micros("received_at")).collect())
    edges = [0, *(cuts[len(cuts) * i // 5] for i in (2, 3, 4)), cuts[-1] + 1]
    time, raised = F.unix_micros("received_at"), 0
    for low, high in zip(edges, edges[1:]):
        feed.where((time >= low) & (time < high)).coalesce(1).write.mode("append").parquet(source)
        feed_stream.stream_escalations(spark, source, work, 1)
        now = sorted(rows_of(feed_stream.raised_escalations(spark, work).select("return_id", "escalated_at")))
        assert now == sorted(rows_of(feed_stream.final_escalations(spark, work).select("return_id", "escalated_at")))
        assert len(now) > raised
        raised = len(now)
    whole = tempfile.mkdtemp(prefix="work-")
    feed_stream.stream_escalations(spark, source, whole)
    assert sorted(rows_of(feed_stream.final_escalations(spark, whole)), key=repr) == sorted(rows_of(feed_stream.final_escalations(spark, work)), key=repr)


def test_final_step_reads_current_states_only(spark, monkeypatch):
    monkeypatch.setattr(feed_stream, "MERGED_BATCHES", 2)
    source, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="work-")
    feed = read_feed(spark, data_dir("odd"))
    feed.repartition(5).write.mode("append").parquet(source)
    feed_stream.stream_kpis(spark, source, work, 1)
    first = rows_of(feed_stream.final_kpis(spark, work))
    again = feed_stream.final_kpis(spark, work)
    assert rows_of(again) == first
    assert all("/states/upto=4/" in name for name in again.inputFiles())
    assert spark.read.parquet(f"{work}/states/upto=4").count() == feed.select("return_id").distinct().count()
