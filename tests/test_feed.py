"""Feed operators: current state, enrichment, merge, lateness, backlog, validation."""

from __future__ import annotations

from returnlens.operators import feed, prepare
from returnlens.sources.tables import (
    read_category_profile,
    read_customers,
    read_feed,
    read_products,
    read_returns,
)
from tests.conftest import assert_same


def test_latest_state(spark, dataset):
    folder, con = dataset
    assert_same(feed.latest_state(read_feed(spark, folder)), con, feed.FEED_LATEST_STATE_SQL, ordered=False)


def test_enrich(spark, dataset):
    folder, con = dataset
    raw = read_feed(spark, folder).drop("received_at")
    df = prepare.enrich_returns(raw, read_products(spark, folder), read_customers(spark, folder))
    assert_same(df, con, feed.RETURNS_ENRICH_SQL, ordered=False)


def test_merge(spark, dataset):
    folder, con = dataset
    args = (read_returns(spark, folder), read_feed(spark, folder), read_products(spark, folder),
            read_customers(spark, folder))
    merged = feed.merge_feed(*args)
    assert_same(merged, con, feed.RETURNS_FEED_MERGE_SQL, ordered=False)


def test_merge_is_idempotent(spark, dataset):
    folder, _ = dataset
    f, p, c = read_feed(spark, folder), read_products(spark, folder), read_customers(spark, folder)
    once = feed.merge_feed(read_returns(spark, folder), f, p, c)
    twice = feed.merge_feed(once, f, p, c)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_late_arrivals(spark, dataset):
    folder, con = dataset
    assert_same(feed.late_arrivals(read_feed(spark, folder)), con, feed.FEED_LATE_ARRIVALS_SQL)


def test_open_backlog(spark, dataset):
    folder, con = dataset
    assert_same(feed.open_backlog(read_feed(spark, folder)), con, feed.FEED_OPEN_BACKLOG_SQL, ordered=False)


def test_feed_quarantine(spark, dataset):
    folder, con = dataset
    df = feed.feed_quarantine(read_feed(spark, folder), read_products(spark, folder), read_customers(spark, folder))
    assert_same(df, con, feed.FEED_QUARANTINE_SQL, ordered=False)


def test_split_feed_passes_only_clean_records(spark, dataset):
    folder, _ = dataset
    f = read_feed(spark, folder)
    p, c = read_products(spark, folder), read_customers(spark, folder)
    clean, held = feed.split_feed(f, p, c)
    assert feed.feed_quarantine(clean, p, c).count() == 0
    failing = feed.flag_feed(f, p, c).where("size(_failed) > 0").count()
    assert clean.count() + failing == f.count()
    assert feed.broken_feed_rules(held).count() == feed.feed_quarantine(f, p, c).count()


def test_cost_estimate(spark, dataset):
    folder, con = dataset
    df = prepare.estimate_return_cost(read_returns(spark, folder), read_category_profile(spark, folder))
    assert_same(df, con, prepare.RETURN_COST_ESTIMATE_SQL, ordered=False)


def test_observed_resolution_times(spark, dataset):
    folder, con = dataset
    df = feed.observed_resolution_times(read_feed(spark, folder))
    assert_same(df, con, feed.OBSERVED_RESOLUTION_TIMES_SQL, ordered=False)
