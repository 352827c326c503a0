"""Join strategies: the broadcast and the shuffle path give the same result."""

from __future__ import annotations

from pyspark.sql import functions as F

from returnlens.plans.joins import broadcast_if_small, flag_keys, flag_unmatched, join_counted, split_by_keys, unmatched_keys
from returnlens.sources.tables import read_customers, read_products, read_returns
from tests.conftest import data_dir, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_unmatched_same_on_both_paths(spark):
    folder = data_dir("odd")
    returns, products = read_returns(spark, folder), read_products(spark, folder)
    small = flag_unmatched(returns, "product_id", products, "_orphan")
    large = flag_unmatched(returns, "product_id", products, "_orphan", max_broadcast_keys=0)
    assert "BroadcastHashJoin" in _plan(small)
    assert sorted(rows_of(small), key=repr) == sorted(rows_of(large), key=repr)
    expected = returns.join(products.select("product_id"), "product_id", "left_anti").count()
    assert small.where("_orphan").count() == expected


def test_flag_keys_marks_exactly_the_keys(spark):
    folder = data_dir("sf0.01")
    returns = read_returns(spark, folder)
    repeated = returns.groupBy("return_id").count().where("count > 1")
    for limit in (1_000_000, 0):
        flagged = flag_keys(returns, "return_id", repeated, "_dup", max_broadcast_keys=limit)
        assert flagged.count() == returns.count()
        got = flagged.where("_dup").select("return_id").distinct().count()
        assert got == repeated.count()


def test_unmatched_keys_are_distinct_and_non_null(spark):
    folder = data_dir("odd")
    keys = unmatched_keys(read_returns(spark, folder), "customer_id", read_customers(spark, folder))
    assert keys.count() == keys.distinct().count()
    assert keys.where(F.col("customer_id").isNull()).count() == 0


def test_broadcast_if_small_respects_limit(spark):
    products = read_products(spark, data_dir("sf0.01"))
    returns = read_returns(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = returns.join(broadcast_if_small(products.select("product_id", "category")), "product_id", "left")
        plain = returns.join(broadcast_if_small(products.select("product_id", "category"), 10), "product_id", "left")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert hinted.count() == plain.count() == returns.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_join_counted_with_and_without_heavy_keys(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id AS value")
    groups = rows.groupBy("key").count().withColumnRenamed("count", "n").where("key % 2 != 0")
    wanted = {(i if i % 3 else -1, i) for i in range(3000) if i % 3 == 0 or i % 2}
    for most_heavy in (1_000, 10):
        got = join_counted(rows, groups, "key", most_heavy).collect()
        assert len(got) == len(wanted) and {(r.key, r.value) for r in got} == wanted


def test_few_rows_are_candidates_for_a_join(spark):
    """All rows with a wanted key are candidates, and hardly any other ones."""
    rows = spark.range(50_000).select(F.concat(F.lit("R-"), "id").alias("k"), "id").unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS k, -1L AS id"))
    keys = rows.where("id % 50 = 0").select("k")
    candidates, others = split_by_keys(rows, "k", keys)
    assert candidates.where("id % 50 = 0").count() == 1_000
    assert candidates.count() < 6_000
    assert candidates.unionByName(others).exceptAll(rows).isEmpty() and candidates.count() + others.count() == 50_001
    everything, nothing = split_by_keys(rows, "k", keys, max_keys=10)
    assert everything.count() == 50_001 and nothing.isEmpty()
