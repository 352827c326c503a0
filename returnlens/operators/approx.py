"""Approximate answers for very large tables: distinct counts by HyperLogLog
sketches, quantiles by Greenwald-Khanna summaries, and heavy hitters by
mergeable frequent-items sketches. Each keeps a bounded state per task and
merges states across partitions, instead of shuffling every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog sketch size: 2^14 buckets give a relative standard
# error of about 1.04 / sqrt(2^14) = 0.8%, so a 3% bound holds at almost 4 sigma.
DISTINCT_LG_K = 14
# Quantile summaries keep rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Estimated number of distinct non-null values of ``col`` (DataSketches HLL).

    The sketch is one compact binary buffer per group, merged across
    partitions; ``hll_sketch_agg`` sketches can also be stored and unioned
    later (``hll_union_agg``) to combine table parts without rescanning them.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_return_rate(returns: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct returns and orders, and their ratio in percent (not rounded)."""
    return returns.agg(
        approx_distinct("return_id", lg_k).alias("approx_returns"),
        approx_distinct("order_id", lg_k).alias("approx_orders"),
    ).select(
        "approx_returns",
        "approx_orders",
        F.when(F.col("approx_orders") > 0, F.col("approx_returns") * 100.0 / F.col("approx_orders"))
        .cast("double")
        .alias("approx_rate_pct"),
    )


def approx_distinct_customers_by_region(returns: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Exact row count and estimated distinct customers per region."""
    return (
        returns.groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"), approx_distinct("customer_id", lg_k).alias("approx_customers"))
        .orderBy(F.asc_nulls_first("region"))
    )


def approx_resolution_days_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of resolution days per region."""
    q = F.percentile_approx("resolution_days", [0.5, 0.9, 0.99], accuracy)
    return (
        returns.where(F.col("resolution_days").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows_used"), q.alias("_q"))
        .select("region", "rows_used",
                *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
        .orderBy(F.asc_nulls_first("region"))
    )


def approx_cost_quantiles_by_category(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of return cost per category."""
    q = F.percentile_approx("return_cost", [0.5, 0.95], accuracy)
    return (
        returns.where(F.col("return_cost").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows_used"), q.alias("_q"))
        .select(
            "category",
            "rows_used",
            F.col("_q")[0].cast("decimal(10,2)").alias("median_cost"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p95_cost"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )


def heavy_hitter_products(returns: DataFrame, threshold: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products with more than ``threshold`` of all rows, with estimated counts.

    A frequent-items sketch per task counts products in bounded memory, whatever
    their number; merged, its counts are off by less than half of ``error`` of all
    rows. Every product above ``threshold`` is listed, and none below ``threshold - error``.
    """
    # The sketch's error is 3.5 rows per tracked slot, and it fills three quarters of its slots.
    tracked = min(1_000_000, int(8 / error))
    wanted = int(1 / (threshold - error)) + 1
    found = returns.agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(product_id, {wanted}, {tracked})").alias("top"))
    return (
        found.select("_total", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("product_id"), F.col("t.count").alias("est_returns"), "_total")
        .where(F.col("est_returns") > F.col("_total") * (threshold - error / 2))
        .select("product_id", "est_returns", (F.col("est_returns") * 100.0 / F.col("_total")).cast("double").alias("est_share_pct"))
        .orderBy(F.desc("est_returns"), "product_id")
    )
