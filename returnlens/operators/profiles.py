"""Per-entity profiles: customers, products, top products per category and
the Pareto ranking of reasons within each category.

Profiles aggregate the fact table to one row per entity *before* joining the
dimension, so the join sees no skew however many rows a hot product or a
heavy customer holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.operators.prepare import unique_customers

_SUMMED = (m.N, m.COST_CENTS, m.COST_N, m.DAYS_SUM, m.DAYS_N, m.CSAT_SUM, m.CSAT_N)


def _resum(*extra) -> list:
    return [F.sum(c).alias(c) for c in _SUMMED] + list(extra)


def customer_return_profile(customers: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per customer account with return count, distinct orders, cost,
    CSAT and first and last return; zero counts for customers without returns.

    Returns are aggregated per (customer, order) and then per customer, which
    counts distinct orders without a distinct aggregate over the fact.
    """
    per_order = returns.groupBy("customer_id", "order_id").agg(
        *m.accumulators(), F.min("return_date").alias("_first"), F.max("return_date").alias("_last")
    )
    per_customer = per_order.groupBy("customer_id").agg(
        *_resum(
            F.count("order_id").alias("distinct_orders"),
            F.min("_first").alias("first_return"),
            F.max("_last").alias("last_return"),
        )
    )
    accounts = unique_customers(customers).select("customer_id", "customer_name", "region", "customer_tier")
    return (
        accounts.join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "region",
            "customer_tier",
            F.coalesce(m.rows(), F.lit(0).cast("long")).alias("total_returns"),
            F.coalesce(F.col("distinct_orders"), F.lit(0).cast("long")).alias("distinct_orders"),
            F.coalesce(m.total_cost(), F.lit(0.0)).alias("total_return_cost"),
            m.avg_csat().alias("avg_csat"),
            "first_return",
            "last_return",
        )
    )


CUSTOMER_RETURN_PROFILE_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, customer_name, region, customer_tier FROM customer_accounts),
r AS (
  SELECT customer_id, COUNT(*) AS total_returns, COUNT(DISTINCT order_id) AS distinct_orders,
         {m.SQL_TOTAL_COST} AS total_return_cost, {m.SQL_AVG_CSAT} AS avg_csat,
         MIN(return_date) AS first_return, MAX(return_date) AS last_return
  FROM product_returns GROUP BY customer_id)
SELECT a.customer_id, a.customer_name, a.region, a.customer_tier,
       coalesce(r.total_returns, 0) AS total_returns, coalesce(r.distinct_orders, 0) AS distinct_orders,
       coalesce(r.total_return_cost, 0.0) AS total_return_cost, r.avg_csat, r.first_return, r.last_return
FROM a LEFT JOIN r ON a.customer_id = r.customer_id ORDER BY a.customer_id
"""


def product_return_profile(products: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per catalog product with returns, cost, CSAT, resolution time and
    the most frequent non-null reason (ties: ascending); zeros for products
    never returned.
    """
    per_reason = returns.groupBy("product_id", "return_reason").agg(*m.accumulators())
    top_order = F.when(F.col("return_reason").isNotNull(), F.struct(-F.col(m.N), F.col("return_reason")))
    per_product = per_reason.groupBy("product_id").agg(
        *_resum(F.min_by("return_reason", top_order).alias("top_reason"))
    )
    catalog = products.select("product_id", "product_name", "category", "unit_price")
    return (
        catalog.join(per_product, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category",
            "unit_price",
            F.coalesce(m.rows(), F.lit(0).cast("long")).alias("total_returns"),
            F.coalesce(m.total_cost(), F.lit(0.0)).alias("total_return_cost"),
            m.avg_csat().alias("avg_csat"),
            m.avg_days().alias("avg_resolution_days"),
            "top_reason",
        )
    )


PRODUCT_RETURN_PROFILE_SQL = f"""
WITH r AS (
  SELECT product_id, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_return_cost,
         {m.SQL_AVG_CSAT} AS avg_csat, {m.SQL_AVG_DAYS} AS avg_resolution_days
  FROM product_returns GROUP BY product_id),
t AS (
  SELECT product_id, return_reason AS top_reason FROM (
    SELECT product_id, return_reason,
           row_number() OVER (PARTITION BY product_id ORDER BY COUNT(*) DESC, return_reason) AS rn
    FROM product_returns WHERE return_reason IS NOT NULL GROUP BY product_id, return_reason)
  WHERE rn = 1)
SELECT p.product_id, p.product_name, p.category, p.unit_price,
       coalesce(r.total_returns, 0) AS total_returns, coalesce(r.total_return_cost, 0.0) AS total_return_cost,
       r.avg_csat, r.avg_resolution_days, t.top_reason
FROM product_catalog p LEFT JOIN r ON p.product_id = r.product_id LEFT JOIN t ON p.product_id = t.product_id
ORDER BY p.product_id
"""


def top_products_per_category(returns: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-returned products of each catalog category.

    ``row_number() <= k`` per category is planned as a partial top-k per input
    partition before the shuffle (WindowGroupLimit), so a category's final task
    sees at most ``k`` rows per upstream partition.
    """
    per_product = returns.groupBy("product_id").agg(*m.accumulators(days=False, csat=False))
    ranked = per_product.join(products.select("product_id", "product_name", "category"), "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.desc(m.N), F.asc("product_id"))
    return (
        ranked.withColumn("rank_in_category", F.row_number().over(w))
        .where(F.col("rank_in_category") <= k)
        .select(
            "category",
            "rank_in_category",
            "product_id",
            "product_name",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_return_cost"),
        )
        .orderBy(F.asc_nulls_first("category"), "rank_in_category")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank_in_category, product_id, product_name, total_returns, total_return_cost FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY COUNT(*) DESC, r.product_id)
                          AS INTEGER) AS rank_in_category,
         r.product_id, p.product_name, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_return_cost
  FROM product_returns r JOIN product_catalog p ON r.product_id = p.product_id
  GROUP BY p.category, r.product_id, p.product_name)
WHERE rank_in_category <= 5 ORDER BY category NULLS FIRST, rank_in_category
"""


def reason_pareto_by_category(returns: DataFrame) -> DataFrame:
    """Pareto ranking of reasons within each category, from exact running counts."""
    order = [F.desc(m.N), F.asc_nulls_first("return_reason")]
    by_cat = Window.partitionBy("category")
    running = by_cat.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    category_rows = F.sum(m.N).over(by_cat)
    return (
        returns.groupBy("category", "return_reason")
        .agg(*m.accumulators(days=False, csat=False))
        .select(
            "category",
            "return_reason",
            m.rows().alias("return_count"),
            m.total_cost().alias("total_cost"),
            m.pct(m.N, category_rows).alias("pct_of_category"),
            m.pct(F.sum(m.N).over(running), category_rows).alias("cumulative_pct"),
        )
        .orderBy(F.asc_nulls_first("category"), F.desc("return_count"), F.asc_nulls_first("return_reason"))
    )


REASON_PARETO_BY_CATEGORY_SQL = f"""
SELECT category, return_reason, COUNT(*) AS return_count, {m.SQL_TOTAL_COST} AS total_cost,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY category)')} AS pct_of_category,
       {m.sql_pct('SUM(COUNT(*)) OVER (PARTITION BY category ORDER BY COUNT(*) DESC, return_reason NULLS FIRST '
                  'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
                  'SUM(COUNT(*)) OVER (PARTITION BY category)')} AS cumulative_pct
FROM product_returns GROUP BY category, return_reason
ORDER BY category NULLS FIRST, return_count DESC, return_reason NULLS FIRST
"""


def tier_reason_mix(returns: DataFrame) -> DataFrame:
    """Share of each return reason within each customer tier, to compare why tiers return.

    One row per stored (customer_tier, return_reason): ``returns``, the
    reason's share of the tier's rows (2 decimals) and its rank within the
    tier (most frequent first, ties by reason, nulls first).
    """
    by_tier = Window.partitionBy("customer_tier")
    rank_order = by_tier.orderBy(F.desc(m.N), F.asc_nulls_first("return_reason"))
    return (
        returns.groupBy("customer_tier", "return_reason")
        .agg(F.count(F.lit(1)).alias(m.N))
        .select(
            "customer_tier",
            "return_reason",
            m.rows().alias("returns"),
            m.pct(m.N, F.sum(m.N).over(by_tier)).alias("pct_of_tier"),
            F.row_number().over(rank_order).alias("rank_in_tier"),
        )
        .orderBy(F.asc_nulls_first("customer_tier"), "rank_in_tier")
    )


TIER_REASON_MIX_SQL = f"""
SELECT customer_tier, return_reason, COUNT(*) AS returns,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER (PARTITION BY customer_tier)')} AS pct_of_tier,
       CAST(row_number() OVER (PARTITION BY customer_tier ORDER BY COUNT(*) DESC, return_reason NULLS FIRST)
            AS INTEGER) AS rank_in_tier
FROM product_returns GROUP BY customer_tier, return_reason
ORDER BY customer_tier NULLS FIRST, rank_in_tier
"""
