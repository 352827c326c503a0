"""The standalone KPI queries.

They resemble the pipeline reports but differ in column names, measures or
order; both sets share the measure code of :mod:`returnlens.functions.measures`.
Each has a DuckDB statement beside it, ``<QUERY>_SQL``, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.labels import tier_rank
from returnlens.functions.rounding import ratio, ratio_sql
from returnlens.operators.reports import distinct_counts, sla_case_sql, sla_order_sql, sla_bucket_counts
from returnlens.schema import TIER_ORDER


def return_rate(returns: DataFrame) -> DataFrame:
    """Distinct returns, distinct orders with a return, and returns per order in percent.

    The rate is null when there are no orders; repeated rows change nothing.
    """
    return distinct_counts(returns, {"return_id": "total_returns", "order_id": "total_orders"}).select(
        "total_returns", "total_orders", m.pct("total_returns", "total_orders").alias("return_rate_pct")
    )


RETURN_RATE_SQL = f"""
SELECT COUNT(DISTINCT return_id) AS total_returns, COUNT(DISTINCT order_id) AS total_orders,
       {m.sql_pct('COUNT(DISTINCT return_id)', 'COUNT(DISTINCT order_id)')} AS return_rate_pct
FROM product_returns
"""


def category_share(returns: DataFrame) -> DataFrame:
    """Share of all returns per category (unrounded) with mean cost, days and CSAT."""
    return (
        returns.groupBy("category")
        .agg(*m.accumulators())
        .select(
            "category",
            m.rows().alias("total_returns"),
            m.avg_cost().alias("avg_return_cost"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
            ((m.rows() * 100).cast("double") / m.grand_total().cast("double")).alias("pct_of_total"),
        )
        .orderBy(F.desc("total_returns"), F.asc_nulls_first("category"))
    )


CATEGORY_SHARE_SQL = f"""
SELECT category, COUNT(*) AS total_returns, {m.SQL_AVG_COST} AS avg_return_cost,
       {m.SQL_AVG_DAYS} AS avg_resolution_days, {m.SQL_AVG_CSAT} AS avg_csat,
       CAST(100 * COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS pct_of_total
FROM product_returns GROUP BY category
ORDER BY total_returns DESC, category ASC NULLS FIRST
"""


def region_cost(returns: DataFrame) -> DataFrame:
    """Return cost per region, costliest first, with volume, mean cost, days and CSAT."""
    return (
        returns.groupBy("region")
        .agg(*m.accumulators())
        .select(
            "region",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_return_cost"),
            m.avg_cost().alias("avg_cost_per_return"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(F.desc_nulls_last("total_return_cost"), F.asc_nulls_first("region"))
    )


REGION_COST_SQL = f"""
SELECT region, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_return_cost,
       {m.SQL_AVG_COST} AS avg_cost_per_return, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY region
ORDER BY total_return_cost DESC NULLS LAST, region ASC NULLS FIRST
"""


def resolution_sla(returns: DataFrame, bounds: tuple[int, int, int] = (2, 5, 10)) -> DataFrame:
    """Service-level buckets with counts, share of total and CSAT (KPI column names)."""
    return sla_bucket_counts(returns, bounds).select(
        F.col("label").alias("resolution_bucket"),
        "return_count",
        F.col("pct").alias("pct_of_total"),
        "avg_csat",
    )


RESOLUTION_SLA_SQL = f"""
SELECT {sla_case_sql()} AS resolution_bucket, COUNT(*) AS return_count,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct_of_total,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY {sla_order_sql()}, {sla_case_sql()}
ORDER BY {sla_order_sql()}
"""


def reason_csat(returns: DataFrame) -> DataFrame:
    """CSAT, mean cost and resolution time per reason, most frequent first."""
    return (
        returns.groupBy("return_reason")
        .agg(*m.accumulators())
        .select(
            "return_reason",
            m.rows().alias("return_count"),
            m.avg_csat().alias("avg_csat"),
            m.avg_cost().alias("avg_return_cost"),
            m.avg_days().alias("avg_resolution_days"),
        )
        .orderBy(F.desc("return_count"), F.asc_nulls_first("return_reason"))
    )


REASON_CSAT_SQL = f"""
SELECT return_reason, COUNT(*) AS return_count, {m.SQL_AVG_CSAT} AS avg_csat,
       {m.SQL_AVG_COST} AS avg_return_cost, {m.SQL_AVG_DAYS} AS avg_resolution_days
FROM product_returns GROUP BY return_reason
ORDER BY return_count DESC, return_reason ASC NULLS FIRST
"""


def monthly_volume_cost(returns: DataFrame) -> DataFrame:
    """Monthly returns and cost with mean cost, days and CSAT, keyed by year, month, quarter."""
    return (
        returns.groupBy("year", "month", "quarter")
        .agg(*m.accumulators())
        .select(
            "year",
            "month",
            "quarter",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("year"), F.asc_nulls_first("quarter"))
    )


MONTHLY_VOLUME_COST_SQL = f"""
SELECT year, month, quarter, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY year, month, quarter
ORDER BY month NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST
"""


def resolution_effectiveness(returns: DataFrame) -> DataFrame:
    """Count, CSAT, resolution time and mean cost per resolution type, best CSAT first."""
    return (
        returns.groupBy("resolution_type")
        .agg(*m.accumulators())
        .select(
            "resolution_type",
            m.rows().alias("return_count"),
            m.avg_csat().alias("avg_csat"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_cost().alias("avg_return_cost"),
        )
        .orderBy(F.desc_nulls_last("avg_csat"), F.asc_nulls_first("resolution_type"))
    )


RESOLUTION_EFFECTIVENESS_SQL = f"""
SELECT resolution_type, COUNT(*) AS return_count, {m.SQL_AVG_CSAT} AS avg_csat,
       {m.SQL_AVG_DAYS} AS avg_resolution_days, {m.SQL_AVG_COST} AS avg_return_cost
FROM product_returns GROUP BY resolution_type
ORDER BY avg_csat DESC NULLS LAST, resolution_type ASC NULLS FIRST
"""


def high_value_returns(returns: DataFrame, price_above: float = 200, k: int = 15) -> DataFrame:
    """Top ``k`` (category, reason) pairs by return cost among products priced above ``price_above``.

    The price predicate is a plain column comparison, so it reaches the Parquet
    scan as a pushed filter.
    """
    return (
        returns.where(F.col("product_price") > F.lit(price_above))
        .groupBy("category", "return_reason")
        .agg(
            *m.accumulators(days=False),
            F.sum(m.cents("product_price")).alias("_price_cents"),
            F.count("product_price").alias("_price_n"),
        )
        .select(
            "category",
            "return_reason",
            m.rows().alias("return_count"),
            ratio(F.col("_price_cents"), F.col("_price_n") * 100, 2).alias("avg_product_price"),
            m.total_cost().alias("total_return_cost"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(
            F.desc_nulls_last("total_return_cost"), F.asc_nulls_first("category"), F.asc_nulls_first("return_reason")
        )
        .limit(k)
    )


HIGH_VALUE_RETURNS_SQL = f"""
SELECT category, return_reason, COUNT(*) AS return_count,
       {ratio_sql('SUM(CAST(product_price * 100 AS BIGINT))', '100 * COUNT(product_price)', 2)} AS avg_product_price,
       {m.SQL_TOTAL_COST} AS total_return_cost, {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns WHERE product_price > 200
GROUP BY category, return_reason
ORDER BY total_return_cost DESC NULLS LAST, category ASC NULLS FIRST, return_reason ASC NULLS FIRST
LIMIT 15
"""


def customer_tier_analysis(returns: DataFrame) -> DataFrame:
    """Returns per tier with distinct customers, returns per customer, cost, CSAT and days.

    Distinct customers are counted by aggregating per (tier, customer) first and
    re-aggregating per tier: one shuffle keyed by customer with map-side
    combining, instead of expanding every row for a distinct aggregate.
    Tiers outside Platinum, Gold, Silver, Bronze (and null) sort first.
    """
    per_customer = returns.groupBy("customer_tier", "customer_id").agg(*m.accumulators())
    summed = [F.sum(c).alias(c) for c in (m.N, m.COST_CENTS, m.COST_N, m.DAYS_SUM, m.DAYS_N, m.CSAT_SUM, m.CSAT_N)]
    return (
        per_customer.groupBy("customer_tier")
        .agg(*summed, F.count("customer_id").alias("unique_customers"))
        .select(
            "customer_tier",
            m.rows().alias("total_returns"),
            "unique_customers",
            m.avg_cost().alias("avg_return_cost"),
            m.avg_csat().alias("avg_csat"),
            m.avg_days().alias("avg_resolution_days"),
            ratio(m.rows(), F.col("unique_customers"), 2).alias("returns_per_customer"),
        )
        .orderBy(tier_rank(), F.asc_nulls_first("customer_tier"))
    )


_TIER_LIST_SQL = ", ".join(f"'{t}'" for t in TIER_ORDER)
CUSTOMER_TIER_ANALYSIS_SQL = f"""
SELECT customer_tier, COUNT(*) AS total_returns, COUNT(DISTINCT customer_id) AS unique_customers,
       {m.SQL_AVG_COST} AS avg_return_cost, {m.SQL_AVG_CSAT} AS avg_csat,
       {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {ratio_sql('COUNT(*)', 'COUNT(DISTINCT customer_id)', 2)} AS returns_per_customer
FROM product_returns GROUP BY customer_tier
ORDER BY CASE WHEN customer_tier IS NULL THEN -1
              ELSE coalesce(list_position([{_TIER_LIST_SQL}], customer_tier), 0) END,
         customer_tier NULLS FIRST
"""


def top_returned_products(returns: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-returned catalog products with catalog name, category and price.

    Returns are aggregated per product before the join, so the join sees one
    row per product whatever the skew of the fact table; rows of products
    missing from the catalog drop out in the inner join.
    """
    per_product = returns.groupBy("product_id").agg(
        F.count("return_id").alias("total_returns"), *m.accumulators(days=False)
    )
    catalog = products.select("product_id", "product_name", "category", "unit_price")
    return (
        per_product.join(catalog, "product_id", "inner")
        .select(
            "product_id",
            "product_name",
            "category",
            "unit_price",
            "total_returns",
            m.total_cost().alias("total_return_cost"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(F.desc("total_returns"), F.asc("product_id"))
        .limit(k)
    )


TOP_RETURNED_PRODUCTS_SQL = f"""
SELECT r.product_id, p.product_name, p.category, p.unit_price, COUNT(r.return_id) AS total_returns,
       {m.SQL_TOTAL_COST} AS total_return_cost, {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns r JOIN product_catalog p ON r.product_id = p.product_id
GROUP BY r.product_id, p.product_name, p.category, p.unit_price
ORDER BY total_returns DESC, r.product_id ASC
LIMIT 10
"""
