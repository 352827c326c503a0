"""Statistical views: CSAT/waiting correlation, returns per order, cost as a
share of price, and a per-category cost model fitted in closed form.

All are exact aggregates over integral or decimal running sums, so they are
computed in one partial-aggregated pass and agree across engines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.rounding import ratio, ratio_sql

_BIG = "decimal(38,0)"


def _pearson(n: str, sx: str, sy: str, sxx: str, syy: str, sxy: str) -> F.Column:
    """Pearson correlation from exact integral sums; null when n < 2 or a variance is 0."""
    nn = F.col(n).cast(_BIG)
    cov = nn * F.col(sxy).cast(_BIG) - F.col(sx).cast(_BIG) * F.col(sy).cast(_BIG)
    vx = nn * F.col(sxx).cast(_BIG) - F.col(sx).cast(_BIG) * F.col(sx).cast(_BIG)
    vy = nn * F.col(syy).cast(_BIG) - F.col(sy).cast(_BIG) * F.col(sy).cast(_BIG)
    return F.when(
        (F.col(n) >= 2) & (vx > 0) & (vy > 0),
        cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")),
    )


def csat_days_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of resolution_days and CSAT, overall and per reason.

    Sums of x, y, x^2, y^2 and xy are accumulated per reason, and the overall
    row re-aggregates those few rows instead of rescanning the table.
    """
    x = F.col("resolution_days").cast("long")
    y = F.col("customer_satisfaction").cast("long")
    sums = ("_sx", "_sy", "_sxx", "_syy", "_sxy")
    per_reason = (
        returns.where(F.col("resolution_days").isNotNull() & F.col("customer_satisfaction").isNotNull())
        .groupBy("return_reason")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum(x).alias("_sx"),
            F.sum(y).alias("_sy"),
            F.sum(x * x).alias("_sxx"),
            F.sum(y * y).alias("_syy"),
            F.sum(x * y).alias("_sxy"),
        )
    )
    overall = per_reason.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"), *[F.sum(c).alias(c) for c in sums]
    ).select(F.lit(True).alias("is_overall"), F.lit(None).cast("string").alias("return_reason"), "pairs", *sums)
    grouped = per_reason.select(F.lit(False).alias("is_overall"), "return_reason", "pairs", *sums)
    return (
        overall.unionByName(grouped)
        .select("is_overall", "return_reason", "pairs", _pearson("pairs", *sums).alias("correlation"))
        .orderBy(F.desc("is_overall"), F.asc_nulls_first("return_reason"))
    )


def returns_per_order_distribution(returns: DataFrame) -> DataFrame:
    """Orders by number of returns, with how many of them span several customers.

    An order spans several customers exactly when its smallest and largest
    customer_id differ, so one partial-aggregated pass per order suffices.
    """
    per_order = returns.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi")
    )
    return (
        per_order.groupBy(F.col("n").alias("returns_in_order"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_lo") != F.col("_hi")).alias("multi_customer_orders"),
        )
        .orderBy("returns_in_order")
    )


RETURNS_PER_ORDER_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_id, COUNT(*) AS n, COUNT(DISTINCT customer_id) AS c FROM product_returns GROUP BY order_id)
SELECT n AS returns_in_order, COUNT(*) AS orders, COUNT(*) FILTER (WHERE c > 1) AS multi_customer_orders
FROM o GROUP BY n ORDER BY n
"""


def cost_to_price_ratio_by_category(returns: DataFrame) -> DataFrame:
    """Return cost as a percentage of product price per category, over rows with both."""
    used = returns.where(F.col("return_cost").isNotNull() & F.col("product_price").isNotNull())
    return (
        used.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows_used"),
            F.sum("return_cost").cast("decimal(20,2)").alias("cost_sum"),
            F.sum("product_price").cast("decimal(20,2)").alias("price_sum"),
            F.sum(m.cents("return_cost")).alias("_cc"),
            F.sum(m.cents("product_price")).alias("_pc"),
        )
        .select(
            "category", "rows_used", "cost_sum", "price_sum",
            ratio(F.col("_cc") * 100, F.col("_pc"), 2).alias("cost_to_price_pct"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )


COST_TO_PRICE_RATIO_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS rows_used, CAST(SUM(return_cost) AS DECIMAL(20,2)) AS cost_sum,
       CAST(SUM(product_price) AS DECIMAL(20,2)) AS price_sum,
       {ratio_sql('100 * SUM(CAST(return_cost * 100 AS BIGINT))', 'SUM(CAST(product_price * 100 AS BIGINT))', 2)}
         AS cost_to_price_pct
FROM product_returns WHERE return_cost IS NOT NULL AND product_price IS NOT NULL
GROUP BY category ORDER BY category NULLS FIRST
"""


def return_cost_model(returns: DataFrame, profile: DataFrame, rate: float = 0.12) -> DataFrame:
    """Fit return_cost = beta x product_price per category by least squares through the origin.

    beta = sum(cost x price) / sum(price^2), from exact decimal sums in one
    pass; ``planned`` is the profile's cost multiplier x ``rate`` for the same
    category, for comparison.
    """
    used = returns.where(F.col("return_cost").isNotNull() & F.col("product_price").isNotNull())
    cost_c = m.cents("return_cost").cast("decimal(19,0)")
    price_c = m.cents("product_price").cast("decimal(19,0)")
    fitted = used.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.sum(cost_c * price_c).alias("_cp"),
        F.sum(price_c * price_c).alias("_pp"),
    )
    planned = profile.select("category", (F.col("cost_multiplier") * F.lit(rate)).alias("planned"))
    return (
        fitted.join(planned, "category", "left")
        .select(
            "category",
            "rows_used",
            F.when(F.col("_pp") > 0, F.col("_cp").cast("double") / F.col("_pp").cast("double")).alias("beta"),
            "planned",
        )
        .orderBy(F.asc_nulls_first("category"))
    )
