"""Root-cause analyses: Pareto ranking, cost heatmap, seasonality, bottlenecks,
the CSAT-versus-waiting relation and repeat returners.

Top-k analyses end in ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition
(``TakeOrderedAndProject``), so no full sort of the groups is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.operators.reports import category_reason_cells, heatmap_order


def reason_pareto(returns: DataFrame) -> DataFrame:
    """Pareto ranking of return reasons: count, cost, share and cumulative share.

    The cumulative share is computed from exact running counts (not from
    rounded shares), one row at a time even across tied counts, in the report
    order: count descending, then reason ascending with null first.
    """
    order = [F.desc(m.N), F.asc_nulls_first("return_reason")]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        returns.groupBy("return_reason")
        .agg(*m.accumulators(days=False, csat=False))
        .select(
            "return_reason",
            m.rows().alias("return_count"),
            m.total_cost().alias("total_cost"),
            m.pct(m.N, m.grand_total()).alias("pct_of_total"),
            m.pct(F.sum(m.N).over(running), m.grand_total()).alias("cumulative_pct"),
        )
        .orderBy(F.desc("return_count"), F.asc_nulls_first("return_reason"))
    )


REASON_PARETO_SQL = f"""
SELECT return_reason, COUNT(*) AS return_count, {m.SQL_TOTAL_COST} AS total_cost,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct_of_total,
       {m.sql_pct('SUM(COUNT(*)) OVER (ORDER BY COUNT(*) DESC, return_reason ASC NULLS FIRST '
                  'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'SUM(COUNT(*)) OVER ()')} AS cumulative_pct
FROM product_returns GROUP BY return_reason
ORDER BY return_count DESC, return_reason ASC NULLS FIRST
"""


def cost_heatmap_top(returns: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` costliest (category, reason) cells with count, cost, mean cost and CSAT."""
    return (
        category_reason_cells(returns)
        .select(
            "category",
            "return_reason",
            m.rows().alias("return_count"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(*heatmap_order())
        .limit(k)
    )


COST_HEATMAP_TOP_SQL = f"""
SELECT category, return_reason, COUNT(*) AS return_count, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost, {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY category, return_reason
ORDER BY total_cost DESC NULLS LAST, category ASC NULLS FIRST, return_reason ASC NULLS FIRST
LIMIT 20
"""


def seasonal_pattern(returns: DataFrame) -> DataFrame:
    """Returns, cost and resolution time per year, quarter and category."""
    return (
        returns.groupBy("year", "quarter", "category")
        .agg(*m.accumulators(csat=False))
        .select(
            "year",
            "quarter",
            "category",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_cost"),
            m.avg_days().alias("avg_resolution_days"),
        )
        .orderBy(
            F.asc_nulls_first("year"),
            F.asc_nulls_first("quarter"),
            F.desc("total_returns"),
            F.asc_nulls_first("category"),
        )
    )


SEASONAL_PATTERN_SQL = f"""
SELECT year, quarter, category, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_DAYS} AS avg_resolution_days
FROM product_returns GROUP BY year, quarter, category
ORDER BY year NULLS FIRST, quarter NULLS FIRST, total_returns DESC, category NULLS FIRST
"""


def resolution_bottlenecks(returns: DataFrame, days_above: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` (region, category) pairs with the slowest mean resolution.

    ``delayed_count`` counts rows with resolution_days strictly above
    ``days_above``; null days are not delayed.
    """
    return (
        returns.groupBy("region", "category")
        .agg(
            *m.accumulators(cost=False),
            F.max("resolution_days").alias("max_resolution_days"),
            F.count_if(F.col("resolution_days") > days_above).alias("delayed_count"),
        )
        .select(
            "region",
            "category",
            m.rows().alias("return_count"),
            m.avg_days().alias("avg_resolution_days"),
            "max_resolution_days",
            m.avg_csat().alias("avg_csat"),
            "delayed_count",
            m.pct("delayed_count", m.N).alias("delay_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_resolution_days"), F.asc_nulls_first("region"), F.asc_nulls_first("category"))
        .limit(k)
    )


RESOLUTION_BOTTLENECKS_SQL = f"""
SELECT region, category, COUNT(*) AS return_count, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       MAX(resolution_days) AS max_resolution_days, {m.SQL_AVG_CSAT} AS avg_csat,
       COUNT(*) FILTER (WHERE resolution_days > 7) AS delayed_count,
       {m.sql_pct('COUNT(*) FILTER (WHERE resolution_days > 7)', 'COUNT(*)')} AS delay_rate_pct
FROM product_returns GROUP BY region, category
ORDER BY avg_resolution_days DESC NULLS LAST, region NULLS FIRST, category NULLS FIRST
LIMIT 20
"""


def csat_by_resolution_days(returns: DataFrame, max_days: int = 15) -> DataFrame:
    """CSAT and mean cost for each resolution_days value up to ``max_days``."""
    return (
        returns.where(F.col("resolution_days") <= max_days)
        .groupBy("resolution_days")
        .agg(*m.accumulators(days=False))
        .select(
            "resolution_days",
            m.rows().alias("return_count"),
            m.avg_csat().alias("avg_csat"),
            m.avg_cost().alias("avg_cost"),
        )
        .orderBy("resolution_days")
    )


CSAT_BY_RESOLUTION_DAYS_SQL = f"""
SELECT resolution_days, COUNT(*) AS return_count, {m.SQL_AVG_CSAT} AS avg_csat, {m.SQL_AVG_COST} AS avg_cost
FROM product_returns WHERE resolution_days <= 15
GROUP BY resolution_days ORDER BY resolution_days
"""


def repeat_returners(returns: DataFrame, returns_above: int = 3, k: int = 20) -> DataFrame:
    """The ``k`` customers with most returns among those with more than ``returns_above``.

    The group key is (customer_id, customer_tier) as stored, so a customer whose
    rows carry two tiers forms two groups. A heavy customer costs one partial
    aggregate per input partition, never one oversized task.
    """
    return (
        returns.groupBy("customer_id", "customer_tier")
        .agg(*m.accumulators(days=False), F.max("return_date").alias("latest_return"))
        .where(F.col(m.N) > returns_above)
        .select(
            "customer_id",
            "customer_tier",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_return_cost"),
            m.avg_csat().alias("avg_csat"),
            "latest_return",
        )
        .orderBy(F.desc("total_returns"), F.asc_nulls_first("customer_id"), F.asc_nulls_first("customer_tier"))
        .limit(k)
    )


REPEAT_RETURNERS_SQL = f"""
SELECT customer_id, customer_tier, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_return_cost,
       {m.SQL_AVG_CSAT} AS avg_csat, MAX(return_date) AS latest_return
FROM product_returns GROUP BY customer_id, customer_tier
HAVING COUNT(*) > 3
ORDER BY total_returns DESC, customer_id NULLS FIRST, customer_tier NULLS FIRST
LIMIT 20
"""
