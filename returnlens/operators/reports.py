"""The eight reports of the reporting job.

Each function takes the ``product_returns`` DataFrame and returns the finished
report, sorted in report order. Every row counts, repeats included; group keys
are the stored values (case, spaces and nulls are their own groups). Ties in
the sort are broken by the group keys, ascending with nulls first.

Each report has a DuckDB statement beside it, ``<REPORT>_SQL``, that states the
same result over a view named ``product_returns``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.labels import sla_index, sla_label, sla_labels


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row with the number of distinct non-null values of each column, named by ``columns``.

    One scan of the (pruned) columns; Spark deduplicates each column map-side
    before a single shuffle.
    """
    return df.agg(*[F.countDistinct(c).alias(alias) for c, alias in columns.items()])


# Group keys of the report pre-aggregate, and the key set each report reads.
REPORT_KEYS = ("category", "region", "return_reason", "month", "year", "quarter", "_sla", "resolution_type")
REPORT_KEY_SETS = {
    "kpi_summary": (),
    "category_analysis": ("category",),
    "region_analysis": ("region",),
    "reason_analysis": ("return_reason",),
    "monthly_trend": ("month", "year", "quarter"),
    "sla_buckets": ("_sla",),
    "resolution_types": ("resolution_type",),
    "category_reason_heatmap": ("category", "return_reason"),
}


def _set_id(keys: tuple[str, ...]) -> int:
    """grouping_id of a key set: one bit per report key, set when the key is rolled up."""
    n = len(REPORT_KEYS)
    return sum(1 << (n - 1 - i) for i, k in enumerate(REPORT_KEYS) if k not in keys)


def report_base(returns: DataFrame) -> DataFrame:
    """The returns aggregated once for all eight reports.

    A grouping-sets aggregate over exactly the key sets the reports group by
    (category; region; reason; month, year and quarter; service-level bucket;
    resolution type; category and reason; and the grand total). Each input
    row is expanded once per set inside the scan stage, and each task ships
    at most one row per group of each set to the shuffle, so the fact table is
    scanned once and the shuffle stays tiny whatever the data volume. Rows
    carry the measure accumulators, the first and last return date, and
    ``_set``, the set's ``grouping_id``; :func:`base_for` selects one set.
    """
    with_bucket = returns.withColumn("_sla", sla_index())
    sets = [list(keys) for keys in dict.fromkeys(REPORT_KEY_SETS.values())]
    return with_bucket.groupingSets(sets, *REPORT_KEYS).agg(
        F.grouping_id().cast("int").alias("_set"),
        *m.accumulators(),
        F.min("return_date").alias("_first"),
        F.max("return_date").alias("_last"),
    )


def base_for(base: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of ``base`` for one key set: one row per group of those keys."""
    return base.where(F.col("_set") == _set_id(keys))


def kpi_summary(returns: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Headline KPIs over all returns, as one row.

    ``return_rate_pct`` divides distinct returns by distinct orders *that had a
    return*, so on clean data it is at least 100; it is null with no orders.
    Totals come from ``base`` (see :func:`report_base`) when given; the
    distinct counts always read the return and order ids.
    """
    if base is not None:
        base = base_for(base, ())
        totals = base.agg(
            *m.accumulators(base), F.min("_first").alias("data_start"), F.max("_last").alias("data_end")
        )
    else:
        totals = returns.agg(
            *m.accumulators(),
            F.min("return_date").alias("data_start"),
            F.max("return_date").alias("data_end"),
        )
    ids = distinct_counts(returns, {"return_id": "total_returns", "order_id": "unique_orders"})
    return ids.crossJoin(totals).select(
        "total_returns",
        "unique_orders",
        m.pct("total_returns", "unique_orders").alias("return_rate_pct"),
        m.total_cost().alias("total_return_cost"),
        m.avg_cost().alias("avg_cost_per_return"),
        m.avg_days().alias("avg_resolution_days"),
        m.avg_csat().alias("avg_csat"),
        "data_start",
        "data_end",
    )


KPI_SUMMARY_SQL = f"""
SELECT COUNT(DISTINCT return_id) AS total_returns,
       COUNT(DISTINCT order_id) AS unique_orders,
       {m.sql_pct('COUNT(DISTINCT return_id)', 'COUNT(DISTINCT order_id)')} AS return_rate_pct,
       {m.SQL_TOTAL_COST} AS total_return_cost,
       {m.SQL_AVG_COST} AS avg_cost_per_return,
       {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat,
       MIN(return_date) AS data_start,
       MAX(return_date) AS data_end
FROM product_returns
"""


def category_analysis(returns: DataFrame) -> DataFrame:
    """Returns per category with cost, resolution time, CSAT and share of all rows."""
    return (
        returns.groupBy("category")
        .agg(*m.accumulators(returns))
        .select(
            "category",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
            m.pct(m.N, m.grand_total()).alias("pct_of_total"),
        )
        .orderBy(F.desc("total_returns"), F.asc_nulls_first("category"))
    )


CATEGORY_ANALYSIS_SQL = f"""
SELECT category, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct_of_total
FROM product_returns GROUP BY category
ORDER BY total_returns DESC, category ASC NULLS FIRST
"""


def region_analysis(returns: DataFrame) -> DataFrame:
    """Returns per customer region with cost, mean cost, resolution time and CSAT."""
    return (
        returns.groupBy("region")
        .agg(*m.accumulators(returns))
        .select(
            "region",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost_per_return"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(F.desc("total_returns"), F.asc_nulls_first("region"))
    )


REGION_ANALYSIS_SQL = f"""
SELECT region, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost_per_return, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY region
ORDER BY total_returns DESC, region ASC NULLS FIRST
"""


def reason_analysis(returns: DataFrame) -> DataFrame:
    """Returns per return reason with cost, CSAT, resolution time and share."""
    return (
        returns.groupBy("return_reason")
        .agg(*m.accumulators(returns))
        .select(
            "return_reason",
            m.rows().alias("return_count"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost"),
            m.avg_csat().alias("avg_csat"),
            m.avg_days().alias("avg_resolution_days"),
            m.pct(m.N, m.grand_total()).alias("pct_of_total"),
        )
        .orderBy(F.desc("return_count"), F.asc_nulls_first("return_reason"))
    )


REASON_ANALYSIS_SQL = f"""
SELECT return_reason, COUNT(*) AS return_count, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost, {m.SQL_AVG_CSAT} AS avg_csat,
       {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct_of_total
FROM product_returns GROUP BY return_reason
ORDER BY return_count DESC, return_reason ASC NULLS FIRST
"""


def monthly_trend(returns: DataFrame) -> DataFrame:
    """Monthly volume, cost, mean cost, resolution time and CSAT by stored labels."""
    return (
        returns.groupBy("month", "year", "quarter")
        .agg(*m.accumulators(returns))
        .select(
            "month",
            "year",
            "quarter",
            m.rows().alias("total_returns"),
            m.total_cost().alias("total_cost"),
            m.avg_cost().alias("avg_cost"),
            m.avg_days().alias("avg_resolution_days"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(F.asc_nulls_first("month"), F.asc_nulls_first("year"), F.asc_nulls_first("quarter"))
    )


MONTHLY_TREND_SQL = f"""
SELECT month, year, quarter, COUNT(*) AS total_returns, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_COST} AS avg_cost, {m.SQL_AVG_DAYS} AS avg_resolution_days,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY month, year, quarter
ORDER BY month NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST
"""


DEFAULT_SLA_BOUNDS = (2, 5, 10)


def sla_bucket_counts(returns: DataFrame, bounds: tuple[int, int, int] = DEFAULT_SLA_BOUNDS) -> DataFrame:
    """Per non-empty service-level bucket: label, count, share and CSAT, fastest first.

    Null resolution days fall in the last (Critical) bucket. Output columns are
    ``label, return_count, pct, avg_csat``; the two SLA reports rename them.
    """
    if m.is_preaggregated(returns):
        if "_sla" not in returns.columns or tuple(bounds) != DEFAULT_SLA_BOUNDS:
            raise ValueError("a pre-aggregated input carries only the default service-level buckets")
        bucket = F.col("_sla")
    else:
        bucket = sla_index(bounds)
    return (
        returns.groupBy(bucket.alias("_bucket"))
        .agg(*m.accumulators(returns, cost=False, days=False))
        .select(
            sla_label(F.col("_bucket"), bounds).alias("label"),
            m.rows().alias("return_count"),
            m.pct(m.N, m.grand_total()).alias("pct"),
            m.avg_csat().alias("avg_csat"),
            "_bucket",
        )
        .orderBy("_bucket")
        .drop("_bucket")
    )


def sla_buckets(returns: DataFrame, bounds: tuple[int, int, int] = (2, 5, 10)) -> DataFrame:
    """Returns per resolution-time service-level bucket with share and CSAT."""
    return sla_bucket_counts(returns, bounds).withColumnRenamed("label", "sla_bucket")


def sla_case_sql(bounds: tuple[int, int, int] = (2, 5, 10)) -> str:
    labels = sla_labels(bounds)
    return (
        f"CASE WHEN resolution_days <= {bounds[0]} THEN '{labels[0]}' "
        f"WHEN resolution_days <= {bounds[1]} THEN '{labels[1]}' "
        f"WHEN resolution_days <= {bounds[2]} THEN '{labels[2]}' ELSE '{labels[3]}' END"
    )


def sla_order_sql(bounds: tuple[int, int, int] = (2, 5, 10)) -> str:
    return (
        f"CASE WHEN resolution_days <= {bounds[0]} THEN 0 WHEN resolution_days <= {bounds[1]} THEN 1 "
        f"WHEN resolution_days <= {bounds[2]} THEN 2 ELSE 3 END"
    )


SLA_BUCKETS_SQL = f"""
SELECT {sla_case_sql()} AS sla_bucket, COUNT(*) AS return_count,
       {m.sql_pct('COUNT(*)', 'SUM(COUNT(*)) OVER ()')} AS pct,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY {sla_order_sql()}, {sla_case_sql()}
ORDER BY {sla_order_sql()}
"""


def resolution_types(returns: DataFrame) -> DataFrame:
    """Returns per resolution type with CSAT, resolution time and cost, best CSAT first."""
    return (
        returns.groupBy("resolution_type")
        .agg(*m.accumulators(returns))
        .select(
            "resolution_type",
            m.rows().alias("return_count"),
            m.avg_csat().alias("avg_csat"),
            m.avg_days().alias("avg_resolution_days"),
            m.total_cost().alias("total_cost"),
        )
        .orderBy(F.desc_nulls_last("avg_csat"), F.asc_nulls_first("resolution_type"))
    )


RESOLUTION_TYPES_SQL = f"""
SELECT resolution_type, COUNT(*) AS return_count, {m.SQL_AVG_CSAT} AS avg_csat,
       {m.SQL_AVG_DAYS} AS avg_resolution_days, {m.SQL_TOTAL_COST} AS total_cost
FROM product_returns GROUP BY resolution_type
ORDER BY avg_csat DESC NULLS LAST, resolution_type ASC NULLS FIRST
"""


def category_reason_cells(returns: DataFrame) -> DataFrame:
    """Accumulators per (category, return_reason) cell, for the heatmap family."""
    return returns.groupBy("category", "return_reason").agg(*m.accumulators(returns, days=False))


def heatmap_order(cost: str = "total_cost") -> list:
    """Costliest cell first (null cost last), then category and reason ascending."""
    return [F.desc_nulls_last(cost), F.asc_nulls_first("category"), F.asc_nulls_first("return_reason")]


def category_reason_heatmap(returns: DataFrame) -> DataFrame:
    """Long-form heatmap of every (category, reason) cell, costliest first; no limit."""
    return (
        category_reason_cells(returns)
        .select(
            "category",
            "return_reason",
            m.rows().alias("cnt"),
            m.total_cost().alias("total_cost"),
            m.avg_csat().alias("avg_csat"),
        )
        .orderBy(*heatmap_order())
    )


CATEGORY_REASON_HEATMAP_SQL = f"""
SELECT category, return_reason, COUNT(*) AS cnt, {m.SQL_TOTAL_COST} AS total_cost,
       {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns GROUP BY category, return_reason
ORDER BY total_cost DESC NULLS LAST, category ASC NULLS FIRST, return_reason ASC NULLS FIRST
"""
