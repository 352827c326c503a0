"""The dashboard's data work: slices, KPI cards, filtered panels, the heatmap
table, a pre-aggregated cube for instant slicing, and the filter options.

Filters are keyword arguments; ``None`` leaves a dimension unrestricted.
Matching is exact, so a null value never matches a set filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.labels import band
from returnlens.functions.rounding import ratio, ratio_sql
from returnlens.operators import reports
from returnlens.plans.workspace import materialise, run_folder

# Dashboard filter name -> column of product_returns.
FILTER_COLUMNS = {"category": "category", "region": "region", "year": "year", "reason": "return_reason"}


def slice_returns(
    returns: DataFrame,
    category: str | None = None,
    region: str | None = None,
    year: int | None = None,
    reason: str | None = None,
) -> DataFrame:
    """The returns rows of one dashboard slice: an AND of equality filters.

    Plain column predicates reach the Parquet scan as pushed filters, and a
    year filter prunes partitions of a table stored by year and month.
    """
    chosen = {"category": category, "region": region, "year": year, "reason": reason}
    out = returns
    for name, value in chosen.items():
        if value is not None:
            out = out.where(F.col(FILTER_COLUMNS[name]) == F.lit(value))
    return out


SLICE_RETURNS_SQL = "SELECT * FROM product_returns WHERE category = 'Electronics' AND year = 2025"


def _cards() -> list[Column]:
    """The five KPI cards from the report measures."""
    return [
        m.rows().alias("total_returns"),
        F.coalesce(m.total_cost_whole(), F.lit(0).cast("long")).alias("total_cost"),
        F.when(F.col(m.N) == 0, F.lit(0.0)).otherwise(m.avg_cost()).alias("avg_cost"),
        m.avg_days().alias("avg_resolution_days"),
        m.avg_csat().alias("avg_csat"),
    ]


def kpi_cards(
    returns: DataFrame,
    category: str | None = None,
    region: str | None = None,
    year: int | None = None,
    reason: str | None = None,
) -> DataFrame:
    """The five KPI cards of one slice; an empty slice gives 0, 0, 0, null, null."""
    sliced = slice_returns(returns, category, region, year, reason)
    return sliced.agg(*m.accumulators()).select(*_cards())


KPI_CARDS_SQL = f"""
SELECT COUNT(*) AS total_returns,
       coalesce(CAST({ratio_sql(m.SQL_CENTS, '100', 0)} AS BIGINT), 0) AS total_cost,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE {m.SQL_AVG_COST} END AS avg_cost,
       {m.SQL_AVG_DAYS} AS avg_resolution_days, {m.SQL_AVG_CSAT} AS avg_csat
FROM product_returns WHERE category = 'Apparel' AND region = 'North' AND year = 2024
"""


def filter_panel(
    returns: DataFrame,
    category: str | None = None,
    region: str | None = None,
    year: int | None = None,
    reason: str | None = None,
) -> DataFrame:
    """Dashboard panels with filters applied only where a panel has the dimension.

    Reports are computed over all rows and then filtered, so shares are not
    recomputed. The service-level and resolution panels pass through whole.
    One row per kept panel row: ``panel, label, return_count``. All six panels
    roll up from one grouping-sets aggregate of the returns (a few hundred
    rows), written once to a run folder under the checkpoint folder, so the
    fact table is scanned once.
    """

    def panel(name: str, report: DataFrame, label: str, count: str, column: str | None, value) -> DataFrame:
        if column is not None and value is not None:
            report = report.where(F.col(column) == F.lit(value))
        return report.select(F.lit(name).alias("panel"), F.col(label).cast("string").alias("label"),
                             F.col(count).alias("return_count"))

    base = materialise(reports.report_base(returns), run_folder(returns.sparkSession, "filter-panel"))

    def rolled(report: str) -> DataFrame:
        return reports.base_for(base, reports.REPORT_KEY_SETS[report])

    parts = [
        panel("category", reports.category_analysis(rolled("category_analysis")), "category", "total_returns",
              "category", category),
        panel("region", reports.region_analysis(rolled("region_analysis")), "region", "total_returns",
              "region", region),
        panel("reason", reports.reason_analysis(rolled("reason_analysis")), "return_reason", "return_count",
              "return_reason", reason),
        panel("monthly", reports.monthly_trend(rolled("monthly_trend")), "month", "total_returns", "year", year),
        panel("sla", reports.sla_buckets(rolled("sla_buckets")), "sla_bucket", "return_count", None, None),
        panel("resolution", reports.resolution_types(rolled("resolution_types")), "resolution_type",
              "return_count", None, None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heatmap_detail(
    returns: DataFrame, category: str | None = None, reason: str | None = None, k: int = 20
) -> DataFrame:
    """The dashboard heatmap table: the first ``k`` heatmap cells, then the filters.

    ``avg_cost`` = total_cost / cnt; ``bar_pct`` = cost relative to the largest
    kept cell; ``cost_share_pct`` = cost relative to all cells before the limit;
    ``csat_risk`` and ``cost_band`` band the rounded CSAT and cost.
    """
    cells = (
        reports.category_reason_cells(returns)
        .select(
            "category",
            "return_reason",
            m.rows().alias("cnt"),
            F.col(m.COST_CENTS).alias("_cents"),
            m.total_cost().alias("total_cost"),
            m.avg_csat().alias("avg_csat"),
        )
        .withColumn("_all_cents", F.sum("_cents").over(Window.partitionBy()))
        .orderBy(*reports.heatmap_order())
        .limit(k)
    )
    for column, value in (("category", category), ("return_reason", reason)):
        if value is not None:
            cells = cells.where(F.col(column) == F.lit(value))
    csat = F.col("avg_csat")
    return cells.select(
        "category",
        "return_reason",
        "cnt",
        "total_cost",
        "avg_csat",
        ratio(F.col("_cents"), F.col("cnt") * 100, 2).alias("avg_cost"),
        ratio(F.col("_cents") * 100, F.max("_cents").over(Window.partitionBy()), 0).alias("bar_pct"),
        ratio(F.col("_cents") * 100, F.col("_all_cents"), 1).alias("cost_share_pct"),
        F.when(csat < 2.3, "high").when(csat < 2.8, "med").otherwise("low").alias("csat_risk"),
        band(F.col("total_cost"), 50000, 20000).alias("cost_band"),
    ).orderBy(*reports.heatmap_order())


_CELL_CENTS_SQL = "SUM(CAST(return_cost * 100 AS BIGINT))"
HEATMAP_DETAIL_SQL = f"""
WITH cells AS (
  SELECT category, return_reason, COUNT(*) AS cnt, {_CELL_CENTS_SQL} AS cents, {m.SQL_TOTAL_COST} AS total_cost,
         {m.SQL_AVG_CSAT} AS avg_csat, SUM({_CELL_CENTS_SQL}) OVER () AS all_cents
  FROM product_returns GROUP BY category, return_reason
  ORDER BY total_cost DESC NULLS LAST, category NULLS FIRST, return_reason NULLS FIRST LIMIT 20),
kept AS (SELECT *, MAX(cents) OVER () AS max_cents FROM cells WHERE category = 'Electronics')
SELECT category, return_reason, cnt, total_cost, avg_csat,
       {ratio_sql('cents', '100 * cnt', 2)} AS avg_cost,
       {ratio_sql('100 * cents', 'max_cents', 0)} AS bar_pct,
       {ratio_sql('100 * cents', 'all_cents', 1)} AS cost_share_pct,
       CASE WHEN avg_csat < 2.3 THEN 'high' WHEN avg_csat < 2.8 THEN 'med' ELSE 'low' END AS csat_risk,
       CASE WHEN total_cost > 50000 THEN 'high' WHEN total_cost > 20000 THEN 'med' ELSE 'low' END AS cost_band
FROM kept ORDER BY total_cost DESC NULLS LAST, category NULLS FIRST, return_reason NULLS FIRST
"""


def slice_cube(returns: DataFrame) -> DataFrame:
    """Sums and counts for every subset of (category, region, year, return_reason).

    The fact table is first aggregated to the finest grain (one partial-
    aggregated shuffle); ``cube`` then expands only those few rows into the 16
    grouping sets. ``grouping_id`` has bit 8 for category, 4 region, 2 year and
    1 return_reason, set when that column is rolled up, so a null key is told
    from 'all'. Means and distinct counts do not add up, so only sums and
    non-null counts are stored; a slice mean is ``cost_sum / cost_n``.
    """
    keys = ["category", "region", "year", "return_reason"]
    fine = returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("returns"),
        F.sum("return_cost").alias("cost_sum"),
        F.count("return_cost").alias("cost_n"),
        F.sum(F.col("resolution_days").cast("long")).alias("days_sum"),
        F.count("resolution_days").alias("days_n"),
        F.sum(F.col("customer_satisfaction").cast("long")).alias("csat_sum"),
        F.count("customer_satisfaction").alias("csat_n"),
    )
    return fine.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("returns").alias("returns"),
        F.sum("cost_sum").cast("decimal(20,2)").alias("cost_sum"),
        F.sum("cost_n").alias("cost_n"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.sum("csat_sum").alias("csat_sum"),
        F.sum("csat_n").alias("csat_n"),
    ).select("grouping_id", *keys, "returns", "cost_sum", "cost_n", "days_sum", "days_n", "csat_sum", "csat_n")


SLICE_CUBE_SQL = """
SELECT CAST(GROUPING(category, region, year, return_reason) AS INTEGER) AS grouping_id,
       category, region, year, return_reason, COUNT(*) AS returns,
       CAST(SUM(return_cost) AS DECIMAL(20,2)) AS cost_sum, COUNT(return_cost) AS cost_n,
       CAST(SUM(resolution_days) AS BIGINT) AS days_sum, COUNT(resolution_days) AS days_n,
       CAST(SUM(customer_satisfaction) AS BIGINT) AS csat_sum, COUNT(customer_satisfaction) AS csat_n
FROM product_returns GROUP BY CUBE (category, region, year, return_reason)
"""


def filter_options(returns: DataFrame) -> DataFrame:
    """Distinct non-null values offered by the four filter drop-downs.

    One scan unpivots the four columns into (dimension, value) pairs; the
    distinct is partially aggregated per partition before its shuffle.
    """
    wide = returns.select(
        F.col("category").alias("category"),
        F.col("region").alias("region"),
        F.col("year").cast("string").alias("year"),
        F.col("return_reason").alias("reason"),
    )
    order = F.array_position(F.array(*[F.lit(d) for d in FILTER_COLUMNS]), F.col("dimension"))
    return (
        wide.unpivot([], list(FILTER_COLUMNS), "dimension", "value")
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy(order, "value")
    )


FILTER_OPTIONS_SQL = """
SELECT dimension, value FROM (
  SELECT DISTINCT 'category' AS dimension, category AS value, 1 AS o FROM product_returns WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'region', region, 2 FROM product_returns WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), 3 FROM product_returns WHERE year IS NOT NULL
  UNION ALL SELECT DISTINCT 'reason', return_reason, 4 FROM product_returns WHERE return_reason IS NOT NULL)
ORDER BY o, value
"""


def lookup_slices(cube: DataFrame, slices: list[tuple[str | None, str | None, int | None, str | None]]) -> DataFrame:
    """The KPI cards of many slices ``(category, region, year, reason)`` from a stored :func:`slice_cube`.

    None leaves a filter unset. Each different slice gives one row, with 0, 0, 0,
    null, null if it holds no returns; the returns themselves are not read.
    """
    wanted = cube.sparkSession.createDataFrame(
        [(*s, sum(bit for value, bit in zip(s, (8, 4, 2, 1)) if value is None)) for s in dict.fromkeys(slices)],
        "category string, region string, year smallint, reason string, level int")
    keys = (("category", "category"), ("region", "region"), ("year", "year"), ("return_reason", "reason"))
    same = cube["grouping_id"] == wanted["level"]
    for stored, asked in keys:
        same &= cube[stored].eqNullSafe(wanted[asked])
    found = wanted.join(cube, same, "left").select(
        *(wanted[asked] for _, asked in keys), F.coalesce("returns", F.lit(0).cast("long")).alias(m.N),
        (F.col("cost_sum") * 100).cast("long").alias(m.COST_CENTS), F.col("cost_n").alias(m.COST_N),
        F.col("days_sum").alias(m.DAYS_SUM), F.col("days_n").alias(m.DAYS_N), F.col("csat_sum").alias(m.CSAT_SUM), F.col("csat_n").alias(m.CSAT_N))
    return found.select(*(asked for _, asked in keys), *_cards())
