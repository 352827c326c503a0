"""Trends over time: month-over-month growth, rolling daily volume, monthly
service-level breaches per region, cost per region and reason, published figures
before and after a refresh, and year-over-year change per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions import measures as m
from returnlens.functions.rounding import ratio, ratio_sql


def _change_pct(new: str, old: str) -> F.Column:
    """100 x (new - old) / old, 2 decimals; null when old is 0."""
    return ratio((F.col(new) - F.col(old)) * 100, F.col(old), 2)


def monthly_category_growth(returns: DataFrame) -> DataFrame:
    """Per (category, month): returns, the previous calendar month's returns and the change in percent.

    The previous month is found by an equi-join on the computed calendar month
    (so a gap month counts 0), null-safe on category.
    """
    cur = returns.groupBy("category", "month").agg(F.count(F.lit(1)).alias("total_returns"))
    prev = cur.select(
        F.col("category").alias("_pcat"),
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM").alias("_pmonth"),
        F.col("total_returns").alias("_prev"),
    )
    joined = cur.join(
        prev, F.col("category").eqNullSafe(F.col("_pcat")) & (F.col("month") == F.col("_pmonth")), "left"
    )
    return (
        joined.select(
            "category",
            "month",
            "total_returns",
            F.coalesce(F.col("_prev"), F.lit(0).cast("long")).alias("prev_month_returns"),
        )
        .withColumn("mom_change_pct", _change_pct("total_returns", "prev_month_returns"))
        .orderBy(F.asc_nulls_first("category"), "month")
    )


MONTHLY_CATEGORY_GROWTH_SQL = f"""
WITH cur AS (SELECT category, month, COUNT(*) AS total_returns FROM product_returns GROUP BY category, month),
j AS (
  SELECT c.category, c.month, c.total_returns, coalesce(p.total_returns, 0) AS prev_month_returns
  FROM cur c LEFT JOIN cur p ON c.category IS NOT DISTINCT FROM p.category
   AND strftime(CAST(strptime(c.month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.month)
SELECT category, month, total_returns, prev_month_returns,
       {ratio_sql('100 * (total_returns - prev_month_returns)', 'prev_month_returns', 2)} AS mom_change_pct
FROM j ORDER BY category NULLS FIRST, month
"""


def daily_return_rolling(returns: DataFrame) -> DataFrame:
    """Daily returns with trailing 7- and 30-day totals, every calendar day included.

    The calendar spans the smallest to the largest return_date; the daily
    aggregate is left-joined onto it, so each trailing window is a fixed
    number of rows. The windows run over one row per day, a set bounded by
    the date span rather than by the data volume.
    """
    daily = returns.groupBy("return_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(m.cents()).alias("_cents")
    )
    calendar = returns.agg(F.min("return_date").alias("_lo"), F.max("return_date").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("return_date")
    )
    days = calendar.join(daily, "return_date", "left").select(
        "return_date",
        F.coalesce("_n", F.lit(0).cast("long")).alias("returns"),
        F.coalesce("_cents", F.lit(0).cast("long")).alias("_cents"),
    )
    w = Window.orderBy("return_date")
    return days.select(
        "return_date",
        "returns",
        F.sum("returns").over(w.rowsBetween(-6, 0)).alias("returns_7d"),
        F.sum("returns").over(w.rowsBetween(-29, 0)).alias("returns_30d"),
        (F.sum("_cents").over(w.rowsBetween(-6, 0)).cast("double") / 100).alias("cost_7d"),
    ).orderBy("return_date")


DAILY_RETURN_ROLLING_SQL = """
WITH cal AS (SELECT CAST(unnest(generate_series(MIN(return_date), MAX(return_date), INTERVAL 1 DAY)) AS DATE)
             AS return_date FROM product_returns),
d AS (SELECT return_date, COUNT(*) AS n, SUM(CAST(return_cost * 100 AS BIGINT)) AS cents
      FROM product_returns GROUP BY return_date),
j AS (SELECT cal.return_date, coalesce(d.n, 0) AS returns, coalesce(d.cents, 0) AS cents
      FROM cal LEFT JOIN d ON cal.return_date = d.return_date)
SELECT return_date, returns,
       CAST(SUM(returns) OVER (ORDER BY return_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS returns_7d,
       CAST(SUM(returns) OVER (ORDER BY return_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS returns_30d,
       CAST(SUM(cents) OVER (ORDER BY return_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS cost_7d
FROM j ORDER BY return_date
"""


def region_month_sla_breach(returns: DataFrame, target_days: int = 5) -> DataFrame:
    """Share of returns resolved later than ``target_days`` per region and month."""
    return (
        returns.groupBy("region", "month")
        .agg(*m.accumulators(cost=False, csat=False),
             F.count_if(F.col("resolution_days") > target_days).alias("breach_count"))
        .select(
            "region",
            "month",
            m.rows().alias("return_count"),
            "breach_count",
            m.pct("breach_count", m.N).alias("breach_pct"),
            m.avg_days().alias("avg_resolution_days"),
        )
        .orderBy(F.asc_nulls_first("region"), "month")
    )


REGION_MONTH_SLA_BREACH_SQL = f"""
SELECT region, month, COUNT(*) AS return_count, COUNT(*) FILTER (WHERE resolution_days > 5) AS breach_count,
       {m.sql_pct('COUNT(*) FILTER (WHERE resolution_days > 5)', 'COUNT(*)')} AS breach_pct,
       {m.SQL_AVG_DAYS} AS avg_resolution_days
FROM product_returns GROUP BY region, month ORDER BY region NULLS FIRST, month
"""


def year_over_year_category(returns: DataFrame, base_year: int = 2024, compare_year: int = 2025) -> DataFrame:
    """Returns and cost per category in two years and the change in returns, in percent.

    The year predicate is pushed to the scan; only categories with rows in
    either year appear.
    """
    y = F.col("year")
    return (
        returns.where(y.isin(base_year, compare_year))
        .groupBy("category")
        .agg(
            F.count_if(y == base_year).alias("returns_base"),
            F.count_if(y == compare_year).alias("returns_compare"),
            F.sum(F.when(y == base_year, m.cents())).alias("_cb"),
            F.sum(F.when(y == compare_year, m.cents())).alias("_cc"),
        )
        .select(
            "category",
            "returns_base",
            "returns_compare",
            (F.coalesce("_cb", F.lit(0)).cast("double") / 100).alias("cost_base"),
            (F.coalesce("_cc", F.lit(0)).cast("double") / 100).alias("cost_compare"),
            _change_pct("returns_compare", "returns_base").alias("returns_change_pct"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )


YEAR_OVER_YEAR_CATEGORY_SQL = f"""
WITH a AS (
  SELECT category, COUNT(*) FILTER (WHERE year = 2024) AS returns_base,
         COUNT(*) FILTER (WHERE year = 2025) AS returns_compare,
         coalesce(SUM(CAST(return_cost * 100 AS BIGINT)) FILTER (WHERE year = 2024), 0) AS cb,
         coalesce(SUM(CAST(return_cost * 100 AS BIGINT)) FILTER (WHERE year = 2025), 0) AS cc
  FROM product_returns WHERE year IN (2024, 2025) GROUP BY category)
SELECT category, returns_base, returns_compare, CAST(cb AS DOUBLE) / 100 AS cost_base,
       CAST(cc AS DOUBLE) / 100 AS cost_compare,
       {ratio_sql('100 * (returns_compare - returns_base)', 'returns_base', 2)} AS returns_change_pct
FROM a ORDER BY category NULLS FIRST
"""


def region_reason_cost_trend(returns: DataFrame) -> DataFrame:
    """Monthly returns and cost of each region and reason, with the mean cost of the last three months.

    Every pair has a row for each calendar month from the table's first to its
    last, also without returns. The mean is null in the table's first two months.
    The fact is read once; the calendar is laid over one row per pair.
    """
    pair = ["region", "return_reason"]
    monthly = returns.groupBy(*pair, F.trunc("return_date", "month").alias("start")).agg(
        F.count(F.lit(1)).alias("returns"), F.coalesce(F.sum(m.cents()), F.lit(0)).alias("cents"))
    table = Window.partitionBy()
    calendar = (
        monthly.groupBy(*pair).agg(
            F.min("start").alias("low"), F.max("start").alias("high"),
            F.map_from_entries(F.collect_list(F.struct("start", F.struct("returns", "cents")))).alias("months"))
        .withColumns({"low": F.min("low").over(table), "high": F.max("high").over(table)})
        .select(*pair, "months", F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("start"))
        .withColumn("found", F.try_element_at("months", F.col("start")))
        .select(*pair, "start", F.coalesce("found.returns", F.lit(0)).alias("returns"), F.coalesce("found.cents", F.lit(0)).alias("cents"))
    )
    last_three = Window.partitionBy(*pair).orderBy("start").rowsBetween(-2, 0)
    mean = F.when(F.count(F.lit(1)).over(last_three) == 3, ratio(F.sum("cents").over(last_three), F.lit(300), 2))
    return calendar.select(
        *pair, F.date_format("start", "yyyy-MM").alias("month"), "returns",
        ratio(F.col("cents"), F.lit(100), 2).alias("total_cost"), mean.alias("trailing_mean_cost"))


REGION_REASON_COST_TREND_SQL = f"""
WITH m AS (SELECT region, return_reason, date_trunc('month', return_date) AS d, COUNT(*) AS n,
                  CAST(coalesce(SUM(return_cost), 0) * 100 AS BIGINT) AS c FROM product_returns GROUP BY ALL),
cal AS (SELECT unnest(generate_series((SELECT MIN(d) FROM m), (SELECT MAX(d) FROM m), INTERVAL 1 MONTH)) AS d),
g AS (SELECT p.region, p.return_reason, cal.d, coalesce(n, 0) AS n, coalesce(c, 0) AS c
      FROM (SELECT DISTINCT region, return_reason FROM m) p CROSS JOIN cal
      LEFT JOIN m ON m.d = cal.d AND m.region IS NOT DISTINCT FROM p.region AND m.return_reason IS NOT DISTINCT FROM p.return_reason)
SELECT region, return_reason, strftime(d, '%Y-%m') AS month, n AS returns, {ratio_sql('c', '100', 2)} AS total_cost,
       CASE WHEN COUNT(*) OVER w = 3 THEN {ratio_sql('SUM(c) OVER w', '300', 2)} END AS trailing_mean_cost
FROM g WINDOW w AS (PARTITION BY region, return_reason ORDER BY d ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def published_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each month's published figures differ between two versions of the returns table.

    Per month of ``return_date`` found in either: distinct returns and total cost
    before and after, 0 where a version has none.
    """
    sides = [
        returns.groupBy(F.date_format("return_date", "yyyy-MM").alias("month")).agg(
            F.countDistinct("return_id").alias(f"returns_{side}"), F.sum("return_cost").alias(f"cost_{side}"))
        for side, returns in (("before", before), ("after", after))
    ]
    figures = [F.coalesce(f"returns_{side}", F.lit(0)).alias(f"returns_{side}") for side in ("before", "after")]
    figures += [F.coalesce(f"cost_{side}", F.lit(0)).cast("decimal(20,2)").alias(f"cost_{side}") for side in ("before", "after")]
    return sides[0].join(sides[1], "month", "full").select("month", *figures)


def cost_change_drivers(returns: DataFrame, base_year: int = 2024, compared_year: int = 2025) -> DataFrame:
    """Why return cost changed between two years, per category, region and return reason.

    ``cost_change`` is the sum of ``volume_effect`` (all returns grew), ``mix_effect``
    (the group's share of them changed) and ``handling_effect`` (its returns became
    dearer). The change of a group that is new is all mix. Returns without a known
    cost are left out, null labels are a group of their own, and repeated rows count
    each time. All effects are exact to the cent, half away from zero.
    """
    in_year = lambda year: F.col("year") == year
    groups = (
        returns.where(F.col("return_cost").isNotNull() & F.col("year").isin(base_year, compared_year)).groupBy("category", "region", "return_reason")
        .agg(F.count_if(in_year(base_year)).alias("n0"), F.count_if(in_year(compared_year)).alias("n1"),
             F.coalesce(F.sum(F.when(in_year(base_year), m.cents())), F.lit(0)).alias("s0"),
             F.coalesce(F.sum(F.when(in_year(compared_year), m.cents())), F.lit(0)).alias("s1"))
    )
    every = Window.partitionBy()
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("n0", "n1", "s0", "s1")}
    all0, all1 = (F.sum(c).over(every).cast("decimal(18,0)") for c in ("n0", "n1"))
    new, hundred = F.col("n0") == 0, F.lit(100).cast("decimal(3,0)")
    # Integers over integers: n0 * c0 is the group's cost s0 in the base year.
    change = ratio(wide["s1"] - wide["s0"], F.lit(100), 2)
    volume = ratio((all1 - all0) * wide["s0"], all0 * hundred, 2)
    mix = ratio((wide["n1"] * all0 - all1 * wide["n0"]) * wide["s0"], wide["n0"] * all0 * hundred, 2)
    handling = ratio(wide["s1"] * wide["n0"] - wide["n1"] * wide["s0"], wide["n0"] * hundred, 2)
    return groups.select(
        "category", "region", "return_reason", change.alias("cost_change"), F.when(new, 0.0).otherwise(volume).alias("volume_effect"),
        F.when(new, change).otherwise(mix).alias("mix_effect"), F.when(new | (F.col("n1") == 0), 0.0).otherwise(handling).alias("handling_effect"))
