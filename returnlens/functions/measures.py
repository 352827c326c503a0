"""The report measures shared by every aggregate report.

A report aggregates in two steps. :func:`accumulators` adds integral running
totals (row count, cost in cents, day and CSAT sums and their non-null counts)
to a ``groupBy().agg()``; Spark computes them as partial aggregates before the
shuffle, so a hot group costs no more than a cold one. The finishing
functions then turn those totals into rounded outputs on the small aggregated
frame.

Conventions: counts are bigint, measures double; means skip nulls and are null
over no values; money and CSAT round to 2 decimals, days to 1, half away from
zero of the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.rounding import ratio, ratio_sql

# Accumulator column names; the leading underscore marks them as internal.
N = "_n"
COST_CENTS = "_cost_cents"
COST_N = "_cost_n"
DAYS_SUM = "_days_sum"
DAYS_N = "_days_n"
CSAT_SUM = "_csat_sum"
CSAT_N = "_csat_n"


def cents(col: str = "return_cost") -> Column:
    """A decimal(10,2) money column as whole cents (bigint)."""
    return (F.col(col) * 100).cast("long")


ACCUMULATOR_COLUMNS = (N, COST_CENTS, COST_N, DAYS_SUM, DAYS_N, CSAT_SUM, CSAT_N)


def is_preaggregated(df: DataFrame) -> bool:
    """Whether ``df`` already holds accumulator columns (rows are groups, not returns)."""
    return N in df.columns


def accumulators(
    df: DataFrame | None = None, *, cost: bool = True, days: bool = True, csat: bool = True
) -> list[Column]:
    """Integral aggregate columns from which all measures are finished.

    Over raw returns they count and sum the return columns; over a frame that
    is already aggregated (see :func:`is_preaggregated`) they add up its
    accumulators, so a report can roll up from a finer pre-aggregate.
    """
    if df is not None and is_preaggregated(df):
        names = [N]
        names += [COST_CENTS, COST_N] if cost else []
        names += [DAYS_SUM, DAYS_N] if days else []
        names += [CSAT_SUM, CSAT_N] if csat else []
        return [F.sum(c).alias(c) for c in names]
    cols = [F.count(F.lit(1)).alias(N)]
    if cost:
        cols += [F.sum(cents()).alias(COST_CENTS), F.count("return_cost").alias(COST_N)]
    if days:
        cols += [
            F.sum(F.col("resolution_days").cast("long")).alias(DAYS_SUM),
            F.count("resolution_days").alias(DAYS_N),
        ]
    if csat:
        cols += [
            F.sum(F.col("customer_satisfaction").cast("long")).alias(CSAT_SUM),
            F.count("customer_satisfaction").alias(CSAT_N),
        ]
    return cols


def rows() -> Column:
    """Row count of the group."""
    return F.col(N)


def total_cost() -> Column:
    """Sum of non-null return_cost (null when there is none), exact to the cent."""
    return F.col(COST_CENTS).cast("double") / F.lit(100)


def total_cost_whole() -> Column:
    """Sum of non-null return_cost rounded to whole units, as bigint."""
    return ratio(F.col(COST_CENTS), F.lit(100), 0).cast("long")


def avg_cost() -> Column:
    """Mean of non-null return_cost, 2 decimals."""
    return ratio(F.col(COST_CENTS), F.col(COST_N) * 100, 2)


def avg_days() -> Column:
    """Mean of non-null resolution_days, 1 decimal."""
    return ratio(F.col(DAYS_SUM), F.col(DAYS_N), 1)


def avg_csat() -> Column:
    """Mean of non-null customer_satisfaction, 2 decimals."""
    return ratio(F.col(CSAT_SUM), F.col(CSAT_N), 2)


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 x part / whole, rounded to ``places`` decimals."""
    part = F.col(part) if isinstance(part, str) else part
    return ratio(part * 100, whole, places)


def grand_total(col: str = N) -> Column:
    """Sum of ``col`` over all rows of an already aggregated frame.

    An unpartitioned window runs in one task, so use it only on aggregated
    frames whose row count is bounded by a small key domain.
    """
    return F.sum(col).over(Window.partitionBy())


# DuckDB SQL text for the same measures, used by the test SQL of each report.
SQL_ROWS = "COUNT(*)"
SQL_CENTS = "SUM(CAST(return_cost * 100 AS BIGINT))"
SQL_TOTAL_COST = f"CAST({SQL_CENTS} AS DOUBLE) / 100"
SQL_AVG_COST = ratio_sql(SQL_CENTS, "100 * COUNT(return_cost)", 2)
SQL_AVG_DAYS = ratio_sql("SUM(resolution_days)", "COUNT(resolution_days)", 1)
SQL_AVG_CSAT = ratio_sql("SUM(customer_satisfaction)", "COUNT(customer_satisfaction)", 2)


def sql_pct(part: str, whole: str, places: int = 2) -> str:
    """DuckDB SQL text for :func:`pct`."""
    return ratio_sql(f"100 * ({part})", whole, places)
