"""Table building: calendar columns, dimension enrichment and cost estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.schema import RETURNS_COLUMNS


def with_calendar(df: DataFrame) -> DataFrame:
    """Add resolution_date (return_date + resolution_days, null with null days)
    and the quarter ('Q1'..'Q4'), month ('yyyy-MM') and year of return_date."""
    d = F.col("return_date")
    return df.withColumns(
        {
            "resolution_date": F.date_add(d, F.col("resolution_days")),
            "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
            "month": F.date_format(d, "yyyy-MM"),
            "year": F.year(d).cast("smallint"),
        }
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id; the table's repeated rows are exact copies."""
    return customers.dropDuplicates(["customer_id"])


def enrich_returns(
    raw: DataFrame, products: DataFrame, customers: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Raw return records in the 18-column returns layout.

    Adds category and product_price (the catalog's unit_price), region and
    customer_tier (from the customer row), and the calendar columns. With
    ``keep_unmatched`` false, records whose product or customer is unknown are
    dropped (inner joins); with true they keep null dimension columns (left
    joins). Both are shuffle joins on the dimension key: the dimensions grow
    with the data, and adaptive execution splits the partitions of hot keys.
    """
    how = "left" if keep_unmatched else "inner"
    prod = products.select("product_id", "category", F.col("unit_price").alias("product_price"))
    cust = unique_customers(customers).select("customer_id", "region", "customer_tier")
    return with_calendar(raw.join(prod, "product_id", how).join(cust, "customer_id", how)).select(*RETURNS_COLUMNS)


def estimate_return_cost(
    returns: DataFrame, profile: DataFrame, rate: float = 0.12, floor: float = 2.50, noise: float = 1.0
) -> DataFrame:
    """Estimated handling cost: max(floor, price x rate x category multiplier x noise).

    The product is computed in decimal arithmetic and rounded half away from
    zero to cents. The multiplier comes from the profile row with exactly the
    row's category; an unknown category or a null price gives a null estimate.
    The profile has one row per category, so the planner broadcasts it.
    """
    factor = "decimal(9,6)"
    mult = profile.select("category", F.col("cost_multiplier").cast(factor).alias("_mult"))
    raw = (
        F.col("product_price")
        * F.lit(rate).cast(factor)
        * F.col("_mult")
        * F.lit(noise).cast(factor)
    )
    estimate = F.when(
        F.col("product_price").isNotNull() & F.col("_mult").isNotNull(),
        F.round(F.greatest(raw, F.lit(floor).cast(factor)), 2),
    ).cast("decimal(10,2)")
    return returns.join(mult, "category", "left").select(
        "return_id", "category", "product_price", estimate.alias("estimated_cost")
    )


RETURN_COST_ESTIMATE_SQL = """
SELECT r.return_id, r.category, r.product_price,
       CAST(CASE WHEN r.product_price IS NOT NULL AND p.cost_multiplier IS NOT NULL THEN
         round(greatest(r.product_price * CAST(0.12 AS DECIMAL(10,4))
                        * CAST(p.cost_multiplier AS DECIMAL(10,4)) * CAST(1 AS DECIMAL(10,4)),
                        CAST(2.50 AS DECIMAL(10,4))), 2) END AS DECIMAL(10,2)) AS estimated_cost
FROM product_returns r LEFT JOIN category_profile p ON r.category = p.category
"""
