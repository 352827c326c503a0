"""Declared table schemas and value domains of the returns data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("return_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("resolution_type", T.StringType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("resolution_date", T.DateType()),
        T.StructField("resolution_days", T.IntegerType()),
        T.StructField("product_price", MONEY),
        T.StructField("return_cost", MONEY),
        T.StructField("customer_satisfaction", T.ShortType()),
        T.StructField("customer_tier", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("year", T.ShortType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("return_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("resolution_type", T.StringType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("resolution_days", T.IntegerType()),
        T.StructField("return_cost", MONEY),
        T.StructField("customer_satisfaction", T.ShortType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", MONEY),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("customer_tier", T.StringType()),
    ]
)

CATEGORY_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("weight_pct", T.IntegerType()),
        T.StructField("avg_price", MONEY),
        T.StructField("cost_multiplier", T.DoubleType()),
    ]
)

# Table name -> declared schema, as the tables are stored.
SCHEMAS = {
    "product_returns": RETURNS_SCHEMA,
    "return_feed": FEED_SCHEMA,
    "product_catalog": PRODUCTS_SCHEMA,
    "customer_accounts": CUSTOMERS_SCHEMA,
    "category_profile": CATEGORY_PROFILE_SCHEMA,
}

RETURNS_COLUMNS = RETURNS_SCHEMA.fieldNames()
FEED_COLUMNS = FEED_SCHEMA.fieldNames()

# Primary key of each base table.
PRIMARY_KEYS = {
    "product_returns": "return_id",
    "product_catalog": "product_id",
    "customer_accounts": "customer_id",
}

# Foreign keys of the fact table: (column, dimension table).
FOREIGN_KEYS = [
    ("customer_id", "customer_accounts"),
    ("product_id", "product_catalog"),
]

# Declared VARCHAR limits, in characters.
MAX_LENGTHS = {
    "return_id": 20,
    "order_id": 20,
    "customer_id": 20,
    "product_id": 20,
    "customer_tier": 20,
    "category": 50,
    "region": 30,
    "resolution_type": 30,
    "return_reason": 60,
    "quarter": 5,
    "month": 10,
    "product_name": 100,
    "customer_name": 100,
}

# The eight return reasons, most frequent first.
RETURN_REASONS = (
    "Defective / Damaged",
    "Wrong Item Sent",
    "Item Not as Described",
    "Changed Mind",
    "Sizing / Fit Issue",
    "Arrived Late",
    "Duplicate Order",
    "Gift / Unwanted",
)

# The four resolution types.
RESOLUTION_TYPES = ("Refund", "Exchange", "Store Credit", "Rejected")

# Customer tiers from highest to lowest; reports list them in this order.
TIER_ORDER = ("Platinum", "Gold", "Silver", "Bronze")

# CSAT scores are meant to lie in this closed range.
CSAT_RANGE = (1, 5)
