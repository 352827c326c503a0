"""Read the stored tables with their declared schemas.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder. Reading with the declared schema (instead of inferring) fails fast on a
type drift and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnlens.schema import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_returns")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "return_feed")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_accounts")


def read_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_profile")


def read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The fact table and its two dimensions, keyed by table name."""
    return {
        "product_returns": read_returns(spark, data_dir),
        "product_catalog": read_products(spark, data_dir),
        "customer_accounts": read_customers(spark, data_dir),
    }
