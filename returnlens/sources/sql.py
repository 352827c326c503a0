"""Ad-hoc SQL over the returns tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Expose ``tables`` as temporary views under their names (replacing earlier
    views of the same name) and run ``query`` with Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# An example statement: returns, cost and catalog coverage per category.
CATEGORY_CATALOG_SQL = """
SELECT r.category,
       COUNT(*) AS returns,
       SUM(r.return_cost) AS total_cost,
       COUNT(DISTINCT r.customer_id) AS customers,
       COUNT(DISTINCT p.product_id) AS catalog_products_returned
FROM product_returns r
LEFT JOIN product_catalog p ON r.product_id = p.product_id
GROUP BY r.category
ORDER BY returns DESC, r.category
"""
