"""Returns set against the orders that were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.rounding import ratio, ratio_sql
from returnlens.operators.quality import DEDUP_RETURNS_SQL, dedup_returns
from returnlens.plans.workspace import materialise, run_folder

# Rows of sales and returns that one task groups by order.
ROWS_PER_TASK = 500_000


def true_return_rate(sales: DataFrame, returns: DataFrame, within_days: int = 30) -> DataFrame:
    """Returns per order placed, by the month of the order.

    An order is placed on the earliest date of its lines. ``returns`` counts
    distinct return ids; ``returned_30d_pct`` is the share of orders with a return
    within ``within_days`` of the order, which makes recent months comparable.
    Repeated rows change nothing and returns of unknown orders are left out.
    """
    orders = sales.groupBy("order_id").agg(F.min("order_date").alias("placed"))
    returned = returns.select("order_id", "return_id", "return_date").distinct().join(orders, "order_id")
    age = F.datediff("return_date", "placed")
    per_order = returned.groupBy("order_id").agg(
        F.countDistinct("return_id").alias("n"), F.max(age.between(0, within_days).cast("int")).alias("early"))
    return (
        orders.join(per_order, "order_id", "left").groupBy(F.date_format("placed", "yyyy-MM").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders_placed"), F.count("n").alias("returned_orders"),
             F.coalesce(F.sum("n"), F.lit(0)).alias("returns"), F.coalesce(F.sum("early"), F.lit(0)).alias("_early"))
        .select("order_month", "orders_placed", "returned_orders", "returns",
                ratio(F.col("returns") * 100, F.col("orders_placed"), 2).alias("return_rate_pct"),
                ratio(F.col("_early") * 100, F.col("orders_placed"), 2).alias("returned_30d_pct"))
        .orderBy("order_month")
    )


TRUE_RETURN_RATE_SQL = f"""
WITH o AS (SELECT order_id, MIN(order_date) AS placed FROM sales_lines GROUP BY order_id),
r AS (SELECT o.order_id, COUNT(DISTINCT return_id) AS n,
             MAX(CASE WHEN return_date - placed BETWEEN 0 AND 30 THEN 1 ELSE 0 END) AS early
      FROM product_returns p JOIN o ON p.order_id = o.order_id GROUP BY o.order_id)
SELECT strftime(placed, '%Y-%m') AS order_month, COUNT(*) AS orders_placed, COUNT(n) AS returned_orders,
       CAST(coalesce(SUM(n), 0) AS BIGINT) AS returns,
       {ratio_sql('100 * coalesce(SUM(n), 0)', 'COUNT(*)', 2)} AS return_rate_pct,
       {ratio_sql('100 * coalesce(SUM(early), 0)', 'COUNT(*)', 2)} AS returned_30d_pct
FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY 1 ORDER BY 1
"""


def product_return_rate(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Returns per unit sold of every catalog product, beside the rate of its category.

    Finds products that come back unusually often rather than merely sell well.
    Repeated rows count once, an unknown quantity as 0; sales and returns of
    products outside the catalog are left out. A rate is null where nothing was sold.
    """
    sold = sales.distinct().groupBy("product_id").agg(F.sum("quantity").alias("units"))
    returned = returns.select("product_id", "return_id").distinct().groupBy("product_id").agg(F.count("return_id").alias("n"))
    rates = products.select("product_id", "product_name", "category").join(sold, "product_id", "left").join(
        returned, "product_id", "left").select(
        "product_id", "product_name", "category",
        F.coalesce("units", F.lit(0)).alias("units_sold"), F.coalesce("n", F.lit(0)).alias("returns"))
    by_category = rates.groupBy("category").agg(
        ratio(F.sum("returns") * 100, F.sum("units_sold"), 2).alias("category_rate_pct"))
    return rates.join(by_category, "category").select(
        "product_id", "product_name", "category", "units_sold", "returns",
        ratio(F.col("returns") * 100, F.col("units_sold"), 2).alias("return_rate_pct"), "category_rate_pct")


PRODUCT_RETURN_RATE_SQL = f"""
WITH s AS (SELECT product_id, SUM(quantity) AS units FROM (SELECT DISTINCT * FROM sales_lines) GROUP BY product_id),
r AS (SELECT product_id, COUNT(DISTINCT return_id) AS n FROM product_returns GROUP BY product_id),
p AS (SELECT c.product_id, product_name, category, CAST(coalesce(units, 0) AS BIGINT) AS units_sold, coalesce(n, 0) AS returns
      FROM product_catalog c LEFT JOIN s ON c.product_id = s.product_id LEFT JOIN r ON c.product_id = r.product_id)
SELECT *, {ratio_sql('100 * returns', 'units_sold', 2)} AS return_rate_pct,
       {ratio_sql('100 * SUM(returns) OVER (PARTITION BY category)', 'SUM(units_sold) OVER (PARTITION BY category)', 2)}
         AS category_rate_pct
FROM p
"""


def check_against_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Whether each return fits what was sold: ``return_id, order_id, product_id, return_date, status``.

    ``status`` is the first that applies: ``no_sale`` (unknown order),
    ``other_product`` (the order has no such product), ``before_order`` (returned
    before the order's first date), ``over_returned`` (more returns of the product
    on the order than units bought; not judged when a quantity is unknown) or
    ``matched``. Repeated rows in either table change nothing.
    """
    lines = sales.distinct()
    orders = lines.groupBy("order_id").agg(F.min("order_date").alias("placed"))
    bought = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.when(F.count("quantity") == F.count(F.lit(1)), F.sum("quantity")).alias("units"))
    claims = returns.select("return_id", "order_id", "product_id", "return_date").distinct()
    claimed = claims.groupBy("order_id", "product_id").agg(F.countDistinct("return_id").alias("claimed"))
    status = (
        F.when(F.col("placed").isNull(), "no_sale")
        .when(F.col("lines").isNull(), "other_product")
        .when(F.col("return_date") < F.col("placed"), "before_order")
        .when(F.col("claimed") > F.col("units"), "over_returned")
        .otherwise("matched")
    )
    return (
        claims.join(claimed, ["order_id", "product_id"]).join(bought, ["order_id", "product_id"], "left")
        .join(orders, "order_id", "left")
        .select("return_id", "order_id", "product_id", "return_date", status.alias("status"))
    )


CHECK_AGAINST_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_lines),
r AS (SELECT DISTINCT return_id, order_id, product_id, return_date FROM product_returns)
SELECT *, CASE
  WHEN order_id NOT IN (SELECT order_id FROM s) THEN 'no_sale'
  WHEN (order_id, product_id) NOT IN (SELECT (order_id, product_id) FROM s) THEN 'other_product'
  WHEN return_date < (SELECT MIN(order_date) FROM s WHERE s.order_id = r.order_id) THEN 'before_order'
  WHEN (SELECT COUNT(DISTINCT return_id) FROM product_returns p WHERE p.order_id = r.order_id AND p.product_id = r.product_id)
     > (SELECT CASE WHEN COUNT(*) = COUNT(quantity) THEN SUM(quantity) END FROM s
        WHERE s.order_id = r.order_id AND s.product_id = r.product_id) THEN 'over_returned'
  ELSE 'matched' END AS status
FROM r
"""


def expected_returns_reserve(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Returns still to come from orders already placed, and their cost, per order month.

    Columns: ``order_month, returns_so_far, expected_returns, expected_cost``. The
    returns of an order month grow with its age as those of earlier order months did
    (the chain ladder of insurance reserves). An order is placed on the earliest date of its lines;
    orders placed after the month of the latest return, and returns of unknown
    orders, are left out. Each return counts once, in its latest resolution. The cost
    of a return to come is the mean cost of all returns. Without returns there is no result.
    """
    folder = run_folder(sales.sparkSession, "returns-reserve")
    current = materialise(dedup_returns(returns).select("order_id", "return_date", "return_cost"), f"{folder}/returns")
    facts = returns.agg(F.trunc(F.max("return_date"), "month").alias("_last")).crossJoin(
        current.agg(F.avg(F.col("return_cost").cast("double")).alias("_mean_cost")))
    months_between = lambda later, earlier: (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")
    # Lines are dealt out by order before they are grouped, so no task holds more orders than its share of the lines.
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, sales.count() // ROWS_PER_TASK)
    orders = materialise(sales.select("order_id", "order_date").repartition(tasks, "order_id").groupBy("order_id").agg(
        F.trunc(F.min("order_date"), "month").alias("placed")), f"{folder}/orders")
    known = orders.select("placed").distinct().crossJoin(F.broadcast(facts)).where(F.col("placed") <= F.col("_last")).withColumn(
        "n", months_between("_last", "placed"))
    by_age = current.join(orders, "order_id").groupBy(
        "placed", F.greatest(months_between("return_date", "placed"), F.lit(0)).alias("age")).agg(F.count(F.lit(1)).alias("returned"))

    # From here on there is one row per order month and age.
    so_far = F.sum(F.coalesce("returned", F.lit(0))).over(Window.partitionBy("placed").orderBy("age"))
    triangle = (
        known.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("n")))).join(by_age, ["placed", "age"], "left")
        .withColumn("total", so_far).withColumn("next", F.lead("total").over(Window.partitionBy("placed").orderBy("age")))
    )
    growth = triangle.where("next IS NOT NULL").groupBy("age").agg((F.sum("next") / F.nullif(F.sum("total"), F.lit(0))).alias("growth"))
    to_come = growth.select(F.col("age").alias("n"), F.product(F.coalesce("growth", F.lit(1.0))).over(Window.orderBy(F.desc("age"))).alias("factor"))
    expected = F.col("total") * (F.coalesce("factor", F.lit(1.0)) - 1)
    return triangle.where("age = n").join(to_come, "n", "left").select(
        F.date_format("placed", "yyyy-MM").alias("order_month"), F.col("total").alias("returns_so_far"),
        expected.alias("expected_returns"), (expected * F.col("_mean_cost")).alias("expected_cost"))


def products_returned_together(sales: DataFrame, returns: DataFrame, most_paired: int = 100) -> DataFrame:
    """Pairs of products that came back from the same order, and how much more often than by chance.

    Columns: ``product_a, product_b, orders_together, a_returned, b_returned,
    both_returned, lift``. ``lift`` above 1 means that the two come back together more
    often than their own returns among these orders explain. Repeated rows and
    quantities change nothing; rows without an order or product are left out.

    The products of an order are paired with each other only up to ``most_paired`` of
    them. Larger orders are asked for the pairs of the result alone, so
    their pairs never multiply.
    """
    folder = run_folder(sales.sparkSession, "returned-together")
    # All lines of an order are brought together before repeats are dropped, in tasks of equal size however many lines there are.
    both = sales.select("order_id", "product_id", F.lit(1).alias("sold"), F.lit(0).alias("back")).unionByName(
        returns.select("order_id", "product_id", F.lit(0).alias("sold"), F.lit(1).alias("back")))
    tasks = max(sales.sparkSession.sparkContext.defaultParallelism, both.count() // ROWS_PER_TASK)
    lines = both.dropna().repartition(tasks, "order_id").groupBy("order_id", "product_id").agg(
        F.max("sold").alias("sold"), F.max("back").alias("back")).where("sold = 1").drop("sold")
    order = Window.partitionBy("order_id")
    lines = lines.withColumns({"size": F.count(F.lit(1)).over(order), "came_back": F.sum("back").over(order)}).where("size > 1")
    lines = materialise(lines, f"{folder}/lines")
    side = lambda rows, name: rows.select("order_id", F.col("product_id").alias(f"product_{name}"), F.col("back").alias(name))
    paired = lambda rows: side(rows, "a").join(side(rows, "b"), "order_id").where("product_a < product_b")

    small, large = lines.where(F.col("size") <= most_paired), lines.where(F.col("size") > most_paired)
    together = paired(small)
    if not large.isEmpty():
        wanted = materialise(
            paired(lines.where("back = 1 AND came_back > 1")).select("product_a", "product_b").distinct(), f"{folder}/pairs")
        together = together.unionByName(
            side(large, "a").join(wanted, "product_a").join(side(large, "b"), ["order_id", "product_b"]).select(*together.columns))
    return (
        together.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"), F.sum("a").alias("a_returned"), F.sum("b").alias("b_returned"),
             F.sum(F.col("a") * F.col("b")).alias("both_returned"))
        .where("both_returned > 0")
        .withColumn("lift", F.col("both_returned").cast("double") * F.col("orders_together") / (F.col("a_returned").cast("double") * F.col("b_returned")))
    )


PRODUCTS_RETURNED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id, CAST((order_id, product_id) IN (SELECT (order_id, product_id) FROM product_returns) AS INTEGER) AS back
           FROM sales_lines),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together, CAST(SUM(a.back) AS BIGINT) AS a_returned,
             CAST(SUM(b.back) AS BIGINT) AS b_returned, CAST(SUM(a.back * b.back) AS BIGINT) AS both_returned
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT *, CAST(both_returned * orders_together AS DOUBLE) / (a_returned * b_returned) AS lift FROM p WHERE both_returned > 0
"""

EXPECTED_RETURNS_RESERVE_SQL = """
WITH o AS (SELECT order_id, date_trunc('month', MIN(order_date)) AS placed FROM sales_lines GROUP BY order_id),
r AS (SELECT * FROM ({dedup})),
v AS (SELECT (SELECT date_trunc('month', MAX(return_date)) FROM product_returns) AS last, AVG(CAST(return_cost AS DOUBLE)) AS mean_cost FROM r),
m AS (SELECT DISTINCT placed, date_diff('month', placed, last) AS n FROM o, v WHERE placed <= last),
c AS (SELECT m.placed, m.n, a.age, (SELECT COUNT(*) FROM r JOIN o ON r.order_id = o.order_id
        WHERE o.placed = m.placed AND greatest(date_diff('month', o.placed, r.return_date), 0) <= a.age) AS total
      FROM m, (SELECT unnest(range(0, 1000)) AS age) a WHERE a.age <= m.n),
g AS (SELECT c.age, CASE WHEN SUM(c.total) = 0 THEN 1 ELSE SUM(d.total) / SUM(c.total) END AS growth
      FROM c JOIN c d ON c.placed = d.placed AND d.age = c.age + 1 GROUP BY c.age)
SELECT strftime(placed, '%Y-%m') AS order_month, total AS returns_so_far,
       total * (coalesce((SELECT product(growth) FROM g WHERE g.age >= c.n), 1) - 1) AS expected_returns,
       total * (coalesce((SELECT product(growth) FROM g WHERE g.age >= c.n), 1) - 1) * mean_cost AS expected_cost
FROM c, v WHERE age = n
""".format(dedup=DEDUP_RETURNS_SQL)
