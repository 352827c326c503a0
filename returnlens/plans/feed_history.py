"""The history of every return in the feed, and the months closed from it.

The history holds each state of a return with the time span in which it held. It
only depends on the records received, not on their order or repeats, so a
feed that is added again leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnlens.functions.dates import utc_date
from returnlens.operators.feed import STATE_ORDER_SQL, state_fields
from returnlens.schema import FEED_COLUMNS


def _states(records: DataFrame) -> DataFrame:
    """The record that counts of each return and moment of arrival."""
    return records.groupBy("return_id", "received_at").agg(F.max(F.struct(*state_fields()[1:])).alias("state")).select(
        "return_id", "received_at", "state.*").select(*FEED_COLUMNS)


def state_history(records: DataFrame) -> DataFrame:
    """All states of each return: the feed's columns and ``valid_until``, null for the current state.

    A state holds from its ``received_at`` until the next record of the return arrives.
    """
    following = F.lead("received_at").over(Window.partitionBy("return_id").orderBy("received_at"))
    return _states(records).withColumn("valid_until", following)


def latest_history(spark: SparkSession, history_dir: str) -> tuple[int, DataFrame | None]:
    """(newest complete version, its rows), or (-1, None) where no history was written yet."""
    try:
        newest = spark.read.schema("version long").json(f"{history_dir}/_commits").agg(F.max("version")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        newest = None
    return (-1, None) if newest is None else (newest, spark.read.parquet(f"{history_dir}/v={newest}"))


def add_to_history(spark: SparkSession, history_dir: str, feed: DataFrame) -> DataFrame:
    """Add the feed's records to the stored history and return it.

    A new version is written only if a record changes something, and counts once
    it is complete, so a run that was stopped can simply be repeated.
    """
    version, known = latest_history(spark, history_dir)
    records = feed.select(*FEED_COLUMNS)
    if known is not None:
        records = known.select(*FEED_COLUMNS).unionByName(records)
        if _states(records).subtract(known.select(*FEED_COLUMNS)).isEmpty():
            return known
    path = f"{history_dir}/v={version + 1}"
    state_history(records).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version + 1,)], "version long").coalesce(1).write.mode("overwrite").json(f"{history_dir}/_commits/v={version + 1}")
    return spark.read.parquet(path)


def close_months(history: DataFrame) -> DataFrame:
    """Each month's figures as known at its end (UTC), with later restatements apart.

    Columns: ``month, known_returns, open_returns, total_cost, new_cost,
    restated_cost``. ``new_cost`` comes from returns first received in the month,
    ``restated_cost`` is how much the cost of earlier ones changed; unknown costs
    count as 0. Months without records are included. Each return adds its changes to
    the months in which it changed, and running totals over the months give the rest.
    """
    money = "decimal(20,2)"
    closing = history.groupBy("return_id", F.trunc(utc_date("received_at"), "month").alias("start")).agg(
        F.max(F.struct("received_at", F.col("resolution_type").isNull().cast("long").alias("open"),
                       F.coalesce("return_cost", F.lit(0)).cast(money).alias("cost"))).alias("now"))
    changes = closing.withColumn("before", F.lag("now").over(Window.partitionBy("return_id").orderBy("start")))
    new, nothing = F.col("before").isNull(), F.lit(0).cast(money)
    monthly = changes.groupBy("start").agg(
        F.count_if(new).alias("known"), F.sum(F.col("now.open") - F.coalesce("before.open", F.lit(0))).alias("opened"),
        F.sum(F.when(new, F.col("now.cost")).otherwise(nothing)).cast(money).alias("new_cost"),
        F.sum(F.when(new, nothing).otherwise(F.col("now.cost") - F.col("before.cost"))).cast(money).alias("restated_cost"))
    calendar = monthly.agg(F.min("start").alias("first"), F.max("start").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("start"))
    so_far = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(monthly, "start", "left").fillna(0).select(
        F.date_format("start", "yyyy-MM").alias("month"), F.sum("known").over(so_far).alias("known_returns"),
        F.sum("opened").over(so_far).alias("open_returns"),
        F.sum(F.col("new_cost") + F.col("restated_cost")).over(so_far).cast(money).alias("total_cost"), "new_cost", "restated_cost")


CLOSE_MONTHS_SQL = """
WITH f AS (SELECT *, date_trunc('month', timezone('UTC', received_at)) AS m FROM return_feed),
c AS (SELECT unnest(range(MIN(m), MAX(m) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS e FROM f),
s AS (
  SELECT e, return_id, resolution_type, coalesce(return_cost, 0) AS cost, MIN(m) OVER (PARTITION BY e, return_id) AS first_month,
         row_number() OVER (PARTITION BY e, return_id ORDER BY {order}) AS rn
  FROM c JOIN f ON f.m <= c.e),
k AS (SELECT * FROM s WHERE rn = 1),
t AS (SELECT e, COUNT(*) AS known_returns, COUNT(*) FILTER (WHERE resolution_type IS NULL) AS open_returns, SUM(cost) AS total_cost,
             coalesce(SUM(cost) FILTER (WHERE first_month = e), 0) AS new_cost
      FROM k GROUP BY e)
SELECT strftime(e, '%Y-%m') AS month, known_returns, open_returns, CAST(total_cost AS DECIMAL(20,2)) AS total_cost,
       CAST(new_cost AS DECIMAL(20,2)) AS new_cost,
       CAST(total_cost - new_cost - coalesce(lag(total_cost) OVER (ORDER BY e), 0) AS DECIMAL(20,2)) AS restated_cost
FROM t ORDER BY e
""".format(order=STATE_ORDER_SQL)
