"""The raw return feed: current state per return, validation, lateness,
open backlog and the upsert into the stored returns table.

A return can arrive several times: an open record, a later closed one, and
corrections. Exact repeat deliveries share ``received_at``, and so may records that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.functions.dates import due_date, utc_date
from returnlens.functions.rounding import ratio, ratio_sql
from returnlens.operators.prepare import enrich_returns
from returnlens.plans.joins import flag_unmatched, split_by_keys
from returnlens.plans.workspace import materialise, run_folder
from returnlens.schema import CSAT_RANGE, FEED_COLUMNS, RESOLUTION_TYPES, RETURN_REASONS, RETURNS_COLUMNS

LATE_AFTER_DAYS = 30


# Columns that decide between differing records of a return that arrived together, in table order.
_TIE_COLUMNS = [c for c in FEED_COLUMNS if c not in ("return_id", "received_at")]


def state_fields() -> list[Column]:
    """What makes a record the most current one of its return, most important first.

    The latest arrival counts; of records that arrived together a resolved one, then
    the greatest value in the first column that differs (null lowest). The most
    current record is thus the maximum of a struct of these fields, which a
    streaming aggregation can keep as its state.
    """
    return [F.col("received_at"), F.col("resolution_type").isNotNull().alias("resolved"), *map(F.col, _TIE_COLUMNS)]


STATE_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("received_at", "(resolution_type IS NOT NULL)", *_TIE_COLUMNS))


def latest_state(feed: DataFrame) -> DataFrame:
    """The most recently received record of each return_id, all columns unchanged.

    A ``row_number() == 1`` filter over a window per return_id; Spark applies
    it as a partial group limit before the shuffle, so repeat deliveries and
    superseded records are dropped early.
    """
    w = Window.partitionBy("return_id").orderBy(*(c.desc_nulls_last() for c in state_fields()))
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


FEED_LATEST_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY {STATE_ORDER_SQL}) AS rn FROM return_feed)
WHERE rn = 1
"""


def merge_feed(
    returns: DataFrame, feed: DataFrame, products: DataFrame, customers: DataFrame, *, reduced: bool = False
) -> DataFrame:
    """Upsert the feed into the stored returns by return_id.

    Every stored row whose return_id appears in the feed is replaced by one row:
    the id's latest feed record, enriched (an unknown product or customer keeps
    null dimension columns). Other stored rows stay exactly as stored, repeats
    included. Applying the same feed twice gives the same table. Only stored rows that
    the feed may replace are shuffled to find out. ``reduced`` says that the feed is
    already down to the latest record of each return, so that it isn't shuffled for that again.
    """
    states = feed if reduced else latest_state(feed)
    current = enrich_returns(states.drop("received_at"), products, customers, keep_unmatched=True)
    candidates, others = split_by_keys(returns, "return_id", feed.select("return_id"))
    kept = candidates.join(feed.select("return_id"), "return_id", "left_anti").unionByName(others)
    return kept.select(*RETURNS_COLUMNS).unionByName(current.select(*RETURNS_COLUMNS))


def lag_days() -> Column:
    """Days from a record's due date to the UTC date it arrived."""
    return F.datediff(utc_date("received_at"), due_date())


def late_arrivals(feed: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of return_date: records, late records (lag > ``late_after`` days),
    late share (2 decimals) and the largest lag."""
    return (
        feed.withColumn("_lag", lag_days())
        .groupBy(F.date_format("return_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_lag") > late_after).alias("late_records"),
            F.max("_lag").alias("max_lag_days"),
        )
        .select("month", "records", "late_records",
                ratio(F.col("late_records") * 100, F.col("records"), 2).alias("late_pct"), "max_lag_days")
        .orderBy(F.asc_nulls_first("month"))
    )


def open_backlog(feed: DataFrame) -> DataFrame:
    """Returns whose current state is open, with days open up to the feed's last arrival day."""
    as_of = feed.agg(F.max(utc_date("received_at")).alias("_as_of"))
    return (
        latest_state(feed)
        .where(F.col("resolution_type").isNull())
        .crossJoin(as_of)
        .select("return_id", "customer_id", "product_id", "return_date",
                F.datediff("_as_of", "return_date").alias("open_days"))
    )


def _not_in(col: str, values: tuple[str, ...]) -> Column:
    return ~F.col(col).isin(list(values))


def feed_rule_checks(flagged: DataFrame) -> list[tuple[str, Column]]:
    """(rule, predicate) of each feed validation rule; orphan flags must be present."""
    low, high = CSAT_RANGE
    csat = F.col("customer_satisfaction")
    return [
        ("orphan_product", F.col("_orphan_product")),
        ("orphan_customer", F.col("_orphan_customer")),
        ("csat_range", csat.isNotNull() & ~csat.between(low, high)),
        ("unknown_reason", F.col("return_reason").isNull() | _not_in("return_reason", RETURN_REASONS)),
        ("unknown_resolution", F.col("resolution_type").isNotNull() & _not_in("resolution_type", RESOLUTION_TYPES)),
        ("negative_days", F.col("resolution_days") < 0),
    ]


def flag_feed(feed: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The feed with a ``_failed`` array of the names of the rules each record breaks."""
    flagged = flag_unmatched(feed, "product_id", products, "_orphan_product")
    flagged = flag_unmatched(flagged, "customer_id", customers, "_orphan_customer")
    failed = F.filter(F.array(*[F.when(pred, F.lit(rule)) for rule, pred in feed_rule_checks(flagged)]),
                      lambda x: x.isNotNull())
    return flagged.withColumn("_failed", failed).drop("_orphan_product", "_orphan_customer")


def feed_quarantine(feed: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per feed record and rule it breaks: ``return_id, received_at, rule``."""
    return flag_feed(feed, products, customers).select(
        "return_id", "received_at", F.explode("_failed").alias("rule")
    )


def split_feed(feed: DataFrame, products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, held records): only records breaking no rule go on to the merge.

    Held records keep all their columns and the array ``rules`` of the rules they
    break, so they can be mended and merged later. The flagged feed is stored
    once below the session's checkpoint folder and both parts read it there.
    """
    flagged = materialise(flag_feed(feed, products, customers), run_folder(feed.sparkSession, "flagged-feed"))
    clean = flagged.where(F.size("_failed") == 0).select(*FEED_COLUMNS)
    held = flagged.where(F.size("_failed") > 0).select(*FEED_COLUMNS, F.col("_failed").alias("rules"))
    return clean, held


def broken_feed_rules(held: DataFrame) -> DataFrame:
    """One row per held record and rule it breaks: ``return_id, received_at, rule``."""
    return held.select("return_id", "received_at", F.explode("rules").alias("rule"))


_DUE_SQL = "(return_date + CAST(coalesce(resolution_days, 0) AS INTEGER))"
_ARRIVAL_DAY_SQL = "CAST(timezone('UTC', received_at) AS DATE)"

FEED_LATE_ARRIVALS_SQL = f"""
SELECT strftime(return_date, '%Y-%m') AS month, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE {_ARRIVAL_DAY_SQL} - {_DUE_SQL} > 30) AS late_records,
       {ratio_sql("100 * COUNT(*) FILTER (WHERE " + _ARRIVAL_DAY_SQL + " - " + _DUE_SQL + " > 30)", "COUNT(*)", 2)}
         AS late_pct,
       CAST(MAX({_ARRIVAL_DAY_SQL} - {_DUE_SQL}) AS INTEGER) AS max_lag_days
FROM return_feed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

FEED_OPEN_BACKLOG_SQL = f"""
WITH latest AS ({FEED_LATEST_STATE_SQL}),
as_of AS (SELECT MAX({_ARRIVAL_DAY_SQL}) AS d FROM return_feed)
SELECT return_id, customer_id, product_id, return_date, CAST(as_of.d - return_date AS INTEGER) AS open_days
FROM latest, as_of WHERE resolution_type IS NULL ORDER BY return_id
"""

_REASONS_SQL = ", ".join("'" + r + "'" for r in RETURN_REASONS)
_RESOLUTIONS_SQL = ", ".join("'" + r + "'" for r in RESOLUTION_TYPES)

FEED_QUARANTINE_SQL = f"""
WITH f AS (
  SELECT f.*,
         f.product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL) AS op,
         f.customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) AS oc
  FROM return_feed f)
SELECT return_id, received_at, rule FROM (
  SELECT return_id, received_at, 'orphan_product' AS rule FROM f WHERE op OR product_id IS NULL
  UNION ALL SELECT return_id, received_at, 'orphan_customer' FROM f WHERE oc OR customer_id IS NULL
  UNION ALL SELECT return_id, received_at, 'csat_range' FROM f
    WHERE customer_satisfaction IS NOT NULL AND customer_satisfaction NOT BETWEEN 1 AND 5
  UNION ALL SELECT return_id, received_at, 'unknown_reason' FROM f
    WHERE return_reason IS NULL OR return_reason NOT IN ({_REASONS_SQL})
  UNION ALL SELECT return_id, received_at, 'unknown_resolution' FROM f
    WHERE resolution_type IS NOT NULL AND resolution_type NOT IN ({_RESOLUTIONS_SQL})
  UNION ALL SELECT return_id, received_at, 'negative_days' FROM f WHERE resolution_days < 0)
"""

_ENRICH_SELECT_SQL = """
SELECT f.return_id, f.order_id, f.customer_id, f.product_id, p.category, c.region, f.return_reason,
       f.resolution_type, f.return_date, CAST(f.return_date + f.resolution_days AS DATE) AS resolution_date,
       f.resolution_days, p.unit_price AS product_price, f.return_cost, f.customer_satisfaction,
       c.customer_tier, 'Q' || CAST(quarter(f.return_date) AS VARCHAR) AS quarter,
       strftime(f.return_date, '%Y-%m') AS month, CAST(year(f.return_date) AS SMALLINT) AS year
"""

RETURNS_ENRICH_SQL = _ENRICH_SELECT_SQL + """
FROM return_feed f
JOIN product_catalog p ON f.product_id = p.product_id
JOIN (SELECT DISTINCT customer_id, region, customer_tier FROM customer_accounts) c ON f.customer_id = c.customer_id
"""

RETURNS_FEED_MERGE_SQL = f"""
WITH latest AS ({FEED_LATEST_STATE_SQL}),
cur AS ({_ENRICH_SELECT_SQL}
  FROM latest f
  LEFT JOIN product_catalog p ON f.product_id = p.product_id
  LEFT JOIN (SELECT DISTINCT customer_id, region, customer_tier FROM customer_accounts) c
    ON f.customer_id = c.customer_id)
SELECT * FROM product_returns WHERE return_id NOT IN (SELECT return_id FROM latest)
UNION ALL SELECT * FROM cur
"""


def observed_resolution_times(feed: DataFrame) -> DataFrame:
    """Resolution time as the feed observed it, against the stated resolution days.

    One row per return_id: ``first_seen`` (UTC date of its first record),
    ``first_closed`` (UTC date of its first record with a resolution type,
    null while open), ``observed_days`` between them, ``stated_days`` (the
    resolution_days of its current record) and ``gap_days`` = observed minus
    stated. One partial-aggregated pass per return.
    """
    closed_at = F.when(F.col("resolution_type").isNotNull(), F.col("received_at"))
    per_return = feed.groupBy("return_id").agg(
        F.min("received_at").alias("_first"),
        F.min(closed_at).alias("_closed"),
        F.max(F.struct(*state_fields())).alias("_current"),
    )
    observed = F.datediff(utc_date("_closed"), utc_date("_first"))
    return per_return.select(
        "return_id",
        utc_date("_first").alias("first_seen"),
        utc_date("_closed").alias("first_closed"),
        observed.alias("observed_days"),
        F.col("_current.resolution_days").alias("stated_days"),
        (observed - F.col("_current.resolution_days")).alias("gap_days"),
    )


OBSERVED_RESOLUTION_TIMES_SQL = f"""
WITH cur AS ({FEED_LATEST_STATE_SQL}),
t AS (
  SELECT return_id, CAST(timezone('UTC', MIN(received_at)) AS DATE) AS first_seen,
         CAST(timezone('UTC', MIN(received_at) FILTER (WHERE resolution_type IS NOT NULL)) AS DATE) AS first_closed
  FROM return_feed GROUP BY return_id)
SELECT t.return_id, t.first_seen, t.first_closed, CAST(t.first_closed - t.first_seen AS INTEGER) AS observed_days,
       cur.resolution_days AS stated_days,
       CAST(t.first_closed - t.first_seen AS INTEGER) - cur.resolution_days AS gap_days
FROM t JOIN cur ON t.return_id = cur.return_id ORDER BY t.return_id
"""
