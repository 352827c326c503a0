"""Data-quality operators: load audit, constraint audit, row quarantine and
deduplication of the stored returns.

The declared constraints of the data model (NOT NULL everywhere, three
primary keys, two foreign keys, CSAT 1-5, VARCHAR limits) are not enforced on
write; these operators measure and isolate the rows that break them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.joins import flag_keys, flag_unmatched
from returnlens.schema import CSAT_RANGE, FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, RETURNS_COLUMNS


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Load audit: ``table_name, row_count`` per table; an empty table counts 0."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _csat_out_of_range(col: str = "customer_satisfaction") -> Column:
    low, high = CSAT_RANGE
    return F.col(col).isNotNull() & ~F.col(col).between(low, high)


def _too_long(col: str) -> Column:
    return F.char_length(F.col(col)) > MAX_LENGTHS[col]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name in MAX_LENGTHS]


def _checks_of(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(rule, column, per-row violation predicate) of the row-local rules of one table."""
    checks = [("not_null", c, F.col(c).isNull()) for c in df.columns]
    if "customer_satisfaction" in df.columns:
        checks.append(("range", "customer_satisfaction", _csat_out_of_range()))
    checks += [("max_length", c, _too_long(c)) for c in _string_columns(df)]
    return checks


def _one_row(values: list[tuple[str, str, str, Column]]) -> Column:
    """An ``inline`` argument turning aggregate columns into long-form rule rows."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("table_name"), F.lit(r).alias("rule"), F.lit(c).alias("column_name"),
                    v.cast("long").alias("violations"),
                )
                for t, r, c, v in values
            ]
        )
    )


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, rule, column_name), rules that pass included with 0.

    Row-local rules (not_null, range, max_length) are counted in one
    aggregation pass per table. primary_key violations are rows minus distinct
    non-null keys. foreign_key violations are fact rows whose key matches no
    dimension row: fact rows are first counted per key (map-side combined, so
    a hot key costs nothing extra), and only the distinct keys are joined.
    """
    parts = []
    for table, df in tables.items():
        checks = _checks_of(table, df)
        aggs = [F.count_if(pred).alias(f"_v{i}") for i, (_, _, pred) in enumerate(checks)]
        counted = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        values = [(table, r, c, F.col(f"_v{i}")) for i, (r, c, _) in enumerate(checks)]
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            distinct = df.select(key).where(F.col(key).isNotNull()).distinct().agg(F.count(F.lit(1)).alias("_keys"))
            counted = counted.crossJoin(distinct)
            values.append((table, "primary_key", key, F.col("_rows") - F.col("_keys")))
        parts.append(counted.select(_one_row(values)))
    fact = tables.get("product_returns")
    if fact is not None:
        for key, dim_table in FOREIGN_KEYS:
            if dim_table not in tables:
                continue
            dim_keys = tables[dim_table].select(key).where(F.col(key).isNotNull()).distinct()
            orphan_rows = (
                fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .join(dim_keys, key, "left_anti")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_v"))
            )
            parts.append(orphan_rows.select(_one_row([("product_returns", "foreign_key", key, F.col("_v"))])))
    order = F.array_position(F.array(*[F.lit(t) for t in tables]), F.col("table_name"))
    return reduce(DataFrame.unionByName, parts).orderBy(order, "rule", "column_name")


def broken_return_rules(held: DataFrame) -> DataFrame:
    """One line per held row and broken rule: ``return_id, rule, column_name``."""
    return held.select("return_id", F.explode("broken").alias("_b")).select("return_id", "_b.rule", "_b.column_name")


def quarantine_returns(returns: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The stored return rows that break a rule, with all columns and the array ``broken``
    of ``(rule, column_name)``.

    Rules: not_null (each null column), duplicate_key (return_id occurs on more
    than one row; every such row is listed), foreign_key (customer_id or
    product_id matches no dimension row), range (CSAT outside 1-5) and
    max_length. Rows breaking nothing are absent; repeated rows repeat.

    Repeated ids are found by a map-side-combined count per id, so a hot id
    never gathers its rows in one task; the fact is then flagged by joins
    against the (usually small) sets of repeated and unmatched keys.
    """
    repeated = returns.groupBy("return_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    with_dup = flag_keys(returns, "return_id", repeated, "_dup")
    flagged = flag_unmatched(with_dup, "customer_id", customers, "_fk_customer_id")
    flagged = flag_unmatched(flagged, "product_id", products, "_fk_product_id")
    checks = _checks_of("product_returns", returns.select(*RETURNS_COLUMNS))
    checks.append(("duplicate_key", "return_id", F.col("_dup")))
    checks += [("foreign_key", key, F.col(f"_fk_{key}")) for key, _ in FOREIGN_KEYS]
    broken = F.filter(
        F.array(
            *[F.when(pred, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"))) for r, c, pred in checks]
        ),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*RETURNS_COLUMNS, broken.alias("broken")).where(F.size("broken") > 0)


def dedup_returns(returns: DataFrame) -> DataFrame:
    """One row per return_id, keeping the most recent resolution of each return.

    Preference: latest resolution_date (null earliest), then greatest
    resolution_days (null lowest), then smallest customer_satisfaction,
    resolution_type and return_cost, then the remaining columns in table
    order, ascending with nulls first. Exact repeats collapse. Rows are dealt out by
    id before they are sorted: nearly all ids are on one row, so a sort of the
    tasks' input beforehand would take much memory and drop next to nothing.
    """
    first = ["resolution_date", "resolution_days", "customer_satisfaction", "resolution_type", "return_cost"]
    rest = [c for c in RETURNS_COLUMNS if c not in first and c != "return_id"]
    order = [
        F.desc_nulls_last("resolution_date"),
        F.desc_nulls_last("resolution_days"),
        F.asc_nulls_first("customer_satisfaction"),
        F.asc_nulls_first("resolution_type"),
        F.asc_nulls_first("return_cost"),
    ] + [F.asc_nulls_first(c) for c in rest]
    w = Window.partitionBy("return_id").orderBy(*order)
    return returns.repartition("return_id").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


DEDUP_RETURNS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY return_id
    ORDER BY resolution_date DESC NULLS LAST, resolution_days DESC NULLS LAST,
             customer_satisfaction ASC NULLS FIRST, resolution_type ASC NULLS FIRST, return_cost ASC NULLS FIRST,
             order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
             category ASC NULLS FIRST, region ASC NULLS FIRST, return_reason ASC NULLS FIRST,
             return_date ASC NULLS FIRST, product_price ASC NULLS FIRST, customer_tier ASC NULLS FIRST,
             quarter ASC NULLS FIRST, month ASC NULLS FIRST, year ASC NULLS FIRST) AS rn
  FROM product_returns)
WHERE rn = 1
"""

LOAD_AUDIT_SQL = """
SELECT 'product_returns' AS table_name, COUNT(*) AS row_count FROM product_returns
UNION ALL SELECT 'product_catalog', COUNT(*) FROM product_catalog
UNION ALL SELECT 'customer_accounts', COUNT(*) FROM customer_accounts
"""
