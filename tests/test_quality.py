"""Load audit, constraint audit, quarantine and deduplication."""

from __future__ import annotations

from collections import Counter

from returnlens.operators import quality
from returnlens.schema import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, SCHEMAS
from returnlens.sources.tables import read_base_tables, read_customers, read_products, read_returns
from tests.conftest import assert_same, rows_of


def test_table_counts(spark, dataset):
    folder, con = dataset
    got = dict(rows_of(quality.table_counts(read_base_tables(spark, folder))))
    for t in ("product_returns", "product_catalog", "customer_accounts"):
        assert got[t] == con.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0]


def test_table_counts_empty_table_is_zero(spark, dataset):
    folder, _ = dataset
    tables = read_base_tables(spark, folder)
    tables["product_catalog"] = tables["product_catalog"].limit(0)
    assert dict(rows_of(quality.table_counts(tables)))["product_catalog"] == 0


def _expected_audit(con) -> dict[tuple[str, str, str], int]:
    exp = {}
    for t in ("product_returns", "product_catalog", "customer_accounts"):
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall()]
        for c in cols:
            exp[(t, "not_null", c)] = con.execute(f"SELECT COUNT(*) FROM {t} WHERE {c} IS NULL").fetchone()[0]
            if c in MAX_LENGTHS:
                exp[(t, "max_length", c)] = con.execute(
                    f"SELECT COUNT(*) FROM {t} WHERE length({c}) > {MAX_LENGTHS[c]}").fetchone()[0]
        k = PRIMARY_KEYS[t]
        exp[(t, "primary_key", k)] = con.execute(f"SELECT COUNT(*) - COUNT(DISTINCT {k}) FROM {t}").fetchone()[0]
    exp[("product_returns", "range", "customer_satisfaction")] = con.execute(
        "SELECT COUNT(*) FROM product_returns WHERE customer_satisfaction NOT BETWEEN 1 AND 5").fetchone()[0]
    for key, dim in FOREIGN_KEYS:
        exp[("product_returns", "foreign_key", key)] = con.execute(
            f"SELECT COUNT(*) FROM product_returns r WHERE NOT EXISTS "
            f"(SELECT 1 FROM {dim} d WHERE d.{key} = r.{key})").fetchone()[0]
    return exp


def test_constraint_audit(spark, dataset):
    folder, con = dataset
    got = {(t, r, c): v for t, r, c, v in rows_of(quality.constraint_audit(read_base_tables(spark, folder)))}
    assert got == _expected_audit(con)


def test_quarantine_counts_match_audit(spark, dataset):
    folder, con = dataset
    q = quality.quarantine_returns(read_returns(spark, folder), read_products(spark, folder),
                                   read_customers(spark, folder))
    got = Counter((r, c) for _, r, c in rows_of(quality.broken_return_rules(q)))
    audit = _expected_audit(con)
    for (t, rule, col), v in audit.items():
        if t == "product_returns" and rule != "primary_key":
            assert got.get((rule, col), 0) == v, (rule, col)
    dup_rows = con.execute(
        "SELECT COUNT(*) FROM product_returns WHERE return_id IN "
        "(SELECT return_id FROM product_returns GROUP BY 1 HAVING COUNT(*) > 1)").fetchone()[0]
    assert got.get(("duplicate_key", "return_id"), 0) == dup_rows


def test_dedup(spark, dataset):
    folder, con = dataset
    assert_same(quality.dedup_returns(read_returns(spark, folder)), con, quality.DEDUP_RETURNS_SQL, ordered=False)


def test_dedup_sorts_after_the_shuffle(spark, capsys):
    """No task sorts its whole input; each sorts only the ids dealt to it."""
    quality.dedup_returns(spark.createDataFrame([], SCHEMAS["product_returns"])).explain()
    above, below = capsys.readouterr().out.rsplit("Exchange", 1)
    assert "Sort" in above and "Sort" not in below
