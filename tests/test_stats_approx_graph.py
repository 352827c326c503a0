"""Statistics, approximate answers, the customer graph and the CSAT model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from returnlens.operators import approx, graph, risk_model, statistics
from returnlens.sources.tables import read_category_profile, read_returns
from tests.conftest import assert_same, rows_of


def test_correlation_close_to_duckdb(spark, dataset):
    folder, con = dataset
    got = {(o, r): (p, c) for o, r, p, c in rows_of(statistics.csat_days_correlation(read_returns(spark, folder)))}
    base = "FROM product_returns WHERE resolution_days IS NOT NULL AND customer_satisfaction IS NOT NULL"
    exp = {(False, r): (p, c) for r, p, c in con.execute(
        f"SELECT return_reason, COUNT(*), corr(resolution_days, customer_satisfaction) {base} GROUP BY 1").fetchall()}
    p, c = con.execute(f"SELECT COUNT(*), corr(resolution_days, customer_satisfaction) {base}").fetchone()
    exp[(True, None)] = (p, c)
    assert set(got) == set(exp)
    for k, (pairs, corr) in exp.items():
        assert got[k][0] == pairs
        if corr is None or (isinstance(corr, float) and math.isnan(corr)):
            assert got[k][1] is None
        else:
            assert math.isclose(got[k][1], corr, rel_tol=1e-9, abs_tol=1e-12)


def test_returns_per_order(spark, dataset):
    folder, con = dataset
    df = statistics.returns_per_order_distribution(read_returns(spark, folder))
    assert_same(df, con, statistics.RETURNS_PER_ORDER_DISTRIBUTION_SQL)


def test_cost_to_price(spark, dataset):
    folder, con = dataset
    df = statistics.cost_to_price_ratio_by_category(read_returns(spark, folder))
    assert_same(df, con, statistics.COST_TO_PRICE_RATIO_BY_CATEGORY_SQL)


def test_cost_model_recovers_ratio(spark, dataset):
    folder, con = dataset
    got = rows_of(statistics.return_cost_model(read_returns(spark, folder), read_category_profile(spark, folder)))
    exp = dict(con.execute(
        "SELECT category, SUM(return_cost * product_price) / SUM(product_price * product_price) FROM product_returns "
        "WHERE return_cost IS NOT NULL AND product_price IS NOT NULL GROUP BY 1").fetchall())
    for category, _, beta, planned in got:
        assert math.isclose(beta, float(exp[category]), rel_tol=1e-9)


def test_approx_return_rate_within_bounds(spark, dataset):
    folder, con = dataset
    r, o, rate = approx.approx_return_rate(read_returns(spark, folder)).collect()[0]
    er, eo = con.execute("SELECT COUNT(DISTINCT return_id), COUNT(DISTINCT order_id) FROM product_returns").fetchone()
    assert abs(r - er) <= 0.03 * er and abs(o - eo) <= 0.03 * eo
    assert abs(rate - 100 * er / eo) <= 0.06 * 100 * er / eo


def test_approx_customers_within_bounds(spark, dataset):
    folder, con = dataset
    got = {k: (n, a) for k, n, a in rows_of(approx.approx_distinct_customers_by_region(read_returns(spark, folder)))}
    for region, n, exact in con.execute(
            "SELECT region, COUNT(*), COUNT(DISTINCT customer_id) FROM product_returns GROUP BY 1").fetchall():
        assert got[region][0] == n
        assert abs(got[region][1] - exact) <= (2 if exact < 100 else 0.03 * exact)


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_quantiles_meet_rank_rule(spark, dataset):
    folder, con = dataset
    groups = defaultdict(list)
    for region, d in con.execute(
            "SELECT region, resolution_days FROM product_returns WHERE resolution_days IS NOT NULL").fetchall():
        groups[region].append(d)
    for region, n, p50, p90, p99 in rows_of(approx.approx_resolution_days_quantiles(read_returns(spark, folder))):
        vals = groups[region]
        assert n == len(vals)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(vals, v, q), (region, q, v)


def test_cost_quantiles_meet_rank_rule(spark, dataset):
    folder, con = dataset
    groups = defaultdict(list)
    for cat, c in con.execute(
            "SELECT category, return_cost FROM product_returns WHERE return_cost IS NOT NULL").fetchall():
        groups[cat].append(c)
    for cat, n, med, p95 in rows_of(approx.approx_cost_quantiles_by_category(read_returns(spark, folder))):
        assert n == len(groups[cat])
        assert _rank_ok(groups[cat], med, 0.5) and _rank_ok(groups[cat], p95, 0.95)


def test_heavy_hitters_meet_guarantee(spark, dataset):
    folder, con = dataset
    got = {p: e for p, e, _ in rows_of(approx.heavy_hitter_products(read_returns(spark, folder).repartition(7)))}
    counts = dict(con.execute("SELECT product_id, COUNT(*) FROM product_returns GROUP BY 1").fetchall())
    n = sum(counts.values())
    for p, c in counts.items():
        if c > 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert counts[p] > 0.009 * n
        assert abs(est - counts[p]) <= 0.001 * n


def test_customer_groups_match_brute_force(spark, dataset):
    folder, con = dataset
    got = {c: (g, s) for c, g, s in rows_of(graph.shared_order_customer_groups(read_returns(spark, folder)))}
    pairs = con.execute("SELECT DISTINCT order_id, customer_id FROM product_returns").fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(list)
    for o, c in pairs:
        by_order[o].append(c)
    for cs in by_order.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in {c for _, c in pairs}:
        members[find(c)].append(c)
    exp = {}
    for ms in members.values():
        if len(ms) >= 2:
            for c in ms:
                exp[c] = (min(ms), len(ms))
    assert got == exp


def test_csat_model_beats_majority(spark, dataset):
    folder, _ = dataset
    row = risk_model.csat_risk_model(read_returns(spark, folder)).collect()[0]
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.auc > 0.6
    assert row.accuracy >= row.majority_accuracy - 0.01


def test_csat_scores_every_row(spark, dataset):
    folder, _ = dataset
    r = read_returns(spark, folder)
    model = risk_model.fit_csat_risk(r)
    scores = risk_model.score_csat_risk(model, r)
    assert scores.count() == r.count()
    assert scores.where("low_csat_probability < 0 OR low_csat_probability > 1").count() == 0


def test_group_sizes_add_up(spark, dataset):
    folder, _ = dataset
    rows = rows_of(graph.shared_order_customer_groups(read_returns(spark, folder)))
    sizes = Counter(g for _, g, _ in rows)
    assert all(sizes[g] == s for _, g, s in rows)
