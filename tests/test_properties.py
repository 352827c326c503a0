"""Property tests on generated tables: exact rounding, report laws, and results
that do not depend on partitioning or row order.

Generated rows are made up for the test; they include nulls, repeated rows,
case and space variants, zero and negative days and out-of-range scores.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from returnlens.functions.rounding import ratio
from returnlens.operators import analysis, feed, quality, reports, slicing
from returnlens.schema import FEED_SCHEMA, RETURNS_COLUMNS, RETURNS_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

CATEGORIES = ["Electronics", "Apparel", "electronics", "Apparel ", None]
REGIONS = ["North", "South", " East", None]
REASONS = ["Defective / Damaged", "Changed Mind", "Arrived Late", None]


def test_ratio_matches_decimal_half_up(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**7), rng.choice([0, 1, 2])) for _ in range(3000)]
    pairs += [(5, 10, 0), (-5, 10, 0), (1005, 1000, 2), (-1005, 1000, 2), (1, 3, 2), (2, 3, 2), (0, 7, 1)]
    df = spark.createDataFrame(pairs, "n long, d long, k int")
    got = df.select(*[ratio(F.col("n"), F.col("d"), k).alias(f"r{k}") for k in (0, 1, 2)], "k").collect()
    for (n, d, k), row in zip(pairs, got):
        q = Decimal(abs(n)) / Decimal(d)
        exact = q.quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP)
        exact = -exact if n < 0 else exact
        assert row[k] == float(exact), (n, d, k)


def test_ratio_is_null_without_denominator(spark):
    row = spark.range(1).select(ratio(F.lit(5), F.lit(0), 2), ratio(F.lit(5), F.lit(None).cast("long"), 2)).first()
    assert tuple(row) == (None, None)


@st.composite
def returns_rows(draw):
    n = draw(st.integers(min_value=0, max_value=40))
    rows = []
    for i in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=draw(st.integers(0, 730)))
        days = draw(st.one_of(st.none(), st.integers(-2, 20)))
        cost = draw(st.one_of(st.none(), st.integers(0, 50000)))
        row = (
            f"RET-{draw(st.integers(0, max(n - 1, 0)))}", f"ORD-{draw(st.integers(0, 9))}",
            f"CUST-{draw(st.integers(0, 5))}", f"PROD-{draw(st.integers(0, 4))}",
            draw(st.sampled_from(CATEGORIES)), draw(st.sampled_from(REGIONS)), draw(st.sampled_from(REASONS)),
            draw(st.sampled_from(["Refund", "Exchange", None])), day,
            None if days is None else day + dt.timedelta(days=days), days,
            Decimal(draw(st.integers(100, 40000))) / 100, None if cost is None else Decimal(cost) / 100,
            draw(st.one_of(st.none(), st.integers(0, 6))), draw(st.sampled_from(["Gold", "gold", "Diamond", None])),
            f"Q{(day.month - 1) // 3 + 1}", day.strftime("%Y-%m"), day.year,
        )
        rows.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            rows.append(row)
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, RETURNS_SCHEMA)


@SETTINGS
@given(rows=returns_rows())
def test_report_laws(spark, rows):
    df = _frame(spark, rows)
    cats = reports.category_analysis(df).collect()
    assert sum(r.total_returns for r in cats) == len(rows)
    pareto = analysis.reason_pareto(df).collect()
    if rows:
        assert pareto[-1].cumulative_pct == 100.0
        assert all(a.cumulative_pct <= b.cumulative_pct for a, b in zip(pareto, pareto[1:]))
    heat_total = sum(r.cnt for r in reports.category_reason_heatmap(df).collect())
    assert heat_total == len(rows)


@SETTINGS
@given(rows=returns_rows(), parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = _frame(spark, rows)
    shuffled = _frame(spark, list(reversed(rows))).repartition(parts)
    for fn in (reports.kpi_summary, reports.sla_buckets, reports.resolution_types, analysis.reason_pareto,
               quality.dedup_returns):
        a, b = fn(df), fn(shuffled)
        if fn is quality.dedup_returns:
            assert sorted(a.collect()) == sorted(b.collect())
        else:
            assert a.collect() == b.collect(), fn.__name__


@SETTINGS
@given(rows=returns_rows())
def test_cube_lookup_equals_slice(spark, rows):
    df = _frame(spark, rows)
    cube = {(r.grouping_id, r.category, r.year): r for r in slicing.slice_cube(df).collect()}
    for category in ("Electronics", "Apparel "):
        for year in (2024, 2025):
            cards = slicing.kpi_cards(df, category=category, year=year).first()
            look = cube.get((5, category, year))
            if look is None:
                assert cards.total_returns == 0
            else:
                assert look.returns == cards.total_returns
                if look.cost_n:
                    assert int((look.cost_sum).quantize(Decimal(1), rounding=ROUND_HALF_UP)) == cards.total_cost


@SETTINGS
@given(rows=returns_rows())
def test_dedup_keeps_one_row_per_id(spark, rows):
    out = quality.dedup_returns(_frame(spark, rows))
    ids = [r.return_id for r in out.collect()]
    assert sorted(ids) == sorted({r[0] for r in rows})
    assert out.columns == RETURNS_COLUMNS


@SETTINGS
@given(rows=returns_rows())
def test_latest_state_ignores_arrival_order(spark, rows):
    base = dt.datetime(2025, 1, 1)
    records = [(r[0], r[1], r[2], r[3], r[6], r[7], r[8], r[10], r[12], r[13],
                base + dt.timedelta(hours=i % 7)) for i, r in enumerate(rows)]
    a = feed.latest_state(spark.createDataFrame(records, FEED_SCHEMA)).collect()
    b = feed.latest_state(spark.createDataFrame(list(reversed(records)), FEED_SCHEMA).repartition(3)).collect()
    assert sorted(a) == sorted(b)
