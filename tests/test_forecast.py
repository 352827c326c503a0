"""The forecast against months it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from returnlens import jobs
from returnlens.operators.forecast import backtest_forecast, forecast_returns
from returnlens.sources.tables import read_returns
from tests.conftest import data_dir, rows_of


def test_forecast_of_held_out_months(spark):
    returns = read_returns(spark, data_dir("sf0.01")).where("category in ('Beauty', 'Electronics', 'Apparel', 'Home & Kitchen')")
    month = F.date_format("return_date", "yyyy-MM")
    start = returns.agg(F.add_months(F.trunc(F.max("return_date"), "month"), -2)).first()[0]
    actual = {r[:2]: r[2] for r in rows_of(returns.groupBy("category", month).count())}
    found = rows_of(forecast_returns(returns.where(F.col("return_date") < F.lit(start))))
    assert len(found) == 12
    last = F.date_format(F.add_months(F.lit(start), -1), "yyyy-MM")
    previous = dict(rows_of(returns.where(month == last).groupBy("category").count()))
    error = sum(abs(r[2] - actual[r[:2]]) for r in found)
    repeat_error = sum(abs(previous[r[0]] - actual[r[:2]]) for r in found)
    assert error < repeat_error
    assert error < 0.15 * sum(actual[r[:2]] for r in found)
    assert sum(r[3] <= actual[r[:2]] <= r[4] for r in found) >= 9


def test_steady_returns_go_on(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2025-01-01', DATE'2025-04-10')) AS return_date")
    returns = days.select("return_date", F.col("return_date").cast("string").alias("return_id"), F.lit(None).cast("string").alias("category"), F.lit(2.5).cast("decimal(10,2)").alias("return_cost"))
    rows = sorted(rows_of(forecast_returns(returns)))
    assert [(r[1], r[2], r[5]) for r in rows] == [("2025-05", 31.0, 77.5), ("2025-06", 30.0, 75.0), ("2025-07", 31.0, 77.5)]
    assert rows_of(forecast_returns(returns.limit(0))) == []


def test_seasons_are_learned(spark):
    """Three years with ten returns a day in winter and two in other months."""
    days = spark.sql("SELECT explode(sequence(DATE'2022-01-01', DATE'2024-12-31')) AS return_date")
    daily = F.when(F.month("return_date").isin(12, 1, 2), 10).otherwise(2)
    returns = days.withColumn("i", F.explode(F.sequence(F.lit(1), daily))).select(
        "return_date", F.concat_ws("-", "return_date", "i").alias("return_id"), F.lit("A").alias("category"), F.lit(1).alias("return_cost"))
    found = {r.month: r.returns for r in forecast_returns(returns).collect()}
    assert found["2025-01"] > 2.5 * found["2025-03"]
    error = backtest_forecast(returns).selectExpr("sum(abs(actual_returns - forecast_returns))", "sum(abs(actual_returns - baseline_returns))").first()
    assert error[0] < 0.6 * error[1]


def test_backtest(spark, dataset):
    folder, con = dataset
    found = jobs.return_forecast_backtest(spark, folder).collect()
    categories = {r.category for r in found}
    assert len({r[:3] for r in found}) == len(found) == 18 * len(categories)
    assert min(r.forecast_returns for r in found) >= 0
    assert sum(abs(r.forecast_returns - r.actual_returns) for r in found) <= 1.5 * sum(abs(r.baseline_returns - r.actual_returns) for r in found)


def test_backtest_does_not_look_ahead(spark):
    returns = read_returns(spark, data_dir("sf0.001"))
    cut = returns.agg(F.add_months(F.trunc(F.max("return_date"), "month"), -2)).first()[0]
    later = returns.where(F.col("return_date") >= F.lit(cut))
    changed = returns.union(later.withColumn("return_id", F.concat("return_id", F.lit("x"))))
    made_before = lambda df: {r[:3]: r[4:] for r in rows_of(df.where(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -F.col("months_ahead")) < F.lit(cut)))}
    before = made_before(backtest_forecast(returns))
    assert before and before == made_before(backtest_forecast(changed))
