"""Forecast of return volume and cost, to plan handling staff and budget.

Each category's returns per day follow a level, smoothed over the last year, times
the usual season of the month. How fast the level forgets and how much of the season counts
is chosen per category by the errors that each choice would have made in the past
year; a plain yearly mean stays unless another choice was clearly better.
The returns are reduced to one row per category and month before any of this.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weight of a month in the level, relative to the month after it.
MEMORY = (1.0, 0.8, 0.5)
# Share of the usual season that is applied.
SEASON = (0.0, 0.5, 1.0)
# A choice replaces the plain mean if its past errors were below this share of the mean's.
CLEARLY_BETTER = 0.9
# Months ahead that past errors are taken from.
TESTED_AHEAD = 3
# Standard deviations between the forecast and the ends of its range (90% of months).
RANGE_WIDTH = 1.645


def _rates(counts: np.ndarray, days: np.ndarray, first: int, ahead: int, memory: float, season: float) -> np.ndarray:
    """Returns per day in the ``ahead`` months after ``counts``, which begin in calendar month ``first``."""
    if not len(counts):
        return np.zeros(ahead)
    usual = np.ones(12)
    if season:
        around = [slice(max(0, i - 6), i + 6) for i in range(len(counts))]
        level = np.array([counts[a].sum() / days[a].sum() for a in around])
        ratio = np.divide(counts / days, level, out=np.ones(len(counts)), where=level > 0)
        for month in range(12):
            seen = ratio[(month - first) % 12::12]
            usual[month] = max(0.1, 1 + season * (seen.mean() - 1)) if len(seen) else 1
    months = (first + np.arange(len(counts) + ahead)) % 12
    last = slice(max(0, len(counts) - 12), len(counts))
    weight = memory ** np.arange(last.stop - last.start)[::-1]
    return (weight * counts[last] / usual[months[last]]).sum() / (weight * days[last]).sum() * usual[months[len(counts):]]


def project(counts: np.ndarray, days: np.ndarray, first: int, ahead: int) -> tuple[np.ndarray, float]:
    """Returns per day in the months to come, and the variance of a month's count in past forecasts."""
    errors = {}
    for choice in product(MEMORY, SEASON):
        missed = [
            counts[end:end + TESTED_AHEAD] - days[end:end + TESTED_AHEAD] * _rates(counts[:end], days[:end], first, TESTED_AHEAD, *choice)[:len(counts) - end]
            for end in range(max(1, len(counts) - 12), len(counts))]
        errors[choice] = np.concatenate(missed) if missed else np.zeros(1)
    size = {choice: np.abs(missed).sum() for choice, missed in errors.items()}
    plain, best = (MEMORY[0], SEASON[0]), min(size, key=size.get)
    chosen = best if size[best] < CLEARLY_BETTER * size[plain] else plain
    return _rates(counts, days, first, ahead, *chosen), float(np.mean(errors[chosen] ** 2))


def _monthly(returns: DataFrame) -> DataFrame:
    """Returns and cost per category and month, with the first and last date of all returns."""
    span = returns.agg(F.min("return_date").alias("first"), F.max("return_date").alias("last"))
    return returns.groupBy("category", F.trunc("return_date", "month").alias("start")).agg(
        F.countDistinct("return_id").alias("n"), F.coalesce(F.sum("return_cost"), F.lit(0)).cast("double").alias("cost")
    ).crossJoin(F.broadcast(span))


def _series(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per month from the table's first to its last: ``n``, ``cost`` and the ``days`` that the table covers."""
    first, last = pd.Timestamp(rows["first"].iloc[0]), pd.Timestamp(rows["last"].iloc[0])
    months = pd.period_range(first, last, freq="M")
    series = rows.set_index(pd.PeriodIndex(pd.to_datetime(rows["start"]), freq="M"))[["n", "cost"]].reindex(months, fill_value=0)
    days = months.days_in_month.to_numpy().astype(float)
    days[0] -= first.day - 1
    days[-1] -= last.days_in_month - last.day
    return series.assign(days=days)


def forecast_returns(returns: DataFrame, months: int = 3) -> DataFrame:
    """Expected returns and cost per category for the ``months`` calendar months after the latest return.

    Columns: ``category, month, returns, returns_low, returns_high, return_cost``.
    Returns are counted by ``return_id``. The range follows from the errors of past
    forecasts, and the cost from the last year's cost per return. Null is a category
    of its own; categories without returns in the last twelve months are left out.
    """
    def outlook(rows: pd.DataFrame) -> pd.DataFrame:
        series = _series(rows)
        year = series[-12:]
        rates, variance = project(series["n"].to_numpy(float), series["days"].to_numpy(), series.index[0].month - 1, months)
        coming = pd.period_range(series.index[-1] + 1, periods=months if year["n"].sum() else 0, freq="M")
        expected = rates[:len(coming)] * coming.days_in_month.to_numpy()
        spread = RANGE_WIDTH * np.sqrt(np.maximum(variance, expected))
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "month": coming.strftime("%Y-%m"), "returns": expected.round(1),
            "returns_low": np.maximum(expected - spread, 0).round(1), "returns_high": (expected + spread).round(1),
            "return_cost": (expected * year["cost"].sum() / max(year["n"].sum(), 1)).round(2)})

    return _monthly(returns).groupBy("category").applyInPandas(
        outlook, "category string, month string, returns double, returns_low double, returns_high double, return_cost double")


def backtest_forecast(returns: DataFrame, months: int = 6, ahead: int = 3) -> DataFrame:
    """The forecasts that would have been made of the latest ``months`` months, beside a plain yearly mean.

    One row per category, month and ``months_ahead`` from 1 to ``ahead``:
    ``actual_returns``, ``forecast_returns`` from the returns up to the end of the month
    that lies so far ahead of it, and ``baseline_returns``, the monthly mean of
    the twelve months up to then. Months without returns count as 0.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        series = _series(rows)
        counts, days = series["n"].to_numpy(float), series.index.days_in_month.to_numpy().astype(float)
        covered = np.concatenate((series["days"].to_numpy()[:1], days[1:]))
        found = []
        for back in range(months + ahead - 1, 0, -1):
            end = max(0, len(counts) - back)
            coming = pd.period_range(series.index[-1] - back + 1, periods=ahead, freq="M")
            rates, _ = project(counts[:end], covered[:end], series.index[0].month - 1, ahead)
            for step, (month, rate) in enumerate(zip(coming, rates), 1):
                if series.index[-1] - pd.offsets.MonthEnd(months) < month <= series.index[-1]:
                    actual = int(series["n"].get(month, 0))
                    found.append((rows["category"].iloc[0], str(month), step, actual, rate * month.days_in_month, counts[max(0, end - 12):end].sum() / 12))
        return pd.DataFrame(found, columns=["category", "month", "months_ahead", "actual_returns", "forecast_returns", "baseline_returns"])

    return _monthly(returns).groupBy("category").applyInPandas(
        compare, "category string, month string, months_ahead int, actual_returns bigint, forecast_returns double, baseline_returns double")
