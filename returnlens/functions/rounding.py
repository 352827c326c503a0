"""Exact decimal rounding of ratios, half away from zero.

Floating-point ``round`` disagrees between engines on values such as 1.005,
and Spark's decimal ``avg`` rounds to six places before any later rounding.
Reports therefore keep integral numerators and denominators (money in cents)
and round the exact quotient with integer arithmetic:

    |n| / d rounded to k places = (2 * |n| * 10^k + d) div (2 * d) / 10^k

The sign of ``n`` is applied afterwards, which rounds ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(num: Column | str, den: Column | str) -> Column:
    """Integral division truncating toward zero (SQL ``div``), returned as bigint."""
    return F.call_function("div", _col(num), _col(den))


def ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    Both arguments must be integral. The result is null when ``den`` is null or
    not positive, which is how empty groups produce null means.
    """
    scale = 10**places
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    magnitude = idiv(F.abs(n) * (2 * scale) + d, d * 2)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed.cast("double") / F.lit(scale))


def ratio_sql(num: str, den: str, places: int) -> str:
    """The same rounding as :func:`ratio`, as DuckDB SQL text for test queries."""
    scale = 10**places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * {scale} * abs({n}) + {d}) // (2 * {d})) "
        f"AS DOUBLE) / {scale} END)"
    )
