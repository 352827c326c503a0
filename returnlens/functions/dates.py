"""Date helpers independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def due_date(return_date: str = "return_date", days: str = "resolution_days") -> Column:
    """When a return record is due: return_date + resolution_days, or return_date while open."""
    return F.date_add(F.col(return_date), F.coalesce(F.col(days), F.lit(0)))
