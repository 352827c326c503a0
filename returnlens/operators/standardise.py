"""Standard spelling of the label columns of the returns table.

Labels that differ from a standard one only in ASCII letter case or surrounding
spaces take its spelling, so reports show one group per label. Text that a
clerk added after a return reason moves to a column of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.plans.joins import broadcast_if_small
from returnlens.schema import RESOLUTION_TYPES, RETURN_REASONS, RETURNS_COLUMNS, TIER_ORDER

REGIONS = ("North", "South", "East", "West", "Central")
FIXED_LABELS = {
    "region": REGIONS,
    "return_reason": RETURN_REASONS,
    "resolution_type": RESOLUTION_TYPES,
    "customer_tier": TIER_ORDER,
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _folded(value: Column) -> Column:
    return F.translate(F.trim(value), _UPPER, _UPPER.lower())


def _standard(column: str, labels: tuple[str, ...]) -> Column:
    """The standard label that the column's value spells, or null."""
    return reduce(lambda found, label: found.when(_folded(F.col(column)) == label.lower(), label), labels[1:],
                  F.when(_folded(F.col(column)) == labels[0].lower(), labels[0]))


def _matched(returns: DataFrame, categories: DataFrame) -> DataFrame:
    """``returns`` with the standard label of each label column (null: none) as ``_<column>``, and ``reason_note``."""
    known = broadcast_if_small(
        categories.where("category is not null").groupBy(_folded(F.col("category")).alias("_key")).agg(F.min("category").alias("_category")))
    noted = F.lit(None).cast("string")
    note = F.lit(None).cast("string")
    for reason in RETURN_REASONS:
        starts = _folded(F.col("return_reason")).startswith(reason.lower() + " ")
        noted = F.when(starts, reason).otherwise(noted)
        rest = F.rtrim(F.regexp_replace(F.substr(F.ltrim("return_reason"), F.lit(len(reason) + 1)), "^[ \\-\u2013]+", ""))
        note = F.when(starts & (rest != ""), rest).otherwise(note)
    found = {f"_{column}": _standard(column, labels) for column, labels in FIXED_LABELS.items()}
    found["_return_reason"] = F.coalesce(found["_return_reason"], noted)
    return (
        returns.join(known, _folded(returns["category"]) == known["_key"], "left").drop("_key")
        .withColumns(found | {"reason_note": note})
    )


def standardise_labels(returns: DataFrame, categories: DataFrame) -> DataFrame:
    """``returns`` with category, region, reason, resolution and tier in standard spelling, plus ``reason_note``.

    ``categories`` lists the standard categories in its column ``category``. A
    reason followed by a space and more text becomes the plain reason, and the
    text, without leading spaces and dashes, its note. Nulls and values that
    spell no standard label stay as they are, and so do repeated rows.
    """
    labels = ("category", *FIXED_LABELS)
    return _matched(returns, categories).select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in labels else c for c in RETURNS_COLUMNS), "reason_note")


def unknown_labels(returns: DataFrame, categories: DataFrame) -> DataFrame:
    """Stored values that spell no standard label: ``column_name, value, rows``."""
    values = F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"_{c}").isNull(), F.col(c)).alias("value")) for c in ("category", *FIXED_LABELS)))
    return (
        _matched(returns, categories).select(F.inline(F.filter(values, lambda v: v["value"].isNotNull())))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
