"""Mixing the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words. The documents' rates (how often each
is taken) are those closest to taking every document once, in relative entropy
bounded by the most copies allowed, that meet two constraints per source: the
words taken reach the target, and the mean document length stays. The dual of
this problem is convex and splits by source, so Spark solves all sources in
parallel with Newton steps, each on a histogram of its document sizes; the
rates are exponential tilts of the odds of being taken. Rates are then rounded
to whole copies, largest documents first, each size making up for the error
left by larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.workspace import materialise, run_folder

WEIGHTS = (5.0, 2.0, 1.0)
# Words taken in total, as a multiple of all words.
TOTAL = 1.5
MOST_COPIES = 2
# Parts that the documents of one source and size are counted in, so that none fills a single task.
RANK_PARTS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST_COPIES) -> DataFrame:
    """``source_key, source_size, target`` from rows ``source, source_key, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share
    ``total`` times all words by weight; a target stops at ``most`` times its
    source's size and the excess is shared by weight among the others.
    """
    ranked = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1))
    # With sources ordered by the level at which they fill up, the common level is
    # that of the first source which the rest of the words cannot fill.
    full = ranked.withColumn("cap", F.col("source_size") * float(most)).withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source_key"))
    full = full.withColumn("level", (
        F.sum("source_size").over(Window.partitionBy()) * total
        - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "source_key", "level"))).over(Window.partitionBy())
    return full.withColumn("first", first).select(
        "source_key", "source_size", F.least("cap", F.coalesce(F.col("first.level") * F.col("weight"), F.col("cap"))).alias("target"))


def tilted_rates(sizes: np.ndarray, counts: np.ndarray, target: float, most: int) -> np.ndarray:
    """The rate of the documents of each size (ascending or not) in a source with ``counts`` documents per size."""
    words = float(sizes @ counts)
    if words == 0 or target >= most * words:
        return np.full(len(sizes), float(most if words else 1))
    if target <= 0:
        return np.zeros(len(sizes))
    share = target / words
    features = np.stack((np.ones(len(sizes)), sizes / (words / counts.sum())))
    goal = (features * counts).sum(axis=1) * share

    def dual(at: np.ndarray) -> float:
        return float(most * (counts * np.logaddexp(0, at @ features)).sum() - at @ goal)

    tilt = np.zeros(2)
    for _ in range(100):
        rate = most / (1 + np.exp(-(tilt @ features)))
        gap = (features * counts * rate).sum(axis=1) - goal
        if np.abs(gap).max() <= 1e-9 * goal.max():
            break
        curve = (features * (counts * rate * (1 - rate / most))) @ features.T
        step = np.linalg.lstsq(curve, gap, rcond=None)[0]
        length = 1.0
        while length > 1e-6 and dual(tilt - length * step) > dual(tilt) - 1e-4 * length * (gap @ step):
            length /= 2
        tilt = tilt - length * step
    return most / (1 + np.exp(-(tilt @ features)))


def whole_copies(sizes: np.ndarray, counts: np.ndarray, rates: np.ndarray, most: int) -> np.ndarray:
    """How many copies the documents of each size get together; ``sizes`` must descend."""
    out, left = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, count, rate) in enumerate(zip(sizes.tolist(), counts.tolist(), rates.tolist())):
        if size == 0:
            out[i] = round(count * rate)
            continue
        left += size * count * rate
        out[i] = min(max(round(left / size), 0), most * count)
        left -= size * int(out[i])
    return out


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST_COPIES
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts the words of the text (runs of characters other than ASCII
    white space; null: 0) and ``taken`` is ``size * copies``, with at most
    ``most`` copies. Reruns give the same result. Repeated rows are documents of
    their own; an empty table gives an empty result. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "source-mix")
    sizes = materialise(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RANK_PARTS)).cast("int").alias("part"),
    ), f"{folder}/sizes")
    group = ["source_key", "size"]
    parts = sizes.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes, weights, total, most)

    def solve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending")])
        size, count = table["size"].to_numpy(), table["n"].to_numpy()
        rates = tilted_rates(size.astype(float), count.astype(float), table["target"][0].as_py(), most)
        return table.append_column("copies", pa.array(whole_copies(size, count, rates, most)))

    kind = "source_key string, source_size bigint, target double, size bigint, n bigint"
    plan = (
        parts.groupBy(*group).agg(F.sum("n").alias("n")).join(targets, "source_key")
        .select("source_key", "source_size", "target", "size", "n")
        .groupBy("source_key").applyInArrow(solve, f"{kind}, copies bigint")
    )
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(plan, group)
    rank = F.row_number().over(Window.partitionBy(*group, "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") + F.col("earlier") <= F.col("copies") % F.col("n")).cast("int")
    return (
        sizes.withColumn("rank", rank).join(placed, [*group, "part"])
        .select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as the mix takes them: rows repeated or left out, columns unchanged.

    Options are those of :func:`mix_sources`. Rows that share a ``doc_id`` are
    taken alike.
    """
    mix = mix_sources(documents, **options)
    copies = mix.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0").select(
        "_id", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["_id"])).select(*(documents[f"`{c}`"] for c in documents.columns))
