"""Removal of repeated runs of lines across a corpus.

Each line gets an id, a hash of its text, and the runs of lines that start at it
get names by prefix doubling: the name of a run of 2m lines is made from the names of
its halves. Suffixes with equal names share a prefix of at least that many lines, so
each name is one longest-common-prefix interval of the suffix array. A run can only
repeat if both its halves do, so each round of doubling goes on with the runs that
still repeat, until none does. The first copy in an interval stays and later ones
go, if they are long enough to be more than a few closing brackets; overlapping runs
add up to the longest ones. Names are hashes rather than ranks, so no round needs a
global sort. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.joins import join_counted
from returnlens.plans.workspace import materialise, run_folder

MIN_LINES = 3
# Characters that a run needs, line breaks left out.
MIN_CHARACTERS = 60
# A single line of so many characters counts as a run.
LONG_LINE = 100

_BREAK = "\n"
_PLACE = ["doc_id", "key", "line"]


def _in_document() -> Window:
    return Window.partitionBy("key").orderBy("line")


def name_runs(lines: DataFrame, length: int) -> DataFrame:
    """``lines`` with ``run``, the name of the ``length`` lines from each on, and their characters ``size``. Lines too near the end of their document for that are left out."""
    reach, named = 1, lines.withColumn("run", F.col("id"))
    while reach < length:
        step = min(reach, length - reach)
        named = named.withColumn("run", F.xxhash64("run", F.lead("run", step).over(_in_document())))
        reach += step
    inside = F.lead("line", length - 1).over(_in_document()).isNotNull()
    size = F.sum("size").over(_in_document().rowsBetween(0, length - 1))
    return named.withColumn("inside", inside).withColumn("size", size).where("inside").drop("inside", "id")


def double_runs(runs: DataFrame, length: int) -> DataFrame:
    """Runs of twice the ``length`` from those that are followed by another one."""
    next_one = _in_document().rangeBetween(length, length)
    return runs.withColumn("next", F.max("run").over(next_one)).withColumn("size", F.max(F.col("before") + F.col("size")).over(next_one) - F.col("before")).where(
        "next IS NOT NULL").withColumn("run", F.xxhash64("run", "next")).drop("next")


def _repeated(runs: DataFrame, folder: str) -> DataFrame:
    """The runs whose name occurs more than once, each with the ``first`` place, by document and line, that has it."""
    runs = materialise(runs, f"{folder}/runs")
    groups = materialise(runs.groupBy("run").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/groups")
    return materialise(join_counted(runs, groups, "run").drop("n"), f"{folder}/repeated")


def _later_copies(runs: DataFrame, length: int, min_characters: int) -> DataFrame:
    """``key, line, length`` of the longest runs that follow one earlier place line by line and have ``min_characters``."""
    followed = ["key", F.col("first.key").alias("source"), (F.col("first.line") - F.col("line")).alias("shift")]
    copies = runs.where(F.struct(*_PLACE) != F.col("first")).select("line", "before", "size", *followed)
    number = F.row_number().over(Window.partitionBy("key", "source", "shift").orderBy("line"))
    return copies.withColumn("piece", F.col("line") - number).groupBy("key", "source", "shift", "piece").agg(
        F.min("line").alias("line"), (F.max("line") - F.min("line") + length).alias("length"),
        (F.max(F.col("before") + F.col("size")) - F.min("before")).alias("characters")
    ).where(F.col("characters") >= min_characters).select("key", "line", "length")


def _between(copies: DataFrame) -> DataFrame:
    """For each document, the ``parts`` (``from``, ``to``) before and between its copies, where the last one ends (``upto``) and ``n_removed``."""
    ends = copies.groupBy("key", "line").agg(F.max(F.col("line") + F.col("length")).alias("end"))
    before = F.coalesce(F.max("end").over(_in_document().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Overlapping copies count once: each adds what lies behind the ones before it.
    return ends.withColumn("before", before).where("end > before").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.col("before").alias("from"), F.greatest("before", "line").alias("to")))).alias("parts"),
        F.max("end").alias("upto"), F.sum(F.col("end") - F.greatest("before", "line")).cast("int").alias("n_removed"))


def drop_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_characters: int = MIN_CHARACTERS, long_line: int = LONG_LINE) -> DataFrame:
    """Documents without the lines of repeated runs: ``doc_id, text, n_lines, n_removed``.

    A run has at least ``min_lines`` lines and ``min_characters`` characters, or is one
    line of ``long_line`` characters, and follows an earlier place line by line. Its
    first copy, by ``doc_id`` and line, stays. So a copied block goes with all the
    short lines in it, while brackets that many texts share stay. Lines are
    separated by line feeds and compared exactly. A text whose lines all go is
    empty; a null text stays null and has no lines. Rows that repeat an id and a text
    are one document: all of them get its result. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "line-runs")
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    lines = materialise(
        keyed.where(F.col("text").isNotNull())
        .select("doc_id", "key", F.posexplode(F.transform(F.split("text", _BREAK, -1), lambda x: F.struct(
            F.xxhash64(x).alias("id"), F.length(x).alias("size")))).alias("line", "l"))
        .select("doc_id", "key", "line", "l.id", F.col("l.size").cast("bigint").alias("size")).dropDuplicates(["key", "line"])
        .withColumn("before", F.sum("size").over(_in_document()) - F.col("size")),
        f"{folder}/lines",
    )
    long_lines = lines.where(F.col("size") >= long_line).withColumnRenamed("id", "run")
    copies, length = [_later_copies(_repeated(long_lines, f"{folder}/long"), 1, long_line)], min_lines
    runs = name_runs(lines, length)
    while True:
        runs = _repeated(runs, f"{folder}/of-{length}")
        if runs.isEmpty():
            break
        copies.append(_later_copies(runs, length, min_characters))
        runs, length = double_runs(runs.drop("first"), length), 2 * length

    kept_parts = _between(reduce(DataFrame.unionByName, copies))
    all_lines = F.split("text", _BREAK, -1)
    n_lines = F.coalesce(F.size(all_lines), F.lit(0))
    parts = F.concat("parts", F.array(F.struct(F.col("upto").alias("from"), n_lines.alias("to"))))
    # Bound as a lambda variable, the lines are split once a text and not once a part.
    kept = F.transform(F.array(all_lines), lambda lines: F.flatten(F.transform(parts, lambda p: F.slice(lines, p["from"] + 1, p["to"] - p["from"]))))[0]
    return keyed.join(kept_parts, "key", "left").select(
        "doc_id", F.when(F.col("n_removed") > 0, F.array_join(kept, _BREAK)).otherwise(F.col("text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).alias("n_lines"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
