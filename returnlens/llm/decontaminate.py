"""Benchmark passages inside training documents, found by a prefix-filtered set join.

Documents are cut into blocks of three words. Wherever a window of ten benchmark
words occurs, it covers two or three whole blocks, so for each way the blocks can
fall the window is filed under one of its three-word shingles only: the rarest,
by how many benchmark windows hold it. Blocks are joined to filed shingles; the
window's length and the shingle's place in it bound where the window can start,
and the words there are then compared exactly. Everything runs on Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.plans.joins import broadcast_if_small
from returnlens.plans.workspace import materialise, run_folder

WINDOW_WORDS = 10
# Filed shingles, and keys of texts to verify, sent to every task at most; beyond, they are joined by shuffle.
MAX_BROADCAST_SHINGLES = 200_000
MAX_BROADCAST_KEYS = 1_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and all characters outside ASCII (null: none)."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _NO_WORD), "")


def benchmark_windows(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``tokens, items``: each run of ``words`` consecutive item words and the ids (as strings) of the items with it.

    An item of fewer words, but not none, is one window.
    """
    last = F.greatest(F.size("all_words") - words, F.lit(0))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("all_words"))
        .where(F.size("all_words") > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.slice("all_words", i, words))).alias("tokens"))
        .groupBy("tokens").agg(F.collect_set("item_id").alias("items"))
    )


def _file_by_rarest_shingle(windows: DataFrame) -> DataFrame:
    """``width, shingle, place, tokens, items``: each window under the rarest of the
    shingles of ``width`` words that may fall on a block, for each way blocks can fall."""
    width = F.greatest(F.floor((F.size("tokens") + 2) / 4), F.lit(1)).cast("int")
    shingles = windows.select("tokens", "items", width.alias("width")).select(
        "tokens", "items", "width", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("width"))).alias("place")
    ).withColumn("shingle", F.xxhash64(F.concat_ws(" ", F.slice("tokens", F.col("place") + 1, F.col("width")))))
    counts = shingles.groupBy("width", "shingle").count()
    return (
        shingles.join(counts, ["width", "shingle"])
        .groupBy("tokens", "width", (F.col("place") % F.col("width")).alias("fall"))
        .agg(F.any_value("items").alias("items"), F.min(F.struct("count", "shingle", "place")).alias("rarest"))
        .select("width", "rarest.shingle", "rarest.place", "tokens", "items")
    )


def _candidates(texts: DataFrame, filed: DataFrame, width: int) -> DataFrame:
    """``key, doc_id, n_words, start, tokens, items`` of windows that share a block with a
    text; also one row without tokens for each text, which carries its number of words."""
    size = F.size("all_words")
    blocks = F.transform(
        F.sequence(F.lit(0), F.greatest(size - width, F.lit(0)), F.lit(width)),
        lambda i: F.xxhash64(F.concat_ws(" ", *(F.get("all_words", i + k) for k in range(width)))),
    )
    # The number of words comes first in the list: as a column of its own it would carry all words into each row.
    start = (F.col("block") - 1) * width - F.col("place")
    filed = broadcast_if_small(filed.where(F.col("width") == width).drop("width"), MAX_BROADCAST_SHINGLES)
    return (
        texts.select("key", "doc_id", normal_words(F.col("text")).alias("all_words"))
        .select("key", "doc_id", F.posexplode(F.concat(F.array(size.cast("bigint")), blocks)).alias("block", "value"))
        .join(filed, (F.col("value") == F.col("shingle")) & (F.col("block") > 0), "left")
        .where((F.col("block") == 0) | (start >= 0))
        .select("key", "doc_id", F.when(F.col("block") == 0, F.col("value")).alias("n_words"), start.alias("start"), "tokens", "items")
    )


def _verified(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``key, hits``: for each text with candidates, those whose words all stand there, by start."""
    listed = candidates.groupBy("key").agg(F.collect_set(F.struct("start", "tokens", "items")).alias("windows"))
    keys = broadcast_if_small(candidates.select("key").distinct(), MAX_BROADCAST_KEYS)
    # Bound as a lambda variable, the word list is made once a text and not once a window.
    hits = F.flatten(F.transform(F.array(normal_words(F.col("text"))), lambda words: F.filter(
        "windows", lambda w: F.slice(words, w["start"] + 1, F.size(w["tokens"])) == w["tokens"])))
    return (
        texts.join(keys, "key", "left_semi").dropDuplicates(["key"]).join(listed, "key")
        .select("key", hits.alias("hits"))
        .select("key", F.array_sort(F.transform("hits", lambda w: F.struct(
            w["start"].alias("start"), (w["start"] + F.size(w["tokens"])).alias("end"), w["items"].alias("items")))).alias("hits"))
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    Returns per document row ``doc_id, n_words, n_hit`` (words inside an occurring
    window), ``n_items`` (items with such windows), ``items_sha256`` (lower-case
    hex digest of their ids, sorted as strings and joined by commas) and
    ``contaminated``. Null and empty texts have no words; an item without an id
    still marks words but is not counted. Repeated rows give repeated results, an
    empty benchmark leaves every document clean. Other columns are ignored.
    """
    return _contamination(documents, benchmark, words).drop("key")


def _contamination(documents: DataFrame, benchmark: DataFrame, words: int) -> DataFrame:
    """The result of :func:`contamination` with a ``key`` of each row's id and text."""
    texts = documents.select(_row_key().alias("key"), "doc_id", "text")
    folder = run_folder(documents.sparkSession, "decontaminate")
    filed = materialise(_file_by_rarest_shingle(benchmark_windows(benchmark, words)), f"{folder}/filed-windows")
    # Windows of full length share one width; only shorter items need passes of their own.
    widths = [max((words + 2) // 4, 1)]
    widths += [r.width for r in filed.where(F.col("width") != widths[0]).select("width").distinct().collect()]
    found = materialise(reduce(DataFrame.unionByName, (
        _candidates(texts, filed, width).where(F.col("n_words").isNull() | (F.lit(width) == widths[0])) for width in widths
    )), f"{folder}/candidates")

    hits = _verified(texts, found.where(F.col("n_words").isNull()))
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")), lambda done, hit: F.struct(
        (done["words"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["upto"]), F.lit(0))).alias("words"),
        F.greatest(done["upto"], hit["end"]).alias("upto"),
    ), lambda done: done["words"])
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda hit: hit["items"]))))
    marked = hits.select("key", covered.cast("bigint").alias("n_hit"), items.alias("items"))
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return found.where(F.col("n_words").isNotNull()).select("key", "doc_id", "n_words").join(marked, "key", "left").select(
        "key", "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that hold a benchmark window. Each row is judged by its own text, whatever its id."""
    found = _contamination(documents, benchmark, words).where("contaminated").select(F.col("key").alias("_hit")).distinct()
    return documents.join(found, _row_key() == found["_hit"], "left_anti")
