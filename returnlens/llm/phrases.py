"""Collocations of a corpus, mined with a sample and its negative border.

A sample of the documents proposes the phrases that may be frequent. One pass over
all documents then counts these phrases and their negative border, the phrases
that are not proposed although everything shorter in them is. If no phrase of the
border turns out frequent, nothing can be missing. Otherwise the frequent ones
join the proposed phrases, and a further pass counts the border that this adds,
until it is closed. The sample itself is mined in the same way from nothing.
Few documents may hold all copies of a phrase, which a sample misses. So the first
pass also proposes what is common within one task's texts alone.

Proposed phrases are held in a bit table of fixed size, whatever their number. Two
phrases that share a bit only make more phrases be counted, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.text_arrays import Texts, byte_set, mix, runs, slices, span_hashes
from returnlens.plans.joins import broadcast_if_small
from returnlens.plans.workspace import materialise, run_folder

MOST_WORDS = 5
MIN_COUNT = 100
BEST = 2000
# One document in so many is in the sample; a phrase needs this share of its expected count there.
SAMPLED, SAMPLE_SHARE = 10, 0.6
# Share of the wanted count from which a phrase is proposed for the texts of one task alone.
LOCAL_SHARE = 0.2
# Size of the table of proposed phrases that every task gets (4 MB).
TABLE_BITS = 1 << 25
# Bytes and rows of text whose phrases are counted together before they leave a worker.
COUNTED_BYTES, COUNTED_ROWS = 1 << 20, 250
# Parts in which the best phrases of one language are found first.
RANK_PARTS = 64

_BREAKS = byte_set(b".,;:!?\n\v\f\r")
_WORD = ~(_BREAKS | byte_set(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64(64 * len(table) - 1)
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def _filled_table(keys: DataFrame, table: np.ndarray) -> np.ndarray:
    """A copy of ``table`` with the bits of all ``key`` values set; no more than the table itself reaches the driver."""
    bit = F.col("key").bitwiseAND(F.lit(64 * len(table) - 1))
    rows = keys.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, CAST(key & 63 AS INT))").alias("bits")).groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    filled = table.copy()
    filled[rows["word"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
    return filled


def _texts_of(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, words: np.ndarray) -> pa.Array:
    """Phrases of ``words`` words from word ``first`` on, in lower case, joined by single spaces."""
    last = np.cumsum(words)
    at = np.repeat(first - last + words, words) + np.arange(last[-1] if len(last) else 0)
    lengths = ends[at] - starts[at] + 1
    lengths[last - 1] -= 1
    upto = np.cumsum(lengths)
    source = np.repeat(starts[at] - upto + lengths, lengths) + np.arange(upto[-1] if len(upto) else 0)
    data = _LOWER[texts.data[np.minimum(source, len(texts.data) - 1)]]
    spaces = np.ones(len(at), bool)
    spaces[last - 1] = False
    data[upto[spaces] - 1] = 32
    offsets = np.concatenate(([0], upto[last - 1])).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _extended(phrase: np.ndarray, at: np.ndarray, hashed: np.ndarray, words: int) -> np.ndarray:
    """Hashes of the phrases at ``at``, one word longer than before."""
    return phrase * np.uint64(0x9E3779B97F4A7C15) + hashed[at + words - 1]


def _frequent_here(hashed: np.ndarray, seed: np.ndarray, room: np.ndarray, least: int, proposed: np.ndarray) -> np.ndarray:
    """Keys of phrases that occur ``least`` times in these texts alone and are not proposed yet."""
    phrase, at, found = hashed.copy(), np.arange(len(hashed)), []
    for words in range(1, MOST_WORDS + 1):
        if words > 1:
            at = np.flatnonzero(often[:-1] & often[1:] & (room >= words))
            phrase[at] = _extended(phrase[at], at, hashed, words)
        keys, inverse, counts = np.unique(mix(phrase[at] ^ seed[at]), return_inverse=True, return_counts=True)
        often = np.zeros(len(hashed) + 1, bool)
        often[at[counts[inverse] >= least]] = True
        found.append(keys[(counts >= least) & ~_in_table(proposed, keys)])
    return np.concatenate(found)


def _count(batches: Iterable[pa.RecordBatch], proposed: np.ndarray, counted: np.ndarray | None, least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the proposed phrases and, by key alone, of their negative border.

    Phrases that an earlier pass with the table ``counted`` dealt with are left out.
    Without such a table, the number of words of each language comes too, as the count of
    no words, and keys of further phrases to propose.
    """
    for batch in (batch.slice(at, COUNTED_ROWS) for batch in batches for at in range(0, batch.num_rows, COUNTED_ROWS)):
        languages = batch.column(0).dictionary_encode()
        names, code = languages.dictionary, languages.indices.to_numpy()
        seeds = np.array([int.from_bytes(sha256(n.encode()).digest()[:8], "little") for n in names.to_pylist()], np.uint64)
        for texts in slices(batch.column(1), COUNTED_BYTES):
            starts, ends = runs(texts, _WORD)
            if not len(starts):
                continue
            owner = texts.owner(starts)
            language = code[texts.first + owner]
            breaks = np.cumsum(_BREAKS[texts.data], dtype=np.int32)[starts]
            new_piece = np.append((breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1]), True)
            piece_end = np.flatnonzero(new_piece) + 1
            room = piece_end[np.searchsorted(piece_end, np.arange(len(starts)), side="right")] - np.arange(len(starts))
            hashed, seed = span_hashes(texts.data, starts, ends, fold_case=True), seeds[language]

            phrase, at = hashed.copy(), np.arange(len(starts))
            named, border = [], []
            inside, before = np.zeros((2, len(starts) + 1), bool)
            for words in range(1, MOST_WORDS + 1):
                if words > 1:
                    at = np.flatnonzero(inside[:-1] & inside[1:] & (room >= words))
                    phrase[at] = _extended(phrase[at], at, hashed, words)
                keys = mix(phrase[at] ^ seed[at])
                known = _in_table(proposed, keys)
                seen = np.full(len(at), counted is not None) if words == 1 else before[at] & before[at + 1]
                done = seen & _in_table(counted, keys) if counted is not None else seen
                inside, before = np.zeros((2, len(starts) + 1), bool)
                inside[at[known]], before[at[done]] = True, True
                named.append((keys[known & ~done], at[known & ~done], np.full(int((known & ~done).sum()), words)))
                border.append(keys[~known & ~seen])
            keys, first, words = map(np.concatenate, zip(*named))
            keys, example, counts = np.unique(keys, return_index=True, return_counts=True)
            first, words = first[example], words[example]
            yield _rows(names.take(pa.array(language[first])), _texts_of(texts, starts, ends, first, words), words, None, counts)
            keys, counts = np.unique(np.concatenate(border), return_counts=True)
            yield _rows(None, None, None, keys, counts)
            if counted is None:
                total = np.bincount(language)
                used = np.flatnonzero(total)
                yield _rows(names.take(pa.array(used)), None, 0 * used, None, total[used])
                keys = _frequent_here(hashed, seed, room, max(3, int(least * LOCAL_SHARE)), proposed)
                yield _rows(None, None, None, keys, np.full(len(keys), least))


def _rows(lang: pa.Array | None, phrase: pa.Array | None, words: np.ndarray | None, keys: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    columns = (lang, phrase, words, None if keys is None else keys.view(np.int64), n)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(n), kind) if c is None else pa.array(c).cast(kind) for c, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
        ["lang", "phrase", "words", "key", "n"])


def _frequent(texts: DataFrame, least: int, proposed: np.ndarray, folder: str) -> tuple[DataFrame, np.ndarray]:
    """All phrases that occur ``least`` times, given a table of proposed ones, and the table that found them.

    Passes go on until every frequent phrase is a proposed one.
    """
    context, counted, passes = texts.sparkSession.sparkContext, None, []
    while True:
        tables = context.broadcast((proposed, counted))
        found = materialise(
            texts.mapInArrow(lambda batches: _count(batches, *tables.value, least), "lang string, phrase string, words int, key bigint, n bigint")
            .groupBy("lang", "phrase", "words", "key").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0)),
            f"{folder}/pass-{len(passes)}",
        )
        tables.unpersist()
        passes.append(found)
        surprises = found.where("key IS NOT NULL")
        if surprises.isEmpty():
            return reduce(DataFrame.unionByName, passes).where("key IS NULL").drop("key"), proposed
        counted, proposed = proposed, _filled_table(surprises, proposed)


def frequent_phrases(documents: DataFrame, folder: str, least: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases that a language's documents hold ``least`` times; a null phrase carries its number of words."""
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts, sample = (rows.select(lang, "text") for rows in (documents, documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)))
    _, proposed = _frequent(sample, max(2, int(least / SAMPLED * SAMPLE_SHARE)), np.zeros(TABLE_BITS // 64, np.uint64), f"{folder}/sample")
    return _frequent(texts, least, proposed, f"{folder}/all")[0]


def collocations(documents: DataFrame, least: int = MIN_COUNT, best: int = BEST) -> DataFrame:
    """The phrases of two to five words that stand together most: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``. , ; : ! ?`` and line ends, pieces at spaces and tabs, with
    ASCII letters in lower case. ``a`` is how often a phrase occurs (at least
    ``least`` times), ``n`` the language's number of words. ``score`` is
    ``floor(1000 * a * n / (l * r))`` for the cut of the phrase into two parts, which
    occur ``l`` and ``r`` times, that gives the lowest value (ties: the shortest first
    part). Phrases that only occur inside one longer phrase are left out. Each
    language has its ``best`` phrases by score, ``a`` and phrase.

    Null and empty texts have no words, a null language counts as ``und``, and
    repeated rows count each time. An empty table has no phrases. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "phrases")
    counts = frequent_phrases(documents, folder, least)
    totals = counts.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    phrases = counts.where("phrase IS NOT NULL")

    split = phrases.where("words > 1").withColumn("w", F.split("phrase", " ")).withColumn("size", F.col("words"))
    part = lambda first, length: F.array_join(F.slice("w", first, length), " ")
    # A phrase that always stands inside a longer one does so inside one with a single word more.
    inner = split.where("words > 2").select("lang", "n", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    cuts = (
        split.join(inner, ["lang", "phrase", "n"], "left_anti")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select("lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    )
    side = lambda name, count: phrases.where(F.col("words") < MOST_WORDS).select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    # Counts below 10^14 keep the products exact.
    exact = {c: F.col(c).cast("decimal(14,0)") for c in ("a", "l", "r", "total")}
    scored = (
        cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(broadcast_if_small(totals), "lang")
        .select("lang", "phrase", "a", "cut", "l", "r", "total", (exact["a"] * exact["total"] * F.lit(1000)).alias("above"), (exact["l"] * exact["r"]).alias("below"))
        .withColumn("score", F.expr("CAST(above div below AS BIGINT)"))
        .groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ahead = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (
        scored.withColumn("ahead", ahead).where(F.col("ahead") <= best).withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
