"""Secrets in texts: fixed patterns, and values whose guessing cost marks them as credentials.

Three patterns find assignments to credential names, access keys and long hex
strings. Values in a credential context that they miss (short passwords, values
with unusual characters) are judged by how many guesses an attacker would need:
the cheapest way to put the value together from common words, dates, repeated
characters, keyboard walks and characters tried one by one. Words are ranked by
how often the documents use them: the parts of all values to judge are joined to
the counts of all words, so no task and no driver ever holds a dictionary.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.joins import join_counted
from returnlens.plans.workspace import materialise, run_folder

KINDS = ("assign", "access", "hex", "guess")
# Powers of ten of guesses from which a value in a credential context counts as a secret.
SECRET_GUESSES = 7.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CONTEXT = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api_?key|credentials?)["']?(?:\s*[:=]\s*|\s+is\s*:?\s+)["'`]?([^\s"'`<>,;]{6,})""",
    re.I | re.A,
)

# Words that common passwords are made of, most common first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "secret", "iloveyou",
    "sunshine", "princess", "football", "baseball", "shadow", "superman", "batman", "trustno", "hello", "freedom",
    "whatever", "starwars", "summer", "winter", "spring", "autumn", "test", "user", "guest", "root", "changeme",
    "default", "example", "love", "money", "computer", "internet", "pass", "word", "token", "key", "none", "null",
    "true", "false", "your", "here", "the", "and", "required", "expired", "missing", "invalid", "string", "value",
)
_WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
# Letters of a word that a value can hold.
_SHORTEST_WORD, _LONGEST_WORD = 3, 64
# Punctuation that may end the sentence around a value.
_CLOSING = ".:!?)]}"
_PLAIN = str.maketrans("@430$157", "aaeosist")
# Rows of the common keyboard; a walk moves along one of them in either direction.
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_STEPS = {pair for row in _ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")
# Costs in powers of ten: a character tried on its own, a date, and each further part of a value.
_ONE_CHARACTER, _DATE_COST, _NEXT_PART = 1.0, 4.0, 0.3


def guess_cost(value: str, words: Mapping[str, float] = _WORD_COST) -> float:
    """The power of ten of the guesses that the cheapest segmentation of ``value`` needs, given the cost of each word."""
    low = value.lower()
    plain = low.translate(_PLAIN)
    best = [0.0] + [math.inf] * len(value)
    same = walk = 0
    dates = {}
    for match in _DATE.finditer(low):
        dates.setdefault(match.end(), match.start())
    for end in range(1, len(value) + 1):
        i = end - 1
        same = same if i and low[i] == low[i - 1] else i
        walk = walk if i and low[i - 1:end] in _STEPS else i
        cost = best[i] + _ONE_CHARACTER
        for start in range(max(0, end - _LONGEST_WORD), end - 2):
            word = words.get(plain[start:end])
            if word is not None:
                cased = 0.3 * (value[start:end] != low[start:end]) + 0.3 * (plain[start:end] != low[start:end])
                cost = min(cost, best[start] + word + cased + _NEXT_PART)
        if end - same >= 3:
            cost = min(cost, best[same] + _ONE_CHARACTER + math.log10(end - same) + _NEXT_PART)
        if end - walk >= 3:
            cost = min(cost, best[walk] + 1.5 + math.log10(end - walk) + _NEXT_PART)
        if end in dates:
            cost = min(cost, best[dates[end]] + _DATE_COST + _NEXT_PART)
        best[end] = cost
    return best[-1]


def word_parts(value: str) -> set[str]:
    """All parts of a value that may be words, as :func:`guess_cost` looks them up."""
    plain = value.lower().translate(_PLAIN)
    return {plain[a:b] for m in re.finditer(r"[^\W\d_]{3,}", plain) for a in range(m.start(), m.end() - _SHORTEST_WORD + 1)
            for b in range(a + _SHORTEST_WORD, min(m.end(), a + _LONGEST_WORD) + 1)}


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str]]]:
    """Secrets by pattern, ``(start, kind, end)`` in order, and values to judge, ``(start, end, value)``.

    ``kind`` indexes :data:`KINDS`, offsets count code points. Values that common
    words and patterns alone make cheap to guess are left out.
    """
    found, values = [], []
    named = ":" in text or "=" in text
    if named:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if named or " is" in text:
        fixed = sorted((start, end) for start, _, end in found)
        at = reach = 0
        for match in _CONTEXT.finditer(text):
            start, end = match.span(1)
            while at < len(fixed) and fixed[at][0] < end:
                reach = max(reach, fixed[at][1])
                at += 1
            value = match[1].rstrip(_CLOSING)
            if reach <= start and guess_cost(value) >= SECRET_GUESSES:
                values.append((start, end, value))
    return sorted(found), values


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [find_spans(text.as_py() or "") for text in batch.column(1)]
        lists = [[f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans] for spans, _ in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([sum(k == kind for _, k, _ in spans) for spans, _ in rows], pa.int64()) for kind in range(3)),
             pa.array([hashlib.sha256(",".join(spans).encode()).hexdigest() for spans in lists]),
             pa.array([[{"start": s[0], "kind": s[1], "span": name} for s, name in zip(spans, names)] for (spans, _), names in zip(rows, lists)], _SPANS),
             pa.array([[{"start": start, "end": end, "value": value} for start, end, value in values] for _, values in rows], _VALUES)],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "values"])


_SPANS = pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "span": pa.string()}))
_VALUES = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "value": pa.string()}))


def word_ranks(documents: DataFrame, folder: str) -> DataFrame:
    """``word, rank`` of all words of the documents: how many words are more frequent.

    Values in a credential context are not counted, so a password in many copies of a text is no word.
    """
    prose = F.regexp_replace(F.col("text"), f"(?i){_CONTEXT.pattern}", " ")
    words = materialise(
        documents.select(F.explode(F.split(F.lower(prose), r"[^\p{L}]+")).alias("word"))
        .where(F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("times")), f"{folder}/words")
    # Different counts are few: n of them need n * n / 2 words of text.
    above = Window.orderBy(F.desc("times")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = words.groupBy("times").agg(F.count(F.lit(1)).alias("n")).select("times", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("rank"))
    return words.join(ranks, "times").select("word", "rank")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0).to_pylist():
            parts = list(word_parts(value))
            yield pa.RecordBatch.from_arrays([pa.array([value] * len(parts), pa.string()), pa.array(parts, pa.string())], ["value", "word"])


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values that stay expensive to guess, given the ranks of the words in them."""
    for batch in batches:
        values, counts, words = batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()
        keep = [guess_cost(value, {w["word"]: math.log10(w["rank"] + 2) for w in known or ()} | _WORD_COST) >= SECRET_GUESSES
                for value, known in zip(values, words)]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in (batch.column(0), counts)], ["value", "n"])


def secret_spans(documents: DataFrame) -> DataFrame:
    """The secrets of each document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_guess``.

    ``spans`` lists ``kind:start:end`` by start, joined by commas (offsets in code
    points, end exclusive); ``base_sha256`` is the digest of that list without the
    ``guess`` spans, which name a value only. Null and empty texts have none;
    repeated rows give repeated results, an empty table none. Other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    folder = run_folder(documents.sparkSession, "secrets")
    scanned = materialise(documents.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
               "spans array<struct<start: int, kind: int, span: string>>, values array<struct<start: int, end: int, value: string>>"
    ).withColumn("row", F.monotonically_increasing_id()), f"{folder}/scanned")

    found = materialise(scanned.select("row", F.inline("values")), f"{folder}/values")
    values = materialise(found.groupBy("value").agg(F.count(F.lit(1)).alias("n")), f"{folder}/different-values")
    parts = values.select("value").mapInArrow(_parts, "value string, word string")
    known = parts.join(word_ranks(documents, folder), "word").groupBy("value").agg(F.collect_list(F.struct("word", "rank")).alias("known"))
    secret = materialise(values.join(known, "value", "left").select("value", "n", "known").mapInArrow(_judge, "value string, n bigint"), f"{folder}/secrets")

    guessed = join_counted(found, secret, "value").groupBy("row").agg(F.collect_list(F.struct(
        "start", F.lit(3).alias("kind"), F.concat_ws(":", F.lit(KINDS[3]), "start", "end").alias("span"))).alias("guessed"))
    guessed_spans = F.coalesce("guessed", F.array().cast(scanned.schema["spans"].dataType))
    return scanned.join(guessed, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.array_join(F.array_sort(F.concat("spans", guessed_spans))["span"], ",").alias("spans"), F.size(guessed_spans).cast("bigint").alias("n_guess"))
