"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger row stores the
measurements and one bit per failed rule; a policy is a named bit mask, so
changing what is rejected, comparing policies or asking what each rule alone
contributes (an ablation) reads only the ledger, never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnlens.llm.text_arrays import SPACES, Texts, byte_set, mix, runs, slices, span_hashes

# Bit of each rule in the ledger. Bits are never reused for another rule.
RULE_BITS = {
    "too_few_words": 0,
    "repeated_phrases": 1,
    "repeated_lines": 2,
    "symbol_heavy": 3,
    "long_words": 4,
    "short_words": 5,
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DUP_LINES_PER_100_WORDS = 10
MAX_SYMBOLS_PER_100_WORDS = 10
MAX_MEAN_WORD = 20
MIN_MEAN_WORD = 2

# Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "repeated_lines", "symbol_heavy", "long_words", "short_words"),
}

_SYMBOLS = byte_set(b"#*$%&|<>")
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def policy_mask(policy: str) -> int:
    """The bit mask of a named policy."""
    return sum(1 << RULE_BITS[rule] for rule in POLICIES[policy])


def _grouped(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: how many items of the same text are equal to it, and whether it is the first of them."""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(keys), bool)
    is_first[first] = True
    return counts[inverse], is_first


def _measure(texts: Texts) -> list[np.ndarray]:
    data, bounds = texts.data, texts.bounds
    starts, ends = runs(texts, ~SPACES)
    word_bounds = np.searchsorted(starts, bounds)
    n_words = np.diff(word_bounds)

    leading = np.flatnonzero(((data & 0xC0) != 0x80) & ~SPACES[data])
    symbols = np.flatnonzero(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_starts) else line_ends[:0]
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    _, first = _grouped(texts.owner(line_starts), span_hashes(data, line_starts, line_ends))
    repeated_lines = line_starts[~first]

    hashed = span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(texts.count), n_words)
    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) > 2:
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        factor = np.uint64(0x9E3779B97F4A7C15)
        triples = mix((hashed[whole] * factor + hashed[whole + 1]) * factor + hashed[whole + 2])
        times, _ = _grouped(owner[whole], triples)
        again = whole[times > 1]
        covered[again] += 1
        covered[again + 3] -= 1
    repeat_words = starts[np.cumsum(covered)[:-1] > 0]

    return [n_words, texts.per_text(leading), texts.per_text(symbols), texts.per_text(repeated_lines), texts.per_text(repeat_words)]


def _with_measures(documents: DataFrame, kept: list[str], name: str) -> DataFrame:
    """The ``kept`` columns and a struct column ``name`` with the measurements of ``text``."""
    text_at = documents.columns.index("text")
    kept_at = [documents.columns.index(c) for c in kept]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(text_at)):
                rows = batch.slice(texts.first, texts.count)
                values = [pa.array(v.astype(np.int64)) for v in _measure(texts)]
                ledger = pa.StructArray.from_arrays(values, list(_MEASURES))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept_at), ledger], [*kept, name])

    struct = T.StructType([T.StructField(m, T.LongType()) for m in _MEASURES])
    fields = [documents.schema[i] for i in kept_at]
    return documents.mapInArrow(measure, T.StructType([*fields, T.StructField(name, struct)]))


def _failed_rules(measures: str) -> Column:
    """One bit per failed rule, from the struct column ``measures``."""
    words = F.col(f"{measures}.n_words")
    value = {m: F.col(f"{measures}.{m}") for m in _MEASURES}
    fails = {
        "too_few_words": words < MIN_WORDS,
        "repeated_phrases": value["n_repeat_words"] * 100 > words * MAX_REPEAT_PERCENT,
        "repeated_lines": value["n_dup_lines"] * 100 > words * MAX_DUP_LINES_PER_100_WORDS,
        "symbol_heavy": value["n_symbols"] * 100 > words * MAX_SYMBOLS_PER_100_WORDS,
        "long_words": value["word_chars"] > words * MAX_MEAN_WORD,
        "short_words": value["word_chars"] < words * MIN_MEAN_WORD,
    }
    bits = F.lit(0).cast("bigint")
    for rule, failed in fails.items():
        bits = bits.bitwiseOR(F.when(failed, 1 << RULE_BITS[rule]).otherwise(0).cast("bigint"))
    return bits


def quality_ledger(documents: DataFrame) -> DataFrame:
    """One ledger row per document: ``doc_id``, the measurements and ``failed_rules``.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside a three-word window that the text holds
    twice or more. A null or empty text has no words and so fails
    ``too_few_words``. Equal rows give equal ledger rows; an empty table gives
    an empty ledger. Only ``doc_id`` and ``text`` are read.
    """
    measured = _with_measures(documents.select("doc_id", "text"), ["doc_id"], "m")
    return measured.select("doc_id", *(f"m.{m}" for m in _MEASURES), _failed_rules("m").alias("failed_rules"))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes: documents failing it, and documents only it rejects.

    Columns: ``rule, failed, failed_alone``. One pass over the ledger.
    """
    masked = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("bigint"))
    rules = POLICIES[policy]
    sums = []
    for rule in rules:
        bit = F.lit(1 << RULE_BITS[rule]).cast("bigint")
        sums += [
            F.count_if(masked.bitwiseAND(bit) != 0).alias(f"{rule}_failed"),
            F.count_if(masked == bit).alias(f"{rule}_alone"),
        ]
    rows = ", ".join(f"'{rule}', {rule}_failed, {rule}_alone" for rule in rules)
    return ledger.agg(*sums).selectExpr(f"stack({len(rules)}, {rows}) AS (rule, failed, failed_alone)")


def quality_report(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with the verdicts of the base rules and of ``policy``.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failed_rules``.
    """
    ledger = quality_ledger(documents)
    return ledger.select(
        "doc_id", *_MEASURES, (~passes("base")).alias("base_failed"), passes(policy).alias("kept"), "failed_rules"
    )


def keep_good_documents(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``documents`` that pass ``policy``, with their columns unchanged.

    Each row is judged by its own text in one pass without a shuffle, so
    repeated or null ids need no special care.
    """
    name = "ledger"
    while name in map(str.lower, documents.columns):
        name += "_"
    measured = _with_measures(documents, documents.columns, name).withColumn(name, _failed_rules(name))
    return measured.where(passes(policy, name)).drop(name)
