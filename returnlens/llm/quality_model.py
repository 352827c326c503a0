"""Quality scores from a generalised additive model with pairwise interactions.

A document's score is the sum of one table entry for each feature and one for each
chosen pair of features, put through the logistic function. The tables are learned
by cyclic boosting: round after round, each feature in turn gets a shallow tree
fitted to what the others leave unexplained, and the trees add up in its table.
Pairs follow in the same way, with the single features settled. What a feature does
to the score can be read from its table.

Features are measured once for each text, in one pass over whole texts. The model
is fitted in one task on a sample of labelled rows of bounded size; scoring looks
up bins for many rows at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnlens.llm.text_arrays import SPACES, Texts, byte_set, mix, runs, slices, span_hashes
from returnlens.plans.workspace import materialise, run_folder

FEATURES = (
    "log_words", "mean_word_bytes", "mean_line_words", "symbol_share", "mark_share", "upper_share", "digit_share", "wide_share",
    "short_word_share", "repeated_word_share", "stutter_share", "repeated_line_share", "symbol_word_share",
)
# Labelled rows that the model is fitted on at most.
TRAINING_ROWS = 100_000
# Score from which a document counts as good.
GOOD = 0.3
MOST_BINS, PAIR_BINS, PAIRS = 32, 8, 10
ROUNDS, PAIR_ROUNDS, RATE = 300, 60, 0.1
# Least weight of a leaf (sum of p * (1 - p)), and what is added to each for stability.
LEAF_WEIGHT, STABLE = 1.0, 1.0
# One training row in so many tells when to stop.
CHECKED = 5

_SYMBOLS = byte_set(b"#*$%&|<>~^_=+@/\\{}[]")
_MARKS = byte_set(b".,;:!?'\"()-")
_UPPER, _LETTERS, _DIGITS = (byte_set(bytes(r)) for r in (range(65, 91), [*range(65, 91), *range(97, 123)], range(48, 58)))


def measure(texts: Texts) -> np.ndarray:
    """One row of :data:`FEATURES` for each text; all zero without words."""
    data, bounds = texts.data, texts.bounds
    starts, ends = runs(texts, ~SPACES)
    word_bounds = np.searchsorted(starts, bounds)
    n_words = np.diff(word_bounds)
    sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])
    per_word = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[word_bounds])
    share = lambda part, whole: part / np.maximum(whole, 1)

    owner = np.repeat(np.arange(texts.count), n_words)
    hashed = span_hashes(data, starts, ends, fold_case=True)
    _, first = np.unique(hashed ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.zeros(len(starts), bool)
    distinct[first] = True
    stutter = np.zeros(len(starts), bool)
    stutter[1:] = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    # The line break is no part of a line, so that a last line can repeat an earlier one.
    lines = span_hashes(data, line_starts, line_ends - (data[line_ends - 1] == 10))
    line_owner = texts.owner(line_starts)
    _, first = np.unique(lines ^ mix(line_owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    n_lines = np.bincount(line_owner, minlength=texts.count)
    new_lines = np.bincount(line_owner[first], minlength=texts.count)

    size, letters = sums(~SPACES[data]), sums(_LETTERS[data])
    return np.column_stack([
        np.log1p(n_words), share(size, n_words), share(n_words, n_lines), share(sums(_SYMBOLS[data]), size), share(sums(_MARKS[data]), size),
        share(sums(_UPPER[data]), letters), share(sums(_DIGITS[data]), size), share(sums(data >= 128), size), share(per_word(ends - starts <= 3), n_words),
        share(n_words - per_word(distinct), n_words), share(per_word(stutter), n_words), share(n_lines - new_lines, n_lines),
        share(per_word(symbols[ends] > symbols[starts]), n_words),
    ]).astype(np.float64)


class Model(NamedTuple):
    """``edges`` and ``tables`` of each feature, ``pairs`` of features and their tables over the same bins."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row's label is 1."""
        bins = self.bins(rows)
        total = np.full(len(rows), self.start)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(error: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins into two leaves (gain 0: none)."""
    e, w = np.cumsum(error)[:-1], np.cumsum(weight)[:-1]
    rest_e, rest_w = error.sum() - e, weight.sum() - w
    gain = e * e / (w + STABLE) + rest_e * rest_e / (rest_w + STABLE) - error.sum() ** 2 / (weight.sum() + STABLE)
    gain[(w < LEAF_WEIGHT) | (rest_w < LEAF_WEIGHT)] = 0
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _line_tree(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step of each bin from a tree of up to three leaves."""
    gain, cut = _best_cut(error, weight)
    if gain <= 0:
        return np.zeros(len(error))
    sides = [(0, cut), (cut, len(error))]
    further = [(*_best_cut(error[a:b], weight[a:b]), a, b) for a, b in sides]
    gain, at, a, b = max(further)
    if gain > 0:
        sides.remove((a, b))
        sides += [(a, a + at), (a + at, b)]
    step = np.empty(len(error))
    for a, b in sides:
        step[a:b] = error[a:b].sum() / (weight[a:b].sum() + STABLE)
    return step


def _plane_tree(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best tree that cuts both features of a pair once."""
    e, w = (np.cumsum(np.cumsum(x, 0), 1) for x in (error, weight))
    parts = []
    for x in (e, w):
        low, left, top, whole = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1], x[-1, -1]
        parts.append(np.array([low, left - low, top - low, whole - left - top + low]))
    if not parts[0].size:
        return 0.0, np.zeros_like(error)
    steps = parts[0] / (parts[1] + STABLE)
    gain = (parts[0] * steps).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(error)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = steps[:, i, j]
    return float(gain[i, j]), out


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Learn the tables from ``rows`` of features and 0/1 ``labels``, in an order that chance decides."""
    edges = [np.unique(np.quantile(column, np.arange(1, MOST_BINS) / MOST_BINS)) if len(column) else np.zeros(0) for column in rows.T]
    good = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(float(np.log(good / (1 - good))), edges, [np.zeros(len(e) + 1) for e in edges], [], [])
    bins = model.bins(rows)
    checked = np.arange(len(labels)) % CHECKED == 0
    learned = ~checked
    total = np.full(len(labels), model.start)

    def loss() -> float:
        return float(np.logaddexp(0, np.where(labels[checked] > 0, -total[checked], total[checked])).sum())

    def boost(cells: list[np.ndarray], tables: list[np.ndarray], tree, rounds: int) -> None:
        """Add a tree to each table in turn; ends at the round that the checked rows like best."""
        best, kept = loss(), [t.copy() for t in tables]
        since = 0
        for _ in range(rounds):
            for cell, table in zip(cells, tables):
                chance = 1 / (1 + np.exp(-total[learned]))
                sums = [np.bincount(cell[learned], v, table.size).reshape(table.shape) for v in (labels[learned] - chance, chance * (1 - chance))]
                step = RATE * tree(*sums)
                table += step
                total[:] += step.ravel()[cell]
            now = loss()
            if now < best:
                best, kept, since = now, [t.copy() for t in tables], 0
            else:
                since += 1
                if since == 20:
                    break
        for cell, table, old in zip(cells, tables, kept):
            total[:] += (old - table).ravel()[cell]
            table[:] = old

    if len(set(labels[learned].tolist())) < 2:
        return model
    boost(list(bins), model.tables, _line_tree, ROUNDS)

    # Pairs that explain most of what is left, judged on coarse bins.
    chance = 1 / (1 + np.exp(-total[learned]))
    coarse = [b[learned] * PAIR_BINS // len(t) for b, t in zip(bins, model.tables)]
    gains = []
    for a, b in combinations(range(len(edges)), 2):
        cell = coarse[a] * PAIR_BINS + coarse[b]
        sums = [np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (labels[learned] - chance, chance * (1 - chance))]
        gains.append((_plane_tree(*sums)[0], a, b))
    model.pairs.extend((a, b) for _, a, b in sorted(gains, reverse=True)[:PAIRS])
    model.pair_tables.extend(np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in model.pairs)
    cells = [bins[a] * len(model.tables[b]) + bins[b] for a, b in model.pairs]
    boost(cells, model.pair_tables, lambda e, w: _plane_tree(e, w)[1], PAIR_ROUNDS)
    return model


_MODEL_SCHEMA = "part string, a int, b int, numbers array<double>"


def _fit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of the model; labelled rows come in as ``label, features``."""
    batches = list(batches)
    labels = np.concatenate([np.zeros(0), *(b.column(0).to_numpy(zero_copy_only=False) for b in batches)])
    rows = np.concatenate([np.zeros((0, len(FEATURES))), *(b.column(1).flatten().to_numpy().reshape(-1, len(FEATURES)) for b in batches)])
    model = fit(rows, labels.astype(np.float64))
    parts = [("start", 0, 0, np.array([model.start]))]
    parts += [("edges", i, i, e) for i, e in enumerate(model.edges)] + [("table", i, i, t) for i, t in enumerate(model.tables)]
    parts += [("pair", a, b, t.ravel()) for (a, b), t in zip(model.pairs, model.pair_tables)]
    names, a, b, numbers = zip(*parts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(numbers, pa.list_(pa.float64()))], ["part", "a", "b", "numbers"])


def text_features(documents: DataFrame) -> DataFrame:
    """``doc_id, features`` of every document: the values of :data:`FEATURES` of its whole text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                values = pa.FixedSizeListArray.from_arrays(pa.array(measure(texts).ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.count), values], ["doc_id", "features"])

    return documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, features array<double>")


def fit_model(features: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> Model:
    """The model for ``labels`` (``doc_id, label``), fitted on ``most_rows`` of them at most.

    Larger tables give those rows whose hashed ids are smallest, the same ones in
    each run. Rows with a null id or label are left out. Without labels of both
    kinds, every document gets the same score.
    """
    sample = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = features.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "label", "features").limit(most_rows)
    parts = rows.select(F.col("label").cast("double"), "features").coalesce(1).mapInArrow(_fit_rows, _MODEL_SCHEMA).collect()
    numbers = {(p.part, p.a, p.b): np.array(p.numbers) for p in parts}
    every = range(len(FEATURES))
    if not numbers:
        return Model(0.0, [np.zeros(0)] * len(every), [np.zeros(1)] * len(every), [], [])
    tables = [numbers["table", i, i] for i in every]
    pairs = [(a, b) for part, a, b in numbers if part == "pair"]
    return Model(float(numbers["start", 0, 0][0]), [numbers["edges", i, i] for i in every], tables, pairs,
                 [numbers["pair", a, b].reshape(len(tables[a]), len(tables[b])) for a, b in pairs])


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``labels`` has rows ``doc_id, quality``. Labels of documents for which
    ``held_out``, a condition on ``doc_id``, is true are never learned from (null
    counts as false). ``score`` is the chance of label 1, ``predicted`` is 1 from
    :data:`GOOD` on. Only the text decides: null and empty texts share one score, as do
    repeated rows. An empty table has no rows. Other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    features = materialise(text_features(documents), f"{run_folder(documents.sparkSession, 'quality-model')}/features")
    model = fit_model(features, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(2).flatten().to_numpy().reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= GOOD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return features.select("doc_id", held_out.alias("held_out"), "features").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double, predicted int")
