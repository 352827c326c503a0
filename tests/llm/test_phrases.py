"""Phrase mining against counts of every phrase, on texts made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from returnlens.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, n int, l int"


def brute_force(rows: list[tuple], least: int, best: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in rows:
        lang = lang if lang is not None else "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found: dict = {}
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    for p, a in candidates.items():
        if p not in inside:
            lang, words = p[0], p[1:]
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    return {(lang, rank + 1, p.decode(), -a, l, r, totals[lang], -s)
            for lang, ps in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(ps)[:best])}


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    words = ["The", "of", "and", "Über", "a\tb", "re-use", "x  y", "to", "go,", "in.", "it\n", "s\x0bt", "w", "nb sp"]
    chance = np.arange(len(words), 0, -1) ** 2 / (np.arange(len(words), 0, -1) ** 2).sum()
    out = [(i, ("en", "fr", None, "und")[i % 4], " ".join(random.choice(words, int(random.integers(0, 60)), p=chance)), "p", 1, 2) for i in range(300)]
    return [*out, *[(7, "en", "in the beginning was the word and", "p", 1, 2)] * 20, (None, None, None, None, None, None), (1, "en", "", "p", 1, 2),
            (2, "de", "so " * 5000, "p", 1, 2), (3, "es", "once only", "p", 1, 2)]


@pytest.mark.parametrize(("least", "best"), [(5, 2000), (20, 15)])
def test_collocations(spark, rows, least, best):
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, best).collect()
    assert {tuple(r) for r in got} == brute_force(rows, least, best) and len(got) == len(set(got)) > 0


def test_a_crowded_table_loses_nothing(spark, rows, monkeypatch):
    """Without a sample, and with many phrases on each bit, passes go on to the same result."""
    monkeypatch.setattr(phrases, "TABLE_BITS", 256)
    monkeypatch.setattr(phrases, "SAMPLED", 10**9)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 6, 50).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 6, 50)


def test_no_phrases(spark, rows):
    assert phrases.collocations(spark.createDataFrame(rows, SCHEMA).where("doc_id < 0")).count() == 0
    assert phrases.collocations(spark.createDataFrame(rows[:3], SCHEMA)).count() == 0
