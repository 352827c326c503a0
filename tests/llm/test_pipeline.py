"""The corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from returnlens.llm.decontaminate import drop_contaminated
from returnlens.llm.quality_rules import keep_good_documents
from returnlens.llm.source_mix import take_mix

WORDS = [f"word{i}" for i in range(3000)]


def prose(random: np.random.Generator, n: int = 80) -> str:
    return " ".join(random.choice(WORDS, n))


def test_whole_pipeline(spark, scratch_dir):
    random = np.random.default_rng(6)
    item = prose(random, 12)
    rows = [(i, prose(random), "en", f"s{i % 2}", 1) for i in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, prose(random) + " " + item, "en", "s1", 1), (102, "too short", "en", "s1", 1), (103, None, None, None, None)]
    folder = f"{scratch_dir}/pipeline"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stored = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert set(stored) <= set(range(60)) and len(stored) > 60


def test_stages_decide_by_row(spark):
    """Null and shared ids do not pass a verdict on, and columns of any name stay."""
    random = np.random.default_rng(7)
    item = prose(random, 12)
    clean, hit = prose(random), prose(random) + " " + item
    columns = "doc_id long, text string, source string, _id int, Ledger int, _copies int, _hit int"
    rows = spark.createDataFrame([(i, text, "s", 1, 2, 3, 4) for i, text in ((None, hit), (None, clean), (5, hit), (5, clean), (6, clean))], columns)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and [r.text for r in kept.collect()] == [clean] * 3
    assert keep_good_documents(rows).columns == rows.columns and keep_good_documents(rows).count() == 5
    mixed = take_mix(rows)
    assert mixed.columns == rows.columns and {tuple(r)[3:] for r in mixed.collect()} == {(1, 2, 3, 4)}
