"""The quality model: features against a plain count, learning on made-up rows, accuracy on labels it never saw."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from returnlens.llm import quality_model
from returnlens.llm.text_arrays import slices
from tests.conftest import data_dir


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def test_features():
    texts = ["", None, "One two two THREE,\nfour #5 é\n\nfour #5 é", " \n ", "x"]
    rows = quality_model.measure(next(slices(pa.array(texts))))
    assert not rows[[0, 1, 3]].any()
    found = dict(zip(quality_model.FEATURES, rows[2]))
    words = re.findall(r"\S+", texts[2])
    assert found["log_words"] == pytest.approx(np.log(len(words) + 1))
    assert found["repeated_word_share"] == pytest.approx(4 / 10) and found["stutter_share"] == pytest.approx(1 / 10)
    assert found["repeated_line_share"] == pytest.approx(1 / 3) and found["symbol_word_share"] == pytest.approx(2 / 10)
    assert found["upper_share"] == pytest.approx(6 / 22) and found["mean_line_words"] == pytest.approx(10 / 3)


def test_tables_learn_single_features_and_pairs():
    random = np.random.default_rng(2)
    rows = random.random((6000, 4))
    labels = ((rows[:, 0] > 0.7) | ((rows[:, 1] > 0.5) ^ (rows[:, 2] > 0.5))).astype(float)
    model = quality_model.fit(rows[:4000], labels[:4000])
    assert ((model.scores(rows[4000:]) >= 0.5) == labels[4000:]).mean() > 0.95
    assert (1, 2) in model.pairs


@pytest.mark.parametrize("labels", [[], [1.0], [1.0] * 50])
def test_labels_of_one_kind(labels):
    model = quality_model.fit(np.zeros((len(labels), 3)), np.array(labels))
    assert len(set(model.scores(np.random.default_rng(1).random((5, 3))))) == 1


def test_accuracy_on_held_out_labels(spark):
    documents, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.quality_scores(documents, labels, held_out()).where("held_out").join(labels, "doc_id")
    right, good, bad = scored.agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.avg(F.when(F.col("quality") == 1, F.col("predicted"))),
        F.avg(F.when(F.col("quality") == 0, F.col("predicted")))).first()
    assert right > 0.95 and good > 0.97 and bad < 0.2


def test_odd_rows(spark):
    rows = [(1, None, 3), (2, "", 3), (2, "", 3), (None, "Some text here", 3), (4, "word " * 50_000, 3), (5, "fine", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for labels in ([], [(1, 1), (2, 0), (2, None), (None, 1), (4, 1), (9, 0)]):
        got = quality_model.quality_scores(documents, spark.createDataFrame(labels, "doc_id long, quality int"), held_out()).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1
    assert quality_model.quality_scores(documents.where("doc_id < 0"), spark.createDataFrame([(1, 1)], "doc_id long, quality int"), held_out()).count() == 0
