"""The manifest against a tree built as a whole, with null, repeated and clashing rows made up for the test."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from returnlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, tree int, place int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def whole_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and the siblings of each leaf, from the definition."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            paths[i] += [n for k, n in enumerate(nodes[place - place % 2:place - place % 2 + 2]) if k != place % 2]
        at = [place // 2 for place in at]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def changed(row: tuple) -> bool:
    return row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_equals_whole_trees(spark, levels):
    rows = [(i, f"s{i % 3}", "en" if i % 4 else "é", i * 3, f"text {i} ü", "r", 1, 2) for i in range(61)]
    rows += [(None, None, None, None, None, None, None, None), (7, "s", None, None, "", "r", 1, 2), (7, "s", None, None, "", "r", 1, 2),
             (8, None, "", 4, "x" * 100_000, "r", 1, 2), (5, "s", "de", 4, "alone", "r", 1, 2)]
    trees: dict = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    found = {lang: whole_tree([n[2] for n in sorted(trees[lang], key=lambda n: n[:3])]) for lang in langs}
    root, above = whole_tree([found[lang][0] for lang in langs])
    wanted = []
    for lang, over in zip(langs, above):
        for node, path in zip(sorted(trees[lang], key=lambda n: n[:3]), found[lang][1]):
            same = not changed(node[3]) or node[3][3] is None
            wanted.append((node[3][0], node[2], found[lang][0], root, digest(*path, *over), same))
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    got = manifest.documents_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), altered, levels, n_chars=F.col("n_chars") + 1).collect()
    assert sorted(map(repr, wanted)) == sorted(repr((*r[:5], r.verified)) for r in got)
    assert all(r.verified == (r.folded_root == root) for r in got) and not all(r.verified for r in got)


def test_version_root_is_that_of_the_changed_table(spark):
    """A document's own version has the root that the table would have with only that document changed."""
    rows = [(i, "s", "en" if i % 3 else None, i, f"text {i}") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    versions = manifest.documents_manifest(table, F.col("doc_id") == 9, n_chars=F.lit(0)).where("doc_id = 9").first()
    after = table.withColumn("n_chars", F.when(F.col("doc_id") == 9, 0).otherwise(F.col("n_chars")))
    assert versions.folded_root == manifest.documents_manifest(after, F.lit(False)).first().root != versions.root


def test_manifest_of_nothing(spark):
    assert manifest.documents_manifest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_unchanged_documents_are_proved():
    """A recorded root that does not belong to the leaves is noticed without any changed document."""
    leaves = [digest(str(i)) for i in range(3)]
    root = digest(digest(*leaves[:2]), digest(leaves[2]))
    nodes = [{"place": i, "doc_id": i, "digest": leaf, "changed": None} for i, leaf in enumerate(leaves)]
    kind = pa.list_(pa.struct([("place", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.string()), ("changed", pa.string())]))
    for recorded in (root, digest("another table")):
        batch = pa.RecordBatch.from_arrays(
            [pa.array(["=en"]), pa.array([3]), pa.array([0]), pa.array([nodes], kind), pa.array([[]], pa.list_(pa.string())), pa.array([root]), pa.array([recorded])],
            ["tree", "leaves", "block", "nodes", "above", "subroot", "root"])
        (proved,) = manifest._proofs([batch], 12)
        assert proved.column("folded_root").to_pylist() == [root] * 3
        assert proved.column("verified").to_pylist() == [recorded == root] * 3
