"""Merkle manifest of a table of documents, with a new version for each changed row.

Every language has a binary hash tree over its documents in ascending order of
``doc_id``; the subtrees' roots are the leaves of one tree above them. Trees are
persistent: a changed leaf makes a version of its own that shares all untouched
nodes and copies only the leaf's ancestors. Trees are cut into aligned blocks of
``2 ** LEVELS`` leaves. A task builds one block, and the blocks' roots are the leaves of
the next tier, so no task ever sees more than one block of a tree. Versions climb
through their block and then along the stored path of siblings above it, each in
the task that holds its leaf.

A node is the lower-case hex SHA-256 of its children's digests as text. Each two
consecutive nodes have one parent; the last node of an odd row has one alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.plans.workspace import materialise, run_folder

# Levels of a tree that one task builds: blocks of 4,096 leaves.
LEVELS = 12

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def block_levels(nodes: list[str], leaves: int, levels: int) -> list[list[str]]:
    """All rows of a block's part of a tree of ``leaves`` leaves, its own leaves first. A block
    that is the whole tree ends at the root, others after ``levels`` steps, where the next tier goes on."""
    rows, part = [nodes], leaves > 1 << levels
    while len(rows[-1]) > 1 or (part and len(rows) <= levels):
        row = rows[-1]
        rows.append([_digest(*row[i:i + 2]) for i in range(0, len(row), 2)])
    return rows


def siblings(rows: list[list[str]], place: int) -> list[str]:
    """The sibling at each step from a leaf to its block's root: ``<`` or ``>`` for its side and its digest, empty for none."""
    path = []
    for row in rows[:-1]:
        other = place ^ 1
        path.append(("<" if place & 1 else ">") + row[other] if other < len(row) else "")
        place >>= 1
    return path


def climb(digest: str, path: Iterable[str]) -> str:
    """The root above ``digest`` given its siblings: the ancestors that a version copies."""
    for step in path:
        digest = _digest(step[1:], digest) if step[:1] == "<" else _digest(digest, step[1:])
    return digest


def _in_order(rows: DataFrame, tree: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``place`` within each ``tree`` and the tree's number of rows ``leaves``.

    Rows are sorted over all partitions; only their number by partition and tree goes through a window.
    """
    placed = materialise(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)),
        f"{folder}/ordered",
    )
    parts = placed.groupBy("part", tree).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(tree)
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(F.col("part").alias("_part"), F.col(tree).alias("_tree"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"),
                          F.sum("n").over(whole).alias("leaves"))
    return placed.join(starts, (F.col("part") == F.col("_part")) & F.col(tree).eqNullSafe(F.col("_tree"))).withColumn(
        "place", F.col("row") + F.col("_shift")).drop("row", "part", "_part", "_tree", "_shift")


def _blocks(nodes: DataFrame, levels: int, *columns: str) -> DataFrame:
    """One row per aligned block: ``tree, leaves, block`` and its ``nodes``, each with ``place`` and the given columns."""
    return nodes.groupBy("tree", "leaves", F.shiftright("place", levels).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *columns))).alias("nodes"))


def _block_roots(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roots = [block_levels([n["digest"] for n in nodes.as_py()], leaves.as_py(), levels)[-1][0]
                 for leaves, nodes in zip(batch.column(1), batch.column(3))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(roots, pa.string())], ["tree", "leaves", "block", "digest"])


def _block_paths(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Path of each node to its block's root, and that root."""
    for batch in batches:
        for tree, leaves, _, nodes in zip(*batch.columns):
            nodes = nodes.as_py()
            rows = block_levels([n["digest"] for n in nodes], leaves.as_py(), levels)
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree.as_py()] * len(nodes), pa.string()), pa.array([n["place"] for n in nodes], pa.int64()),
                 pa.array([siblings(rows, i) for i in range(len(nodes))], pa.list_(pa.string())), pa.array([rows[-1][0]] * len(nodes), pa.string())],
                ["tree", "place", "path", "digest"])


def _paths_above(nodes: DataFrame, levels: int, folder: str) -> DataFrame:
    """``tree, place, path, root`` of ``nodes`` (``tree, leaves, place, digest``), tier by tier until each tree has one root."""
    tiers, most = [], nodes.agg(F.max("leaves")).first()[0] or 0
    while True:
        tier = materialise(_blocks(nodes, levels, "digest").mapInArrow(
            partial(_block_paths, levels=levels), "tree string, place bigint, path array<string>, digest string"), f"{folder}/tier-{len(tiers)}")
        tiers.append(tier)
        if most <= 1 << levels:
            break
        most = -(-most >> levels)
        nodes = tier.join(nodes.select("tree", "leaves").distinct(), "tree").groupBy(
            "tree", F.ceil(F.col("leaves") / (1 << levels)).alias("leaves"), F.shiftright("place", levels).alias("place")).agg(F.any_value("digest").alias("digest"))
    paths = tiers.pop().withColumnRenamed("digest", "root")
    while tiers:
        above = paths.select("tree", F.col("place").alias("_above"), F.col("path").alias("_rest"), "root")
        lower = tiers.pop().withColumn("_above", F.shiftright("place", levels))
        paths = lower.join(above, ["tree", "_above"]).select("tree", "place", F.concat("path", "_rest").alias("path"), "root")
    return paths


def _proofs(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    for batch in batches:
        for leaves, nodes, above, subroot, root in zip(*(batch.column(i) for i in (1, 3, 4, 5, 6))):
            above, root = above.as_py(), root.as_py()
            digests, changed = (nodes.values.field(c).to_pylist() for c in ("digest", "changed"))
            rows = block_levels(digests, leaves.as_py(), levels)
            shared = "".join(step[1:] for step in above)
            proofs, roots = [], []
            for place, (digest, new) in enumerate(zip(digests, changed)):
                path = siblings(rows, place)
                proofs.append(_digest(*(step[1:] for step in path), shared))
                # Unchanged documents are proved as well: their root is not taken for granted.
                roots.append(climb(climb(digest if new is None else new, path), above))
            n = len(digests)
            yield pa.RecordBatch.from_arrays(
                [nodes.values.field("doc_id"), pa.array(digests, pa.string()), *(pa.array([v] * n, pa.string()) for v in (subroot.as_py(), root)),
                 pa.array(proofs, pa.string()), pa.array(roots, pa.string()), pa.array([r == root for r in roots])], names)


def manifest_versions(documents: DataFrame, leaf: Column, changed: Column, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``documents`` and the root of each changed document's version.

    ``leaf`` is a document's digest (see :func:`row_digest`), ``changed`` the one
    after its change, null for an unchanged document. Returns one row per document:
    ``doc_id, leaf, subroot, root`` of the unchanged table, ``proof_sha256`` (the
    digest of all siblings from leaf to root), ``folded_root`` (the root of the
    document's own version) and ``verified``, whether both roots are equal.

    Trees are by ``lang``, in order of their UTF-8 bytes, null first. Null ids come
    first in a tree; rows that repeat an id are ordered by digest and are leaves of
    their own. An empty table has no rows. Other columns are ignored.
    """
    folder = run_folder(documents.sparkSession, "manifest")
    kind = documents.schema["doc_id"].dataType.simpleString()
    # A letter before the language tells its null from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree")
    leaves = materialise(documents.select(tree, "doc_id", leaf.alias("digest"), changed.alias("changed")), f"{folder}/leaves")
    ordered = _in_order(leaves, "tree", ["doc_id", "digest", "changed"], f"{folder}/documents")
    blocks = materialise(_blocks(ordered, levels, "doc_id", "digest", "changed"), f"{folder}/blocks")

    roots = materialise(blocks.mapInArrow(partial(_block_roots, levels=levels), "tree string, leaves bigint, place bigint, digest string"), f"{folder}/block-roots")
    within = _paths_above(roots.withColumn("leaves", F.ceil(F.col("leaves") / (1 << levels))), levels, f"{folder}/trees")
    within = materialise(within, f"{folder}/within")
    subroots = within.groupBy("tree").agg(F.any_value("root").alias("digest")).select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    top = _in_order(subroots, "all", ["name"], f"{folder}/languages").withColumnRenamed("all", "tree")
    across = _paths_above(top.drop("name"), levels, f"{folder}/top").join(top.select("place", "name"), "place").select(
        F.col("name").alias("tree"), F.col("path").alias("_across"), F.col("root").alias("top"))
    above = within.join(across, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "_across").alias("above"), F.col("root").alias("subroot"), F.col("top").alias("root"))
    return blocks.join(above, ["tree", "block"]).select("tree", "leaves", "block", "nodes", "above", "subroot", "root").mapInArrow(
        partial(_proofs, levels=levels), f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def documents_manifest(documents: DataFrame, changed: Column, levels: int = LEVELS, **changes: Column) -> DataFrame:
    """:func:`manifest_versions` over all columns of a documents table.

    Where ``changed`` is true, the document's version has the values of ``changes``.
    """
    after = F.when(changed, row_digest(*(changes.get(c, F.col(c)) for c in FIELDS)))
    return manifest_versions(documents, row_digest(*(F.col(c) for c in FIELDS)), after, levels)
