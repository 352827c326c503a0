"""Near-duplicate documents by a Jaccard join on word n-grams.

Documents are near duplicates when the sets of their five-word shingles have a
Jaccard similarity of at least 0.8. MinHash signatures are cut into bands;
documents that agree on a whole band meet in a bucket. The number of bands and
rows follows from the recall wanted at the threshold. Every pair that shares a
bucket is then verified on its full shingle sets.

Texts with equal words are collapsed to one representative before any join, so
exact copies cost nothing. A bucket of many similar but different texts is dealt
out as pairs of blocks of bounded size; a task compares two blocks with matrix
products and returns counts per document, never rows per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.text_arrays import mix, slices, word_shingles
from returnlens.operators.graph import connected_components
from returnlens.plans.workspace import materialise, run_folder

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Signature length that the choice of bands may use at most.
MAX_HASHES = 64
# Documents and shingles that one side of a comparison holds at most; a longer document is a block of its own.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 500_000


def band_plan(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with the most selective bands that find a pair at
    ``similarity`` with probability ``recall`` within ``max_hashes`` hashes."""
    plans = []
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity**rows))
        if bands * rows <= max_hashes:
            plans.append((bands, rows))
    return max(plans, key=lambda p: p[1])


def _sketch(batches: Iterable[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Fingerprint of the word sequence, number of shingles and band keys of each text."""
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64)
    for batch in batches:
        for texts in slices(batch.column(1)):
            hashes, bounds, _, _ = word_shingles(texts, WORDS)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            first = bounds[:-1][full]
            prints = np.zeros((2, texts.count), np.uint64)
            keys = np.zeros((texts.count, bands), np.uint64)
            if len(full):
                place = (np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)).astype(np.uint64)
                for i, seed in enumerate((0x2545F4914F6CDD1D, 0x9E6C63D0876A9A47)):
                    prints[i, full] = np.add.reduceat(mix(hashes + place * np.uint64(seed)), first)
                for band in range(bands):
                    key = np.full(len(full), band + 1, np.uint64)
                    for k in range(band * rows, (band + 1) * rows):
                        key = mix(key ^ np.minimum.reduceat((hashes ^ offsets[k]) * factors[k], first))
                    keys[full, band] = key
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, texts.count), *(pa.array(p.view(np.int64)) for p in prints),
                 pa.array(sizes), pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), bands).cast(pa.list_(pa.int64()))],
                ["doc_id", "print_a", "print_b", "n_shingles", "bands"],
            )


def _deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and pair of blocks it takes part in, with its shingle set."""
    for batch in batches:
        ids, copies, buckets = batch.column(0), batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for texts in slices(batch.column(1)):
            hashes, bounds, _, _ = word_shingles(texts, WORDS)
            source, keys, low, high, mine, earlier = [], [], [], [], [], []
            sets = [np.unique((hashes[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            for i in range(texts.count):
                own = sorted((b["bucket"], b["blocks"], b["block"]) for b in buckets[texts.first + i])
                for at, (bucket, blocks, block) in enumerate(own):
                    for other in range(blocks):
                        source.append(i)
                        keys.append(bucket)
                        low.append(min(block, other))
                        high.append(max(block, other))
                        mine.append(block)
                        earlier.append([b for b, _, _ in own[:at]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32()), pa.array(mine, pa.int32()),
                 ids.slice(texts.first, texts.count).take(pa.array(source, pa.int64())),
                 pa.array([copies[texts.first + i] for i in source], pa.int64()), pa.array(earlier, pa.list_(pa.int64())),
                 pa.array([sets[i] for i in source], pa.binary())],
                ["bucket", "low", "high", "block", "doc_id", "copies", "earlier", "shingles"],
            )


def _shared(items: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """How many items each two rows share; ``items`` are distinct within a row."""
    total = np.zeros((rows, rows), np.float32)
    _, column, counts = np.unique(items, return_inverse=True, return_counts=True)
    common = counts > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(64, (4 << 20) // max(rows, 1))
    for first in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        part = np.zeros((rows, min(width, int(common.sum()) - first)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total


def _compare(table: pa.Table, similarity: float) -> pa.Table:
    """Documents of two blocks with links, their number of linked documents and a
    document that stands for all those they are connected to here."""
    table = table.combine_chunks()
    # Rows that repeat an id and a text are copies, which are counted already.
    rows_once: dict[tuple, int] = {}
    for i, row in enumerate(zip(table["doc_id"].to_pylist(), table["shingles"].to_pylist())):
        rows_once.setdefault(row, i)
    table = table.take(pa.array(list(rows_once.values()))).combine_chunks()
    rows = table.num_rows
    block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    sets = [np.frombuffer(s, np.uint32) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    both = _shared(np.concatenate(sets), np.repeat(np.arange(rows), sizes), rows)
    linked = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    # Pairs that also meet in an earlier bucket are compared there.
    earlier = table["earlier"].to_pylist()
    n_earlier = np.array([len(e) for e in earlier])
    if n_earlier.any():
        linked &= _shared(np.concatenate([np.array(e, np.int64) for e in earlier]), np.repeat(np.arange(rows), n_earlier), rows) == 0
    if table["low"][0] != table["high"][0]:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    label = np.arange(rows)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            break
        label = new
    hit = np.unique(a)
    return pa.table({
        "doc_id": table["doc_id"].take(pa.array(hit)),
        "links": pa.array((linked @ copies)[hit].astype(np.int64)),
        "hub": table["doc_id"].take(pa.array(label[hit])),
    })


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``class_id`` is the smallest ``doc_id`` that a chain of near duplicates leads
    to (the document's own without any), ``n_links`` the number of other
    documents whose similarity is at least ``similarity``, exact copies included.
    Words are lower-cased ASCII letters, digits and all characters outside ASCII.
    A text of one to four words has one shingle; texts without words, null ones
    too, link to nothing. ``doc_id`` should be unique and not null: rows
    repeating an id count as copies if their words are equal, and rows with a
    null id are returned without a link. Other columns are ignored.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "jaccard-join")
    texts = documents.select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    bands, rows = band_plan(similarity, recall)
    sketches = materialise(
        texts.mapInArrow(partial(_sketch, bands=bands, rows=rows),
                         f"doc_id {kind}, print_a bigint, print_b bigint, n_shingles bigint, bands array<bigint>"),
        f"{folder}/sketches",
    )
    prints = ["print_a", "print_b", "n_shingles"]
    originals = materialise(
        sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*prints).agg(F.min("doc_id").alias("original"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")),
        f"{folder}/originals",
    )
    banded = originals.select("original", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
             F.sum(F.xxhash64("original").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        # Buckets with the same members are one.
        .groupBy("n", "size", "members").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    placed = banded.join(buckets, "bucket").groupBy("original").agg(F.collect_list(F.struct(
        "bucket", "blocks", F.pmod(F.xxhash64("original", "bucket"), F.col("blocks")).cast("int").alias("block"))).alias("buckets"))
    candidates = originals.select("original", "copies").join(placed, "original")
    dealt = texts.join(candidates, F.col("doc_id") == F.col("original")).select("doc_id", "text", "copies", "buckets").mapInArrow(
        _deal, f"bucket bigint, low int, high int, block int, doc_id {kind}, copies bigint, earlier array<bigint>, shingles binary"
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, similarity)

    links = materialise(
        dealt.groupBy("bucket", "low", "high").applyInArrow(compare, f"doc_id {kind}, links bigint, hub {kind}"),
        f"{folder}/links",
    )
    classes = connected_components(links.select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")), f"{folder}/classes")
    counts = links.groupBy(F.col("doc_id").alias("original")).agg(F.sum("links").alias("links"))
    found = (
        originals.select(*prints, "original", "copies")
        .join(counts, "original", "left")
        .join(classes.withColumnRenamed("node", "original"), "original", "left")
        .select(*prints, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "original").alias("class_id"))
        .where("n_links > 0")
    )
    return sketches.select("doc_id", *prints).join(found, prints, "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_per_class(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller ``doc_id`` in their class.

    All columns stay. Rows with a null id are kept, as nothing names them.
    """
    extra = near_duplicate_classes(documents, similarity).where("doc_id != class_id").select(F.col("doc_id").alias("_copy_id"))
    return documents.join(extra, documents["doc_id"] == extra["_copy_id"], "left_anti")
