"""Token ids of a corpus in a compact, indexed binary format.

Each row of the stored Parquet table is a chunk: the ids of some whole
documents, in ascending ``doc_id`` order, as patched frame-of-reference
blocks. A block holds up to ``BLOCK_IDS`` ids: their minimum is subtracted, the
rest is packed with the number of bits that a percentile of the values needs,
and the few larger values go to an exception list. ``block_starts`` indexes
the blocks of a chunk, so any range of ids is read without unpacking the rest.

Block layout (little-endian): uint16 ids, uint8 bits, uint8 zero, uint32
minimum, uint16 exceptions, then their uint16 positions, their uint32 values
and the packed bits.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnlens.llm.text_arrays import SPACES, Texts, byte_set, slices, span_hashes

BLOCK_IDS = 4096
# Share of a block's values that must fit the packed width.
PACKED_SHARE = 0.95
# Pieces of text whose ids a Python worker remembers.
REMEMBERED_PIECES = 1_500_000

_HEADER = np.dtype([("ids", "<u2"), ("bits", "u1"), ("zero", "u1"), ("minimum", "<u4"), ("exceptions", "<u2")])

# Second to last and last bytes of the white-space characters outside ASCII.
_SPACE_MIDDLE = byte_set(bytes([0xC2, 0x9A, 0x80, 0x81]))
_SPACE_LAST = byte_set(bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]))


def pack_block(ids: np.ndarray) -> bytes:
    """One block of up to ``BLOCK_IDS`` ids (uint32, at least one)."""
    minimum = ids.min()
    rest = ids - minimum
    bits = int(np.partition(rest, (k := int(PACKED_SHARE * (len(rest) - 1))))[k]).bit_length()
    outliers = np.flatnonzero(rest >> np.uint32(bits)) if bits < 32 else np.zeros(0, np.int64)
    packed = rest.copy()
    packed[outliers] = 0
    room = 16 if bits <= 16 else 32
    spread = np.unpackbits(packed.astype(f">u{room // 8}").view(np.uint8)).reshape(-1, room)[:, room - bits:]
    header = np.array([(len(ids), bits, 0, minimum, len(outliers))], _HEADER)
    return b"".join((header.tobytes(), outliers.astype("<u2").tobytes(), rest[outliers].astype("<u4").tobytes(),
                     np.packbits(spread).tobytes()))


def unpack_block(block: memoryview) -> np.ndarray:
    """The ids that :func:`pack_block` stored."""
    header = np.frombuffer(block, _HEADER, 1)[0]
    n, bits, m = int(header["ids"]), int(header["bits"]), int(header["exceptions"])
    at = _HEADER.itemsize
    places = np.frombuffer(block, "<u2", m, at)
    values = np.frombuffer(block, "<u4", m, at + 2 * m)
    packed = np.frombuffer(block, np.uint8, (n * bits + 7) // 8, at + 6 * m)
    room = 16 if bits <= 16 else 32
    spread = np.zeros((n, room), np.uint8)
    spread[:, room - bits:] = np.unpackbits(packed, count=n * bits).reshape(n, bits)
    ids = np.packbits(spread).view(f">u{room // 8}").astype(np.uint32)
    ids[places] = values
    return ids + header["minimum"]


class PieceEncoder:
    """Token ids of many texts, equal to encoding each text on its own.

    The tokenizer's split pattern never joins a character with the white space
    that follows it, so a text is cut there and each different piece is
    encoded once and remembered.
    """

    def __init__(self, tokenizer_file: str, end_id: int, special_as_text: bool):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.array([self.end_id], np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces, and where those of each begin and how many they
        are. Pieces that start with white space and end without are encoded
        together, the others alone."""
        order, group = [], []
        for i, piece in enumerate(pieces):
            if piece[0].isspace() and not piece[-1].isspace():
                group.append(i)
                if len(group) == 1000:
                    order.append(group)
                    group = []
            else:
                order.append([i])
        order += [group] if group else []
        texts = ["".join(pieces[i] for i in g) for g in order]
        counts, ids = np.zeros(len(pieces), np.int64), []
        for g, encoding in zip(order, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            ids.append(np.array(encoding.ids, np.uint32))
            if len(g) == 1:
                counts[g[0]] = len(ids[-1])
            else:
                lengths = np.cumsum([0, *(len(pieces[i]) for i in g)])
                at = np.fromiter((o[0] for o in encoding.offsets), np.int64, len(ids[-1]))
                counts[g] = np.bincount(np.searchsorted(lengths, at, side="right") - 1, minlength=len(g))
        flat_order = np.concatenate([np.asarray(g) for g in order])
        flat = np.concatenate(ids)
        first = np.empty(len(pieces), np.int64)
        first[flat_order] = np.cumsum(counts[flat_order]) - counts[flat_order]
        return flat, first, counts

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        flat, first, counts = self._encode_pieces(pieces)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.insert(self.first, at, first + len(self.pool))
        self.count = np.insert(self.count, at, counts)
        self.pool = np.concatenate((self.pool, flat))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and the number of ids of each text."""
        data, bounds = texts.data, texts.bounds
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        if len(data) > 1:
            space = SPACES[data]
            wide_space = np.zeros(len(data), bool)
            wide_space[1:] = _SPACE_LAST[data[1:]] & _SPACE_MIDDLE[data[:-1]]
            cut[1:-1] |= space[1:] & ~space[:-1] & ~wide_space[:-1]
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashed = span_hashes(data, starts, ends)
        keys, example, inverse = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_PIECES:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        if not known.all():
            raw = data.tobytes()
            new = example[~known]
            self._learn(keys[~known], [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.keys, keys)
        entry = at[inverse]
        piece_bounds = np.searchsorted(starts, bounds)
        first = np.insert(self.first[entry], piece_bounds[1:], 0)
        count = np.insert(self.count[entry], piece_bounds[1:], 1)
        sums = np.concatenate(([0], np.cumsum(count)))
        ids = self.pool[np.repeat(first - sums[:-1], count) + np.arange(sums[-1])]
        return ids, np.diff(sums[piece_bounds + np.arange(len(bounds))])


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_file: str, end_id: int, special_as_text: bool = False) -> PieceEncoder:
    """One encoder for all tasks of a Python worker.

    With ``special_as_text``, the name of a special token in a text is text like any other.
    """
    return PieceEncoder(tokenizer_file, end_id, special_as_text)


def write_token_store(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, special_as_text: bool = False) -> None:
    """Encode every whole text and store the ids below ``folder`` in ascending ``doc_id`` order.

    ``tokenizer_file`` must be readable on every executor. Special tokens that a text
    spells out get their own ids, unless ``special_as_text`` is set. A null text is an
    empty one; every document ends with ``end_id``. Repeated ids stay, ordered
    by text; null ids come first. An empty table gives an empty store. Other
    columns are ignored. ``folder`` must not exist.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, end_id, special_as_text)
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in slices(batch.column(1)):
                ids, lengths = encoder.encode(texts)
                blocks = [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
                rows = {
                    "shard": pa.array([shard], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([batch.column(0).slice(texts.first, texts.count).to_pylist()],
                                        pa.list_(batch.schema.field(0).type)),
                    "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "block_starts": pa.array([np.cumsum([0, *map(len, blocks)])], pa.list_(pa.int64())),
                    "payload": pa.array([b"".join(blocks)], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(rows)
                start += len(ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = (f"shard int, start bigint, n_ids bigint, doc_ids array<{kind}>, lengths array<bigint>, "
              "block_starts array<bigint>, payload binary")
    ordered.mapInArrow(encode, schema).write.option("compression", "none").parquet(folder)


def _read(spark: SparkSession, folder: str, value: Callable[[np.ndarray], object], kind: pa.DataType, sql: str) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``value`` of each document's ids."""
    chunks = spark.read.parquet(folder)
    id_kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written shard.
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_base"))
    placed = chunks.join(F.broadcast(bases), "shard").select(
        (F.col("start") + F.col("_base")).alias("start"), "doc_ids", "lengths", "block_starts", "payload"
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, doc_ids, lengths, blocks, payload = (batch.column(c)[i] for c in range(5))
                data, at = memoryview(payload.as_buffer()), blocks.values.to_numpy()
                sizes = lengths.values.to_numpy()
                ids = np.concatenate([unpack_block(data[a:b]) for a, b in zip(at[:-1], at[1:])])
                edges = np.concatenate(([0], np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(edges[:-1] + first.as_py()), pa.array(sizes),
                     pa.array([value(ids[a:b]) for a, b in zip(edges[:-1], edges[1:])], kind)],
                    ["doc_id", "start", "n_tokens", "value"],
                )

    return placed.mapInArrow(decode, f"doc_id {id_kind}, start bigint, n_tokens bigint, value {sql}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, tokens`` (``start`` counts the ids before it)."""
    return _read(spark, folder, lambda ids: ids.astype(np.int64), pa.list_(pa.int64()), "array<bigint>") \
        .withColumnRenamed("value", "tokens")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, to compare stores.

    The checksum is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    return _read(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64(), "bigint") \
        .withColumnRenamed("value", "ids_crc32")
