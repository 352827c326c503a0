"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The longest common turn prefix of both conversations becomes the prompt and is
rendered once. What follows on each side is a completion whose labels mask
everything but the assistant's own words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.text_arrays import slices
from returnlens.llm.token_store import PieceEncoder, worker_encoder

# Label of ids that training ignores.
MASKED = -100
TRAINED_ROLE = "assistant"
# Characters of the conversations that are encoded together.
TOGETHER_CHARS = 1 << 20

_OUT = ("prompt", "prompt_ids", "chosen", "chosen_ids", "chosen_labels", "rejected", "rejected_ids", "rejected_labels")


def common_turns(a: list[tuple], b: list[tuple]) -> int:
    """Length of the longest common prefix of two lists of turns."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _together(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[tuple]]]:
    """Ids of conversations, and of each its number of shared turns, these turns and what follows on both sides.

    As many conversations come together as hold about ``TOGETHER_CHARS`` characters.
    """
    first, size, group = 0, 0, []
    for row in range(batch.num_rows):
        sides: tuple[list, list] = ([], [])
        for turn in batch.column(1)[row].as_py():
            sides[turn["side"]].append((turn["role"] or "unknown", turn["text"] or ""))
            size += len(turn["text"] or "")
        shared = common_turns(*sides)
        group.append((shared, sides[0][:shared], sides[0][shared:], sides[1][shared:]))
        if size >= TOGETHER_CHARS or row + 1 == batch.num_rows:
            yield batch.column(0).slice(first, len(group)), group
            first, size, group = row + 1, 0, []


def _rendered(turn: tuple[str, str]) -> str:
    return f"<|{turn[0]}|>\n{turn[1]}"


def _encode(encoder: PieceEncoder, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids and labels of all turns, and where each turn begins and the last one ends."""
    pieces = pa.array([piece for role, text in turns for piece in (f"<|{role}|>\n", text)], pa.large_string())
    ids, counts = map(np.concatenate, zip(*map(encoder.encode, slices(pieces))))
    ids, edges = ids.astype(np.int32), np.concatenate(([0], np.cumsum(counts)))
    trained = np.zeros(len(counts), bool)
    trained[1::2] = [role == TRAINED_ROLE for role, _ in turns]
    labels = np.where(np.repeat(trained, counts), ids, np.int32(MASKED))
    used = np.ones(len(ids), bool)
    used[edges[1::2] - 1] = False  # a role's line has no end of its own
    return ids[used], labels[used], edges[::2] - np.arange(len(turns) + 1)


def preference_pairs(chosen: DataFrame, rejected: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row per conversation that both tables hold: ``conv_id, n_prompt_turns`` and the
    texts, token ids and labels of the prompt and both completions.

    Both tables have rows ``conv_id, turn, role, text``. Turns are ordered by
    ``turn`` (null first), then role and text; repeated rows count once. A turn is
    rendered as ``<|role|>``, a line feed and its text (null role: ``unknown``;
    null text: empty), and ends with ``end_id``. If one conversation continues the
    other, the shorter completion is empty. Conversations without an id are left
    out, as nothing pairs them. Other columns are ignored.
    """
    kind = chosen.schema["conv_id"].dataType.simpleString()
    sides = [
        df.select("conv_id", F.lit(side).alias("side"), F.col("turn").cast("bigint").alias("turn"), "role", "text")
        for side, df in enumerate((chosen, rejected))
    ]
    grouped = (
        sides[0].unionByName(sides[1]).where(F.col("conv_id").isNotNull())
        .groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("side", "turn", "role", "text"))).alias("turns"))
        .where((F.col("turns")[0]["side"] == 0) & (F.element_at("turns", -1)["side"] == 1))
    )

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A turn must not be able to end the conversation by spelling out a special token.
        encoder = worker_encoder(tokenizer_file, end_id, special_as_text=True)
        for conv_ids, conversations in (group for batch in batches for group in _together(batch)):
            parts = [part for _, *three in conversations for part in three]
            ids, labels, ends = _encode(encoder, [turn for part in parts for turn in part])
            bounds = ends[np.cumsum([0, *map(len, parts)])]
            columns = []
            for part in range(3):
                columns.append(pa.array(["".join(map(_rendered, turns)) for turns in parts[part::3]], pa.string()))
                for values in (ids, labels) if part else (ids,):  # the prompt is masked as a whole
                    columns.append(pa.array([values[a:b] for a, b in zip(bounds[part::3], bounds[part + 1::3])], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [conv_ids, pa.array([shared for shared, *_ in conversations], pa.int32()), *columns], ["conv_id", "n_prompt_turns", *_OUT])

    columns = ", ".join(f"{c} {'array<int>' if c.endswith(('ids', 'labels')) else 'string'}" for c in _OUT)
    return grouped.mapInArrow(render, f"conv_id {kind}, n_prompt_turns int, {columns}")
