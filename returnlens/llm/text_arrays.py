"""Vectorised word and line hashing over Arrow string columns.

The functions work on the UTF-8 bytes of many texts at once with numpy, so the
Python operators of this package never loop over words. Text is handled in
slices of a few megabytes to bound memory; a text is never cut, so one very
long text forms a slice of its own.

Hashes are 64 bits wide: a prefix sum of random byte values times powers of an
odd base, which makes the hash of any span one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240501)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def byte_set(characters: bytes) -> np.ndarray:
    """A 256-entry table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACES = byte_set(b" \t\n\v\f\r")
# Digits, letters and everything outside ASCII make up a normalised word.
NORMAL_WORD = byte_set(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
# Upper-case ASCII letters hash like their lower-case forms.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


class Texts(NamedTuple):
    """Consecutive texts: ``data`` holds their bytes, text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column (null: empty) in slices of about ``limit`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, raw_bounds, raw = column.buffers()
    bounds = np.frombuffer(raw_bounds, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def runs(texts: Texts, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of ``member`` bytes; runs stop at the end of a text."""
    inside = member[texts.data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    starts, ends = texts.bounds[:-1], texts.bounds[1:]
    kept = starts < ends
    opens[starts[kept]] = inside[starts[kept]]
    closes[ends[kept] - 1] = inside[ends[kept] - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWER_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES, count) + 1
    if size > SLICE_BYTES + 1:
        return _powers(_BASE, size), _powers(_INVERSE, size)
    if size not in _POWER_CACHE:
        _POWER_CACHE[size] = (_powers(_BASE, size), _powers(_INVERSE, size))
    return _POWER_CACHE[size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; spans must ascend and not overlap.

    Works through ``data`` in pieces of bounded size, so a very long text needs
    no more memory than its longest span.
    """
    table = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, side="right")))
        piece = data[begin:ends[j - 1]]
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * power[:len(piece)], out=sums[1:])
        a, b = starts[i:j] - begin, ends[i:j] - begin
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_shingles(texts: Texts, words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` consecutive normalised words.

    Returns ``(hashes, bounds, word_starts, word_ends)``: the shingles of text
    i are ``hashes[bounds[i]:bounds[i + 1]]``, in order. A text with fewer
    words, but not none, has one shingle of all its words.
    """
    starts, ends = runs(texts, NORMAL_WORD)
    hashed = span_hashes(texts.data, starts, ends, fold_case=True)
    word_bounds = np.searchsorted(starts, texts.bounds)
    n_words = np.diff(word_bounds)
    joined = np.zeros(len(hashed), np.uint64)
    factor = np.uint64(_BASE)
    owner_end = np.repeat(word_bounds[1:], n_words)
    for k in range(words):
        at = np.arange(len(hashed)) + k
        part = np.where(at < owner_end, hashed[np.minimum(at, len(hashed) - 1)], np.uint64(0)) if len(hashed) else hashed
        joined = joined * factor + part
    counts = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    keep = np.arange(bounds[-1]) + np.repeat(word_bounds[:-1] - bounds[:-1], counts)
    return mix(joined[keep]), bounds, starts, ends
