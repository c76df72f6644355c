"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of bytes other than space and the control characters tab to
carriage return.  Each word gets a 64-bit hash that depends on its bytes
alone, so hashes made by different tasks can be joined.  Texts are handled in
slices of about SLICE_BYTES, whatever the size of the Arrow batch; a longer
text forms a slice of its own, so texts are always whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_BYTE = np.arange(256)
IS_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_CODE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Texts(NamedTuple):
    """Consecutive rows of a text column: their bytes, joined, and where each row starts; a null is empty."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: hash, the row that holds each, and its byte range; bounds[i]:bounds[i+1] are row i's."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows with about ``size`` bytes each."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(len(column), max(row + 1, stop))
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.empty(size, np.uint64), np.empty(size, np.uint64)
    up[0] = down[0] = 1
    up[1:], down[1:] = _MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, the same wherever the bytes stand."""
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def split_words(texts: Texts, lower: bool = True) -> Words:
    """The words of a slice of texts, with the letters A-Z lower-cased first if asked for."""
    solid = ~IS_SPACE[texts.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[texts.offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(start, texts.offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    data = LOWER[texts.data] if lower else texts.data
    return Words(span_hashes(data, start, end), row, start, end, bounds)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and where each row's runs start.

    A row with fewer words, but at least one, has a single run of all its words.
    """
    count = np.diff(words.bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    total = length.astype(np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        total = (total * np.uint64(_MULTIPLIER)) ^ np.where(k < length, padded[first + k], np.uint64(0))
        total ^= total >> np.uint64(29)
    return mix(total), bounds


def run_hashes(words: Words, first: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, the same wherever they stand."""
    up, down = _powers(1 << max(20, int(len(words.hash)).bit_length()))
    total = np.zeros(len(words.hash) + 1, np.uint64)
    np.cumsum(words.hash * up[:len(words.hash)], out=total[1:])
    return mix((total[first + size] - total[first]) * down[first])


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of each range, as a binary column."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.binary())


def summed(parts: Iterator[tuple[np.ndarray, ...]], limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up columns of counts by key over many slices, and hand them on once ``limit`` distinct keys have gathered.

    Each part is a column of keys and one or more of counts.  What is held at a time
    does not depend on how many slices there are.
    """
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) > 2 * limit:
            held = [_sum_by_key(held)]
            if len(held[0][0]) > limit:
                yield held.pop()
    if held:
        yield _sum_by_key(held)


def _sum_by_key(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, *counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return (keys[first], *(np.add.reduceat(n[order], first) if len(first) else n for n in counts))


class HashIndex:
    """Finds 64-bit hashes in a sorted array of distinct ones, a column of them at a time."""

    def __init__(self, keys: np.ndarray):
        bits = max(1, int(len(keys)).bit_length())
        self.keys = keys if len(keys) else np.zeros(1, np.uint64)  # not copied, since every task holds an index of its own
        self.shift = np.uint64(64 - bits)
        slots = keys >> self.shift
        self.first = np.empty((1 << bits) + 1, np.int32)
        for start in range(0, len(self.first), 1 << 16):  # in pieces, which take less memory
            part = self.first[start:start + (1 << 16)]
            part[:] = np.searchsorted(slots, np.arange(start, start + len(part), dtype=np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the keys, or -1."""
        slot = (hashes >> self.shift).astype(np.int64)
        at, stop = self.first[slot], self.first[slot + 1]
        found = np.where((at < stop) & (self.keys[np.minimum(at, len(self.keys) - 1)] == hashes), at, -1)
        left = np.flatnonzero((found < 0) & (at + 1 < stop))
        while len(left):
            at[left] += 1
            hit = self.keys[at[left]] == hashes[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            left = left[at[left] + 1 < stop[left]]
        return found
