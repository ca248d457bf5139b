"""Word hashing over Arrow string columns.

Words are runs of ASCII letters (case folded), ASCII digits and non-ASCII
characters. A whole column chunk is hashed with NumPy: one polynomial over the
folded bytes, summed per word, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80:
            table[b] = b
        elif 0x41 <= b <= 0x5A:
            table[b] = b + 32
    return table


_FOLD = _fold_table()
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` (kept between calls)."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a splitmix finalizer)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words(NamedTuple):
    """Hashed words of rows ``row`` and on: the words of the i-th of these
    rows are ``hashes[first[i]:first[i + 1]]``."""

    row: int
    hashes: np.ndarray
    first: np.ndarray


def _hash_piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and start positions; a word also ends at each break."""
    folded = _FOLD[data]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[breaks] = inside[breaks]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    sums = np.add.reduceat(folded * _power(_BASE, len(data))[: len(data)], starts)
    return mix(sums * _power(_INVERSE, len(data))[starts]), starts


def _hash_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the rows in ``data`` and the first word of each row. A very
    long row is hashed in pieces cut between words."""
    breaks = offsets[:-1][offsets[:-1] < len(data)]
    if len(data) <= 2 * CHUNK_BYTES or len(offsets) > 2:
        hashes, starts = _hash_piece(data, breaks)
        return hashes, np.searchsorted(starts, offsets)
    parts, at = [], 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_FOLD[data[end : end + CHUNK_BYTES]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + CHUNK_BYTES, len(data))
        parts.append(_hash_piece(data[at:end], np.zeros(1, np.int64))[0])
        at = end
    hashes = np.concatenate(parts)
    return hashes, np.array([0, len(hashes)])


def hash_words(column: pa.Array) -> Iterator[Words]:
    """Word hashes of a string column, some rows at a time. Null texts have no
    words."""
    column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offset_buffer, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        own = offsets[row : end + 1]
        yield Words(row, *_hash_rows(data[own[0] : own[-1]], own - own[0]))
        row = end


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, row ends ignored."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, length, np.uint64)
    for j in range(length):
        total *= np.uint64(_BASE)
        total += hashes[j : j + n]
    return mix(total)
