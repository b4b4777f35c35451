"""Whole-column text primitives on Arrow buffers: words, lines and their hashes.

Texts stay in one byte buffer per batch and every step is a NumPy operation
over that buffer, so a word costs nanoseconds and memory stays a small
multiple of the batch. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text forms its own slice.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 10_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over a 64-bit hash."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, cached up to one slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


class Texts(NamedTuple):
    """Texts of a batch in one buffer; text i is data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges of a buffer with the index of the text each belongs to."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def of_column(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column."""
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows, at most SLICE_ROWS, with at most `size` bytes of text or one row."""
    for batch in batches:
        offsets = of_column(batch.column(column)).offsets
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
            end = min(max(end, row + 1), row + SLICE_ROWS, batch.num_rows)
            part = batch.slice(row, end - row)
            yield part, of_column(part.column(column))
            row = end


def lower_ascii(texts: Texts) -> Texts:
    """A-Z in lower case; every other character unchanged."""
    return Texts(_LOWER[texts.data], texts.offsets)


def words(texts: Texts) -> Spans:
    """Runs of characters other than space and U+0009 to U+000D."""
    data, offsets = texts
    if not len(data):
        return Spans(*(np.empty(0, np.int64) for _ in range(3)))
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(data), bool)
    before[0] = True
    before[1:] = ~inside[:-1]
    after = np.empty(len(data), bool)
    after[-1] = True
    after[:-1] = ~inside[1:]
    start = np.flatnonzero(inside & (before | cut[:-1]))
    end = np.flatnonzero(inside & (after | cut[1:])) + 1
    return Spans(np.searchsorted(offsets, start, side="right") - 1, start, end)


def lines(texts: Texts) -> Spans:
    """Pieces between newlines; an empty text has one empty line."""
    data, offsets = texts
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    owner = np.sort(np.concatenate([np.arange(len(offsets) - 1),
                                    np.searchsorted(offsets, breaks, side="right") - 1]), kind="stable")
    last = np.append(owner[1:] != owner[:-1], True)
    end = np.where(last, offsets[owner + 1], np.append(start[1:], 0) - 1)
    return Spans(owner, start, end)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes anywhere."""
    out = np.empty(len(start), np.uint64)
    row = 0
    while row < len(start):
        first = start[row]
        stop = max(int(np.searchsorted(start, first + SLICE_BYTES)), row + 1)
        piece = data[first:end[row:stop].max()]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * _power(_BASE, len(piece)), out=total[1:])
        a, b = start[row:stop] - first, end[row:stop] - first
        value = (total[b] - total[a]) * _power(_BASE_INVERSE, len(piece) + 1)[a]
        out[row:stop] = mix(value + (b - a).astype(np.uint64))
        row = stop
    return out


def windows(values: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive values of one text, and their first positions."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + values[k:k + n]
    at = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[at]), at


def per_text(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of weights, or count, of each text's items."""
    return np.bincount(owner, weights, n)


def distinct_in_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text, grouped by text.

    Text index and hash share one sortable number, so a hash keeps 50 bits;
    equal hashes stay equal whatever slice they are in.
    """
    key = np.sort((owner.astype(np.uint64) << np.uint64(50)) | (values >> np.uint64(14)))
    if len(key):
        key = key[np.append(True, key[1:] != key[:-1])]
    return mix(key & np.uint64((1 << 50) - 1)), (key >> np.uint64(50)).astype(np.int64)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as hashes, with the text's index.

    A text with fewer words than `width` has one shingle, its whole sequence;
    a text without words has none.
    """
    low = lower_ascii(texts)
    span = words(low)
    word = hashes(low.data, span.start, span.end)
    value, at = windows(word, span.text, width)
    found = [(value, span.text[at])]
    size = per_text(span.text, len(texts.offsets) - 1)
    first = np.searchsorted(span.text, np.arange(len(size)))
    for k in range(1, width):
        if (size == k).any():
            value, at = windows(word, span.text, k)
            whole = np.isin(at, first[size == k])
            found.append((mix(value[whole] + np.uint64(k)), span.text[at[whole]]))
    return distinct_in_text(*(np.concatenate(x) for x in zip(*found)))
