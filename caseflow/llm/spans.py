"""Vectorised views of Arrow text columns: whole texts as byte arrays, word spans and word hashes.

Python tasks receive texts as Arrow batches. These helpers work on the UTF-8 bytes of many
texts at once with numpy, so no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2 << 20
"""Bytes of text that a task looks at together. A longer single text is still taken whole."""

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LONG_SPAN = 256
"""Bytes beyond which a span is hashed on its own: the running sum gives certain pairs of much longer spans equal hashes."""

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its len + 1 offsets; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each slice holds about `size` bytes of the text column."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span: differences of a running polynomial sum."""
    global _powers
    if _powers.shape[1] <= len(data):
        n = 1 << int(len(data)).bit_length()
        factors = np.empty((2, n), np.uint64)
        factors[:, 0] = 1
        factors[0, 1:], factors[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.multiply.accumulate(factors, axis=1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0, : len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers[1, start] + (end - start).astype(np.uint64))
    for k in np.flatnonzero(end - start > LONG_SPAN).tolist():
        hashes[k] = xxhash.xxh3_64_intdigest(data[start[k] : end[k]])
    return hashes


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than space and control white space, and each text's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    return start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets)


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's first word; `lower` folds A-Z to a-z first."""
    data, offsets = utf8(column)
    start, end, first = word_spans(data, offsets)
    return span_hashes(_LOWER[data] if lower else data, start, end), first


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The concatenation of arange(s, s + n) for each s and n."""
    end = np.cumsum(length)
    return np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)
