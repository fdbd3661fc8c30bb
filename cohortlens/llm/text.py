"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts arrive as Arrow batches; the helpers cut them into slices of bounded
size and compute word positions and substring fingerprints with NumPy, so no
step loops over characters or words in Python.

Fingerprints are polynomial hashes modulo 2**64 over a random byte table,
followed by a bit mixer. Equal strings have equal fingerprints in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts total about ``limit`` bytes; a longer text stands alone."""
    lengths = np.asarray(pc.binary_length(batch[text]).fill_null(0)).astype(np.int64)
    start, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if batch.num_rows:
        yield batch.slice(start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the row boundaries in them; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def byte_prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``fingerprints`` takes the hash of any byte range."""
    return prefix_sums((_BYTE_CODES[_LOWER] if lower else _BYTE_CODES)[data])


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """The same for any units, such as words, that are given by 64-bit codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the byte ranges ``start`` to ``end``."""
    h = sums[end] - sums[start]
    h *= _powers(_BASE_INVERSE, len(sums))[start]
    return mix(h)


def fixed_length_fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the ``length`` bytes that start at each position where they fit."""
    n = max(0, len(sums) - length)
    h = sums[length : length + n] - sums[:n]
    h *= _powers(_BASE_INVERSE, len(sums))[:n]
    return mix(h)


_POWER_TABLES: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table of the usual slice size is kept."""
    table = _POWER_TABLES.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + (SLICE_BYTES >> 1)), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= len(table) <= 2 * SLICE_BYTES:
            _POWER_TABLES[int(base)] = table
    return table[:n]


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of bytes other than ASCII white space) of all rows.

    Returns the fingerprint, first byte and end byte of each word, and for each
    row the number of words before it (one more entry than rows).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _WORD_BYTE[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1]
    both = edges[inside[edges] & inside[edges + 1]]  # a word ends where a row does
    opens[both] = True
    closes[both] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = byte_prefix_sums(data, lower)
    return fingerprints(sums, start, end), start, end, np.searchsorted(start, bounds)


def runs_of(h: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of ``length`` consecutive words, from the words' fingerprints."""
    n = max(0, len(h) - length + 1)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= _BASE
        out += h[j : j + n]
    return mix(out)
