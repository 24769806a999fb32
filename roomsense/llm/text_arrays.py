"""Words and word shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; A-Z count as a-z.
Words and shingles are 64-bit hashes of their content, alike on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; arrays of eight and more times this size live in every worker.
BLOCK_BYTES = 512 << 10

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = mixed(np.arange(301, 333, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_block_powers = lru_cache(maxsize=2)(_powers)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for the first ``n`` numbers i; kept for blocks, but not for longer texts."""
    return _block_powers(base, BLOCK_BYTES + 1)[:n] if n <= BLOCK_BYTES + 1 else _powers(base, n)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of texts of at most ``limit`` bytes, or of one longer text.

    Null texts are empty. Text i of a run is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, end, flat[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the place of its first word (one more entry at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = _SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_FOLDED_VALUES[data] * powers(_BASE, n), out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * powers(_INVERSE, n)[starts])
    return words, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text.

    A text of fewer words has one shingle, all of its words; a text without words has none.
    """
    words, at = word_hashes(data, offsets)
    total = max(0, len(words) - width + 1)
    joined = np.zeros(total, np.uint64)
    for i in range(width):
        joined += words[i : i + total] * _PLACES[i]
    joined = mixed(joined)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        else:
            out.append(mixed((words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True)) if b > a else joined[:0])
    return out


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``run_hashes`` reads the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each ``start`` to its ``end``, alike wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])
