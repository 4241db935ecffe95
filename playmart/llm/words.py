"""Words of Arrow text columns and 64-bit hashes of runs of words, as array operations."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
#: Longer words are hashed by their digest, as polynomials modulo 2**64 can be equal for different long words.
LONG_WORD = 256
#: Text bytes handled at once; bounds a worker's memory.
SLICE_BYTES = 2 << 20


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` with about ``limit`` bytes of text each, or a single row."""
    offsets, row = _offsets(column) if len(column) else None, 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1]


def text_bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, and where each starts and the last ends; nulls are empty."""
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = _offsets(column).astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


@functools.lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(factor: int) -> np.ndarray:
        out = np.full(size + 1, factor, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def digest64(data: bytes) -> np.uint64:
    """The first 64 bits of a cryptographic hash."""
    return np.uint64(int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little"))


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, and the number of words before each text."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_BLANK[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    if not len(starts):
        return starts, ends, starts.astype(np.uint64), np.zeros(len(offsets), np.int64)
    values = data[solid].astype(np.uint64) + np.uint64(1)
    if lower:
        values[(values >= 66) & (values <= 91)] += np.uint64(32)
    # Each byte counts by its place in its word, so the powers reach no further than the longest word.
    sizes = (ends - starts).astype(np.int32)
    first = np.cumsum(sizes, dtype=np.int32) - sizes
    up, _ = powers(1 << max(8, int(sizes.max()).bit_length()))
    values *= up[np.arange(len(values), dtype=np.int32) - np.repeat(first, sizes)]
    hashes = mix(np.add.reduceat(values, first))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        word = data[starts[i]: ends[i]].tobytes()
        hashes[i] = digest64(word.lower() if lower else word)
    return starts, ends, hashes, np.searchsorted(starts, offsets).astype(np.int64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of each ``width`` consecutive words, texts not regarded."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(_BASE)
        out += words[k: k + n]
    return mix(out)
