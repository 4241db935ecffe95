"""Byte-level BPE over whole Arrow columns.

Texts are split into pre-tokens with array operations over code points.  Each different
pre-token is encoded once per Python worker and then looked up by its 64-bit hash, so a
corpus costs little more than the scan of its characters.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from playmart.llm.words import LONG_WORD, digest64

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTER, _NUMBER, _SPACE, _OTHER, _EDGE = 1, 2, 3, 0, 4
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_SLOT_BITS = 21
_POOL_LIMIT = 6_000_000
#: Characters handled at once; bounds a worker's memory whatever the batch holds.
SLICE_CHARS = 1 << 18


@functools.lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a rank file, and the bytes of every token by id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), table


@functools.lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    for low, high in ((0, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(low, high)))
        for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\p{White_Space}+", _SPACE)):
            for m in regex.finditer(pattern, chars):
                classes[low + m.start(): low + m.end()] = kind
    return classes


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for one slice."""
    def row(factor: int) -> np.ndarray:
        out = np.ones(SLICE_CHARS + 1, np.uint64)
        out[1:] = np.uint64(factor)
        return np.multiply.accumulate(out)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def pretoken_starts(cp: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Start positions of the split pattern's matches in texts laid end to end.

    ``text_starts`` holds the position of each non-empty text's first character; no match
    crosses from one text into the next.
    """
    n = len(cp)
    if n == 0:
        return np.zeros(0, np.int64)
    cls = _char_classes()[cp]
    before = np.empty(n, np.uint8)
    before[1:] = cls[:-1]
    before[text_starts] = _EDGE
    after = np.empty(n, np.uint8)
    after[:-1] = cls[1:]
    after[text_starts[1:] - 1] = _EDGE
    after[n - 1] = _EDGE
    blank = cp == 32
    blank_before = np.zeros(n, bool)
    blank_before[1:] = blank[:-1]
    blank_before[text_starts] = False
    white = cls == _SPACE
    # A run of one class starts a match, but a single blank before it belongs to the match.
    start = (cls != before) & ~(blank_before & ~white)
    # The last character of a longer white-space run is split off before other text.
    start |= white & (before == _SPACE) & (after != _SPACE) & (after != _EDGE)
    quotes = np.flatnonzero((cp == 39) & start & (after == _LETTER))
    if len(quotes):
        ends = np.append(text_starts[1:], n)[np.searchsorted(text_starts, quotes, "right") - 1]
        padded = np.append(cp, [0, 0, 0]).astype(np.uint32)
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        long &= quotes + 2 < ends
        for found, width in ((short, 2), (long & ~short, 3)):
            start[quotes[found] + 1] = False
            after_it = quotes[found] + width
            start[after_it[after_it < ends[found]]] = True
    return np.flatnonzero(start)


class TokenCache:
    """Encodes pre-tokens with a rank file and remembers the ids by hash."""

    def __init__(self, rank_file: str):
        self.encoding, self.token_bytes = load_ranks(rank_file)
        self._reset()

    def _reset(self) -> None:
        self.hashes = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.where = np.zeros(1 << _SLOT_BITS, np.int32)
        self.count = np.zeros(1 << _SLOT_BITS, np.int32)
        self.pool = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _append(self, ids: list[int]) -> None:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool), np.int32)])
        self.pool[self.used: self.used + len(ids)] = ids
        self.used += len(ids)

    def lookup(self, text: str, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the pool and number of ids of each pre-token."""
        if self.used > _POOL_LIMIT:
            self._reset()
        slots = ((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        where, count = self.where[slots], self.count[slots]
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new_where, new_count = np.empty(len(first), np.int32), np.empty(len(first), np.int32)
            encode = self.encoding.encode_ordinary
            rows = missing[first]
            found: list[int] = []
            for k, (a, b) in enumerate(zip(starts[rows].tolist(), ends[rows].tolist(), strict=True)):
                ids = encode(text[a:b])
                new_where[k], new_count[k] = self.used + len(found), len(ids)
                found += ids
            self._append(found)
            where[missing], count[missing] = new_where[back], new_count[back]
            self.hashes[slots[rows]], self.where[slots[rows]], self.count[slots[rows]] = hashes[rows], new_where, new_count
        return where, count


@functools.lru_cache(maxsize=2)
def token_cache(rank_file: str) -> TokenCache:
    return TokenCache(rank_file)


def encode_texts(texts: list[str], rank_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids of each text.

    Equal to encoding each text alone without special tokens; their names are ordinary text.
    """
    cache = token_cache(rank_file)
    counts = np.zeros(len(texts), np.int64)
    out: list[np.ndarray] = []
    group: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal size
        if group:
            ids, n = _encode_slice([texts[i] for i in group], cache)
            out.append(ids)
            counts[group] = n
            group.clear()
            size = 0

    for i, text in enumerate(texts):
        if not text:
            continue
        if size + len(text) > SLICE_CHARS:
            flush()
        if len(text) > SLICE_CHARS:
            ids = np.array(cache.encoding.encode_ordinary(text), np.int32)
            out.append(ids)
            counts[i] = len(ids)
            continue
        group.append(i)
        size += len(text)
    flush()
    return (np.concatenate(out) if out else np.zeros(0, np.int32)), counts


def _encode_slice(texts: list[str], cache: TokenCache) -> tuple[np.ndarray, np.ndarray]:
    text = "".join(texts)
    cp = code_points(text)
    text_starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    starts = pretoken_starts(cp, text_starts[:-1])
    ends = np.append(starts[1:], len(cp))
    powers, inverse = _powers()
    sums = np.zeros(len(cp) + 1, np.uint64)
    np.cumsum((cp.astype(np.uint64) + np.uint64(1)) * powers[: len(cp)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashes[i] = digest64(cp[starts[i]: ends[i]].tobytes())
    where, count = cache.lookup(text, starts, ends, hashes)
    total = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
    ids = cache.pool[np.repeat(where - total[:-1], count) + np.arange(total[-1])]
    per_text = np.diff(total[np.searchsorted(starts, text_starts)])
    return ids, per_text


def as_list_array(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32, copy=False)))
