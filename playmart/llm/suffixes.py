"""Suffix arrays by induced sorting, and permuted common prefixes, as array operations."""

from __future__ import annotations

import numpy as np


def _by_char(places: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append ``places`` to the buckets of their characters, in order."""
    if not len(places):
        return
    chars = text[places]
    order = np.argsort(chars, kind="stable")
    places, chars = places[order], chars[order]
    cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
    for c, part in zip(chars[np.concatenate([[0], cuts])].tolist(), np.split(places, cuts), strict=True):
        into[c].append(part)


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order.

    ``smaller`` marks suffixes that sort before the one after them.  Each bucket is worked
    through as a whole: what a bucket puts into itself forms its next, shorter round.
    """
    empty = np.zeros(0, np.int32)
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _by_char(leftmost, text, seeds)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([len(text) - 1], np.int32))
    for c in range(256):
        now, done = np.concatenate(larger[c]) if larger[c] else empty, []
        while len(now):
            done.append(now)
            before = now[now > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == c
            now = before[same]
            _by_char(before[~same], text, larger)
        larger[c] = done
        for part in seeds[c]:
            _by_char(part[part > 0] - 1, text, larger)
    lower: list[list[np.ndarray]] = [[] for _ in range(256)]
    for c in range(255, -1, -1):
        now, done = np.concatenate(lower[c]) if lower[c] else empty, []
        while len(now):
            done.append(now)
            before = now[now > 0] - 1
            before = before[smaller[before]]
            same = text[before] == c
            now = before[same]
            _by_char(before[~same], text, lower)
        lower[c] = done
        for part in reversed(larger[c]):
            before = part[::-1]
            before = before[before > 0] - 1
            _by_char(before[smaller[before]], text, lower)
    return np.concatenate([p for c in range(256) for p in (*larger[c], *(q[::-1] for q in reversed(lower[c])))] or [empty])


def _sort_names(names: np.ndarray, places: np.ndarray, depth: int | None) -> np.ndarray:
    """Order of the suffixes of ``names``: pairs of neighbouring names are named again, ever wider.

    Stops once all are told apart, or ``depth`` characters of the text are.
    """
    rank, places, reach = names.astype(np.int64), places.astype(np.int64), 1
    while True:
        nearest = (places[reach:] - places[:-reach]).min(initial=2**31) if reach < len(places) else 2**31
        if depth is not None and nearest >= depth:
            return np.argsort(rank, kind="stable")
        key = rank << 32
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        rank = np.empty_like(rank)
        rank[order] = new
        if len(new) == 0 or new[-1] == len(new) - 1:
            return order
        reach *= 2
        if reach >= len(places):
            return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start places of all suffixes of ``text`` (bytes) in order.

    With ``depth``, suffixes that agree in that many characters may come in any order.
    """
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes] < text[changes + 1], False)  # the last run falls to the end
    smaller = np.repeat(rises, np.diff(np.concatenate([[0], changes + 1, [n]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) > 1:
        ranked = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        ranked = ranked[is_leftmost[ranked]]
        number = np.empty(n, np.int32)
        number[leftmost] = np.arange(len(leftmost))
        stops = np.append(leftmost[1:] + 1, n)[number[ranked]]  # up to the next one, its character included
        differs = _differ(text, ranked, stops)
        names = np.empty(len(leftmost), np.int64)
        names[number[ranked]] = np.concatenate([[0], np.cumsum(differs)])
        leftmost = leftmost[_sort_names(names, leftmost, depth)]
    return _induce(text, smaller, leftmost)


def _differ(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether each piece of text differs from the one before in the list."""
    size = stops - starts
    differs = size[1:] != size[:-1]
    open_ = np.flatnonzero(~differs)
    at = 0
    while len(open_):
        wrong = text[starts[open_] + at] != text[starts[open_ + 1] + at]
        differs[open_[wrong]] = True
        at += 1
        open_ = open_[~wrong & (size[open_] > at)]
    # The last piece ends with the text, where nothing follows.
    last = np.flatnonzero(stops == len(text))
    for i in last:
        differs[max(0, i - 1): i + 1] = True
    return differs


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the length of the prefix its suffix shares with the one before it in order.

    Only where the characters before both places differ is a prefix measured; from there it
    shrinks by one from place to place.
    """
    n = len(text)
    previous = np.empty(n, np.int64)
    previous[order[0]] = -1
    previous[order[1:]] = order[:-1]
    places = np.arange(n)
    follows = np.zeros(n, bool)
    inner = np.flatnonzero((places > 0) & (previous > 0))
    follows[inner] = text[inner - 1] == text[previous[inner] - 1]
    # A shorter prefix can only follow from the same pair of suffixes one place on.
    follows[1:] &= previous[1:] == previous[:-1] + 1
    own = np.flatnonzero(~follows)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length = np.zeros(len(own), np.int64)
    open_ = np.flatnonzero(previous[own] >= 0)
    while len(open_):
        a, b = own[open_] + length[open_], previous[own[open_]] + length[open_]
        inside = np.maximum(a, b) < n
        open_, a, b = open_[inside], a[inside], b[inside]
        same = (words[a] == words[b])
        run = np.where(same.all(1), 8, same.argmin(1))
        length[open_] += np.minimum(run, n - np.maximum(a, b))
        open_ = open_[run == 8]
    started = np.maximum.accumulate(np.where(follows, 0, places))
    at_start = np.zeros(n, np.int64)
    at_start[own] = length
    return np.maximum(0, at_start[started] - (places - started))
