"""Places in a text that are chosen by content alone, so that equal passages have equal ones.

Each window of ``width`` bytes points to the ``gram`` bytes inside it with the smallest hash
(the first, if several).  Equal windows point to the same bytes.  Neighbouring windows mostly
agree, so a text has one run of windows for about every half window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playmart.llm.words import mix, powers

_PLACE_BITS = 26
#: Window starts handled at once, also within one long text.
BLOCK = 1 << 16


class Runs(NamedTuple):
    """Neighbouring windows with one anchor."""

    start: np.ndarray  # of the first window
    count: np.ndarray  # of windows
    place: np.ndarray  # of the anchor, after the start
    anchor: np.ndarray  # its hash
    content: np.ndarray  # hash of all bytes that the windows cover


def _no_runs() -> Runs:
    none = np.zeros(0, np.int64)
    return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, width: int, gram: int = 100) -> Runs:
    """Runs of all windows of ``width`` bytes that lie inside one text; starts count from ``data``'s."""
    parts = [_block(data[at: at + BLOCK + width - 1], offsets, at, width, gram) for at in range(0, max(0, len(data) - width + 1), BLOCK)]
    return Runs(*map(np.concatenate, zip(*parts, strict=True))) if parts else _no_runs()


def _block(data: np.ndarray, offsets: np.ndarray, base: int, width: int, gram: int) -> Runs:
    up, down = powers(2 * BLOCK)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    n = len(data) - gram + 1
    hashes = mix((sums[gram:] - sums[:n]) * down[:n])
    low = np.uint64((1 << _PLACE_BITS) - 1)
    chosen = (_running_min((hashes & ~low) | np.arange(n, dtype=np.uint64), width - gram + 1) & low).astype(np.int64)
    # Windows that cross from one text into the next don't count.
    text = np.searchsorted(offsets, [base, base + len(data)], "right")
    valid = np.ones(len(chosen), bool)
    for edge in offsets[text[0]: text[1]] - base:
        valid[max(0, edge - width + 1): max(0, edge)] = False
    starts = np.flatnonzero(valid)
    if not len(starts):
        return _no_runs()
    at = chosen[starts]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    start = starts[first]
    content = mix((sums[start + count + width - 1] - sums[start]) * down[start] + count.astype(np.uint64))
    return Runs(start + base, count, at[first] - start, hashes[at[first]], content)
