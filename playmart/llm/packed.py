"""Number arrays packed into binary columns, so that a shuffle moves few and compact rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def shrink(values: np.ndarray) -> bytes:
    """Differences of neighbouring values, compressed."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), "zstd", asbytes=True)


def grow(data: bytes, kind: type) -> np.ndarray:
    size = zstandard.frame_content_size(data)
    return np.cumsum(np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), kind), dtype=kind)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """The low seven bytes of each hash; rows are kept apart by the first byte."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def unpack_hashes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return out.view("<u8").ravel()


def joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbouring keys starts and stops."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return starts, np.append(starts[1:], len(keys))
