"""Removing passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash.  The hashes are brought
together by value, each with its document and place, and a window is removed where the same
words also start in a document with a smaller id.  Removed windows that touch or overlap
form one interval.  The hashes travel packed in arrays, one row for each slice of text and
range of hash values, and of equal windows in a slice only the first document's is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.packed import grow, joined, pack_hashes, runs, shrink, unpack_hashes
from playmart.llm.storage import text_bytes
from playmart.llm.words import hashed_words, text_bytes_of, text_slices, window_hashes

#: Stands for a missing id: such a document counts as the last one.
_NO_ID = 2**63 - 1
_PACKED = "bucket int, hashes binary, docs binary, places binary"


def _windows(width: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                data, offsets = text_bytes_of(part["text"])
                _, _, words, before = hashed_words(data, offsets)
                doc = np.repeat(np.arange(b - a), np.diff(before))
                hashes = window_hashes(words, width)
                start = np.flatnonzero(doc[: len(hashes)] == doc[width - 1:]) if len(hashes) else np.zeros(0, np.int64)
                if not len(start):
                    continue
                hashes, doc = hashes[start], doc[start]
                place = (start - before[doc]).astype(np.int32)
                ids = part["doc_id"].to_numpy()[doc]
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                first, last = runs(ranked)
                lowest = np.empty(len(ids), np.int64)
                lowest[order] = np.repeat(np.minimum.reduceat(ids[order], first), last - first)
                known = ids > lowest
                rows: dict[str, list] = {"bucket": [], "hashes": [], "docs": [], "places": []}
                if known.any():  # a smaller id in this very slice has the same words
                    rows["bucket"].append(int(hashes[0] >> np.uint64(64 - bits)))
                    rows["hashes"].append(None)
                    rows["docs"].append(shrink(ids[known]))
                    rows["places"].append(shrink(place[known]))
                rest = np.flatnonzero(~known)
                buckets = (hashes[rest] >> np.uint64(64 - bits)).astype(np.int32)
                by_bucket = np.argsort(buckets, kind="stable")
                for lo, hi in zip(*runs(buckets[by_bucket]), strict=True):
                    at = rest[by_bucket[lo:hi]]
                    rows["bucket"].append(int(buckets[by_bucket[lo]]))
                    rows["hashes"].append(pack_hashes(hashes[at]))
                    rows["docs"].append(shrink(ids[at]))
                    rows["places"].append(shrink(place[at]))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(rows["bucket"], pa.int32()), **{k: pa.array(rows[k], pa.binary()) for k in ("hashes", "docs", "places")}})

    return run


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, ids and places of all rows; those already known to be repeats come last, without hashes."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("hashes", "docs", "places")), strict=True), key=lambda r: r[0] is None)
    return (joined([unpack_hashes(h) for h, _, _ in rows if h is not None], np.uint64),
            joined([grow(d, np.int64) for _, d, _ in rows], np.int64), joined([grow(p, np.int32) for _, _, p in rows], np.int32))


def _later_copies(parts: int):
    """(part, docs, places) of the windows whose words start in a document with a smaller id."""
    def run(table: pa.Table) -> pa.Table:
        hashes, docs, places = _unpack(table)
        n = len(hashes)
        removed = np.ones(len(docs), bool)
        if n:
            order = np.argsort(hashes, kind="stable")
            ranked = hashes[order]
            first, last = runs(ranked)
            lowest = np.repeat(np.minimum.reduceat(docs[:n][order], first), last - first)
            removed[order] = docs[order] > lowest
        docs, places = docs[removed], places[removed]
        part = docs % parts
        order = np.lexsort((places, docs, part))
        docs, places, part = docs[order], places[order], part[order]
        spans = list(zip(*runs(part), strict=True))
        return pa.table({"part": pa.array([part[lo] for lo, _ in spans], pa.int64()),
                         "docs": pa.array([shrink(docs[lo:hi]) for lo, hi in spans], pa.binary()),
                         "places": pa.array([shrink(places[lo:hi]) for lo, hi in spans], pa.binary())})

    return run


def _keep_rest(width: int):
    def run(texts: pa.Table, removals: pa.Table) -> pa.Table:
        docs = joined([grow(d, np.int64) for d in removals["docs"].to_pylist()], np.int64)
        places = joined([grow(p, np.int32) for p in removals["places"].to_pylist()], np.int32)
        order = np.argsort(docs, kind="stable")
        docs, places = docs[order], places[order]
        ids = texts["doc_id"].to_numpy()
        first, last = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
        n_words, n_removed, kept = [], [], []
        for text, a, b in zip(texts["text"], first.tolist(), last.tolist(), strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            n_words.append(len(words))
            if b > a:
                step = np.zeros(len(words) + 1, np.int32)
                np.add.at(step, places[a:b], 1)
                np.add.at(step, places[a:b] + width, -1)
                keep = np.cumsum(step[:-1]) == 0
                words = list(compress(words, keep.tolist()))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.table({"doc_id": pa.array(ids), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def remove_repeats(docs: DataFrame, width: int = 13, bucket_bytes: int = 4 << 20, part_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs``.

    Needs ``doc_id`` and ``text``; an id names one text, and a missing id counts as larger
    than all others.  A null text has no words.  ``kept_text`` joins the kept words by
    single spaces.
    """
    size = text_bytes(docs)
    bits = max(8, int(size // bucket_bytes).bit_length())
    parts = max(1, -(-size // part_bytes))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    removals = (rows.mapInArrow(_windows(width, bits), _PACKED).groupBy("bucket")
                .applyInArrow(_later_copies(parts), "part bigint, docs binary, places binary"))
    texts = rows.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("bigint"))
    kept = (texts.groupBy("part").cogroup(removals.groupBy("part"))
            .applyInArrow(_keep_rest(width), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
