"""Documents whose sets of word n-grams overlap, found with a prefix-tree join.

1.  Every document becomes a set of n-gram hashes.  The hashes are brought together by
    value; those that no other document holds cannot be shared, so a document keeps only
    the others, in one global order: rare ones first.
2.  Two similar sets share one of their first n-grams in that order.  All that share one
    gather round the most central of them, so that near copies meet in few places.
3.  The sets of a gathering form a prefix tree.  Its walk counts the overlap of shared
    beginnings once, for all sets together, and stops where what remains is too short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import components
from playmart.llm.packed import grow, joined, pack_hashes, runs, shrink, unpack_hashes
from playmart.llm.storage import stored, text_bytes
from playmart.llm.words import hashed_words, mix, text_bytes_of, text_slices, window_hashes

_PACKED = "bucket int, hashes binary, docs binary, sizes binary, marks binary"
_SETS = "doc_id bigint, n_shingles bigint, mark bigint, mark2 bigint, shared binary, n_keys int"


def _distinct_shingles(part: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every different shingle, in the order of rows and hashes."""
    data, offsets = text_bytes_of(part["text"])
    _, _, words, before = hashed_words(data, offsets, lower=True)
    counts = np.diff(before)
    row = np.repeat(np.arange(len(part)), counts)
    hashes = window_hashes(words, width)
    inside = row[: len(hashes)] == row[width - 1:] if len(hashes) else np.zeros(0, bool)
    hashes, row = hashes[inside], row[: len(inside)][inside]
    for size in range(1, width):  # shorter texts are one shingle
        few = np.flatnonzero(counts == size)
        if len(few):
            whole = window_hashes(words, size)[before[few]] ^ np.uint64(size)
            hashes, row = np.concatenate([hashes, whole]), np.concatenate([row, few])
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(row[order].astype(np.int32), kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return row[new], hashes[new]


def _scatter(width: int, bits: int):
    """Send each shingle to the bucket of its hash, and each document's size and marks along."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                ids = part["doc_id"].to_numpy()
                row, hashes = _distinct_shingles(part, width)
                sizes = np.bincount(row, minlength=len(ids)).astype(np.int64)
                marks = np.zeros((2, len(ids)), np.uint64)
                first, last = runs(row)
                if len(first):
                    marks[0, row[first]] = np.add.reduceat(hashes, first)
                    marks[1, row[first]] = np.add.reduceat(mix(hashes + np.uint64(1)), first)
                out = [(int(ids[0] % (1 << bits)), None, shrink(ids), shrink(sizes), marks.tobytes())]
                # Of equal sets in a slice, the smallest id sends for all.
                order = np.lexsort((ids, marks[1], marks[0]))
                same = (marks[0][order][1:] == marks[0][order][:-1]) & (marks[1][order][1:] == marks[1][order][:-1])
                sends = np.ones(len(ids), bool)
                sends[order[1:][same]] = False
                chosen = sends[row]
                row, hashes = row[chosen], hashes[chosen]
                bucket = (hashes >> np.uint64(64 - bits)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                bucket, hashes, docs = bucket[by_bucket], hashes[by_bucket], ids[row[by_bucket]]
                out += [(int(bucket[lo]), pack_hashes(hashes[lo:hi]), shrink(docs[lo:hi]), None, None) for lo, hi in zip(*runs(bucket), strict=True)]
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                                                 ["bucket", "hashes", "docs", "sizes", "marks"])

    return run


def _count(parts: int, bits: int):
    """Return each shingle held by several documents to them, with a measure of how many."""
    shape = pa.schema([("part", pa.int64())] + [(c, pa.binary()) for c in ("hashes", "ranks", "docs", "sizes", "marks")])

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = []
        for r in rows:
            if r["hashes"] is None:
                ids, sizes = grow(r["docs"], np.int64), grow(r["sizes"], np.int64)
                marks = np.frombuffer(r["marks"], np.uint64).reshape(2, -1)
                part = ids % parts
                order = np.argsort(part, kind="stable")
                out += [(int(part[order[lo]]), None, None, shrink(ids[at]), shrink(sizes[at]), marks[:, at].tobytes())
                        for lo, hi in zip(*runs(part[order]), strict=True) for at in [order[lo:hi]]]
        top = np.uint64(table["bucket"][0].as_py() >> (bits - 8) << 56)
        hashes = joined([unpack_hashes(r["hashes"]) for r in rows if r["hashes"] is not None], np.uint64) + top
        docs = joined([grow(r["docs"], np.int64) for r in rows if r["hashes"] is not None], np.int64)
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        first, last = runs(hashes)
        held = np.repeat(last - first, last - first)
        shared = held > 1
        hashes, docs, held = hashes[shared], docs[shared], held[shared]
        rank = np.minimum(255, 8 * np.log2(np.maximum(held, 1))).astype(np.uint8)
        part = docs % parts
        order = np.lexsort((docs, part))
        hashes, docs, rank, part = hashes[order], docs[order], rank[order], part[order]
        out += [(int(part[lo]), hashes[lo:hi].tobytes(), rank[lo:hi].tobytes(), shrink(docs[lo:hi]), None, None)
                for lo, hi in zip(*runs(part), strict=True)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), shape, strict=True)], schema=shape) if out else shape.empty_table()

    return run


def _gather(percent: int):
    """Each document's shared shingles in the global order; none if too few for any partner."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        infos = [r for r in rows if r["hashes"] is None]
        ids = joined([grow(r["docs"], np.int64) for r in infos], np.int64)
        sizes = joined([grow(r["sizes"], np.int64) for r in infos], np.int64)
        marks = np.concatenate([np.frombuffer(r["marks"], np.int64).reshape(2, -1) for r in infos] or [np.zeros((2, 0), np.int64)], axis=1)
        got = [r for r in rows if r["hashes"] is not None]
        docs = joined([grow(r["docs"], np.int64) for r in got], np.int64)
        hashes = joined([np.frombuffer(r["hashes"], np.uint64) for r in got], np.uint64)
        rank = joined([np.frombuffer(r["ranks"], np.uint8) for r in got], np.uint8)
        order = np.lexsort((hashes, rank, docs))
        docs, hashes = docs[order], hashes[order]
        first, last = np.searchsorted(docs, ids), np.searchsorted(docs, ids, "right")
        need = (percent * sizes + 99) // 100  # the least overlap with a similar set of any size
        keys = np.where(last - first >= np.maximum(need, 1), (last - first) - need + 1, 0)
        shared = [hashes[a:b].tobytes() if k else None for a, b, k in zip(first, last, keys, strict=True)]
        return pa.table({"doc_id": pa.array(ids), "n_shingles": pa.array(sizes), "mark": pa.array(marks[0]), "mark2": pa.array(marks[1]),
                         "shared": pa.array(shared, pa.binary()), "n_keys": pa.array(keys, pa.int32())})

    return run


def tree_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets, at most one fewer than there are sets.

    In sorted order the sets are the leaves of a prefix tree, left to right.  The walk
    carries the overlap with every set along the path; ``forks`` keeps it where paths part,
    so that what two sets begin with is counted once.  A leaf is left out when even a full
    match of what remains would be too short for all sets.
    """
    stops = np.cumsum([len(s) for s in sets])
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    paths = np.split(flat, stops[:-1])
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    group, links = np.arange(len(sets)), []
    width = max(1, (16 << 20) // max(1, len(tokens)))  # sets followed at once; bounds the memory
    for at in range(0, len(sets), width):
        stop = min(at + width, len(sets))
        holds = np.zeros((len(tokens), stop - at), np.uint8)
        for k in range(at, stop):
            holds[paths[k], k - at] = 1
        forks, last = [(0, np.zeros(stop - at, np.int32))], paths[order[0]][:0]
        for i in order:
            path = paths[i]
            n = min(len(path), len(last))
            differs = np.flatnonzero(path[:n] != last[:n])
            depth, last = (int(differs[0]) if len(differs) else n), path
            while forks[-1][0] > depth:
                forks.pop()
            above, overlap = forks[-1]
            if above < depth:
                overlap = overlap + holds[path[above:depth]].sum(0, dtype=np.int32)
                forks.append((depth, overlap))
            both = sizes[i] + sizes[at:stop]
            if not (100 * (overlap + len(path) - depth) >= percent * (both - overlap - len(path) + depth)).any():
                continue
            overlap = overlap + holds[path[depth:]].sum(0, dtype=np.int32)
            similar = np.flatnonzero(100 * overlap >= percent * (both - overlap)) + at
            others, where = np.unique(group[similar], return_index=True)
            new = others != group[i]
            if new.any():
                links += [(i, int(j)) for j in similar[where[new]]]
                group[np.isin(group, others)] = group[i]
    return links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        centre, low, high = (table[c].to_numpy() for c in ("centre", "low", "high"))
        order = np.lexsort((high, low, centre))
        new = np.ones(len(order), bool)
        new[1:] = np.any([c[order][1:] != c[order][:-1] for c in (centre, low, high)], axis=0)
        doc, sizes, shared = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy(), table["shared"].combine_chunks()
        found = []
        for at in np.split(order, np.flatnonzero(new)[1:]):
            sets = [np.frombuffer(shared[int(i)].as_buffer(), np.uint64) for i in at]
            found += [(doc[at[i]], doc[at[j]]) for i, j in tree_links(sets, sizes[at], percent)]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, bucket_bytes: int = 4 << 20, part_bytes: int = 8 << 20) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (``doc_id``, ``text``).

    Two documents link if their sets of ``width``-word shingles (A-Z lower-cased) have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the smallest id
    reachable by links.  A shorter text is one shingle.  Texts that are null or hold no
    word link with nothing.  Rows without an id are left out; an id names one text.
    """
    size = text_bytes(docs)
    bits, parts = max(8, int(size // bucket_bytes).bit_length()), max(1, -(-size // part_bytes))
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = stored(rows.mapInArrow(_scatter(width, bits), _PACKED)
                  .groupBy("bucket").applyInArrow(_count(parts, bits), "part bigint, hashes binary, ranks binary, docs binary, sizes binary, marks binary")
                  .groupBy("part").applyInArrow(_gather(percent), _SETS), "shingle-sets")
    # Equal sets count as one, under their smallest id.
    copies = stored(sets.filter("n_shingles > 0").groupBy("mark", "mark2", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "equal-sets")
    known = stored(sets.drop("shared", "n_keys").join(copies, ["mark", "mark2", "n_shingles"], "left")
                   .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "set-classes")
    firsts = sets.filter("n_keys > 0").join(known.filter("first = doc_id").select("doc_id"), "doc_id")
    own = F.expr("n_shingles - octet_length(shared) / 8").cast("bigint")
    members = stored(firsts.select(
        "doc_id", "n_shingles", own.alias("own"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("n_keys") - 1), lambda i: F.substring("shared", i * 8 + 1, F.lit(8)))).alias("key")), "keys")
    linked = _link(members, firsts.select("doc_id", "n_shingles", "shared"), percent)
    return (known.join(linked.withColumnsRenamed({"node": "first"}), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def _link(members: DataFrame, sets: DataFrame, percent: int, most_sets: int = 2048, rows_per_task: int = 2048) -> DataFrame:
    """(node, component) of the sets that have links."""
    # All that share an n-gram gather round the set that has the fewest n-grams of its own.
    centres = (members.groupBy("key").agg(F.min(F.struct("own", "doc_id")).alias("c"), F.count("*").alias("n"))
               .filter("n > 1").select("key", F.col("c.doc_id").alias("centre")))
    around = stored(members.join(centres, "key").select("centre", "doc_id").distinct(), "neighbours")
    # A gathering too large for a task is cut into blocks, and every two blocks meet.
    blocks = around.groupBy("centre").agg(F.ceil(F.count("*") / most_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meeting = (around.join(blocks, "centre").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("centre", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    tasks = max(1, around.count() // rows_per_task)
    found = (meeting.join(sets, "doc_id").withColumn("task", F.pmod(F.xxhash64("centre", "low", "high"), F.lit(tasks)))
             .groupBy("task").applyInArrow(_compare(percent), "a bigint, b bigint"))
    return components(found)
