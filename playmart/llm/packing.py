"""Best-fit packing of token pieces into sequences of a fixed length.

Packing is hierarchical.  The pieces are dealt to groups that fit in memory and each group
is packed best-fit; sequences that are nearly full leave, and the contents of the others
travel on as single items to fewer groups, until one group is left or merging stops helping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import stored
from playmart.llm.tokens import encode_texts

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def token_pieces(docs: DataFrame, rank_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut the token ids of each text, closed with ``end_id``, into pieces.

    Only documents longer than ``max_tokens`` are cut; all their pieces are full but the
    first.  ``tokens`` holds the ids as little-endian 32-bit numbers.  A null or empty text
    is the single token ``end_id``.  Needs the columns ``doc_id`` and ``text``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                ids, counts = encode_texts(part["text"].to_pylist(), rank_file)
                stops = np.cumsum(counts)
                ids = np.insert(ids, stops, end_id).astype("<i4")
                sizes = counts + 1
                first = np.where(sizes % max_tokens == 0, max_tokens, sizes % max_tokens)
                pieces = (sizes + max_tokens - 1) // max_tokens
                doc = np.repeat(np.arange(len(sizes)), pieces)
                no = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(no == 0, 0, first[doc] + (no - 1) * max_tokens)
                length = np.where(no == 0, first[doc], max_tokens)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(doc)), pa.array(no, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), tokens], ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest items first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_sizes, used = 0, 0  # bit f is set while some bin has exactly f free places
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        room = open_sizes >> size
        if room:
            free = size + (room & -room).bit_length() - 1
            b = by_free[free].pop()
            if not by_free[free]:
                open_sizes ^= 1 << free
        else:
            b, free, used = used, capacity, used + 1
        bins[i] = b
        free -= size
        if free:
            by_free[free].append(b)
            open_sizes |= 1 << free
    return bins


def pack(pieces: DataFrame, capacity: int = 2048, items_per_group: int = 50_000, slack: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, using few sequences of ``capacity``.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all columns are kept, and
    repeated rows are separate pieces.  Columns called ``sequence_id`` or ``offset`` are
    replaced.  ``slack`` is the free room at which a sequence counts as nearly full.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    full = (pieces.filter(F.col("length") == capacity)
            .withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}))
    items = pieces.filter(F.col("length") < capacity).select(
        F.array(F.struct(*columns)).alias("members"), F.col("length").cast("bigint").alias("size"))
    count, placed, level = items.count(), [], 0
    while count:
        groups = -(-count // items_per_group)
        dealt = items.withColumn("group", F.pmod(F.xxhash64("members", F.lit(level)), F.lit(groups)).cast("int"))
        shape = f"members {items.schema['members'].dataType.simpleString()}, size bigint, offsets array<bigint>, sequence_id bigint"
        packed = stored(dealt.groupBy("group").applyInArrow(_pack_group(capacity, slack if groups > 1 else capacity, level), shape),
                        f"packed-{level}")
        left = packed.filter(F.col("sequence_id").isNull())
        remaining = left.count()
        if remaining > 0.95 * count:  # merging no longer helps: what is left stays as it is
            left = left.withColumn("sequence_id", F.lit(level + 1 << 56) + F.monotonically_increasing_id())
            placed.append(left)
            remaining = 0
        placed.append(packed.filter(F.col("sequence_id").isNotNull()))
        items, count, level = left.select("members", "size"), remaining, level + 2
    out = full
    for part in placed:
        out = out.unionByName(
            part.select("sequence_id", F.explode(F.arrays_zip("members", "offsets")).alias("m"))
            .select(*[F.col("m.members")[c].alias(c) for c in columns], "sequence_id", F.col("m.offsets").alias("offset")))
    return out


def _pack_group(capacity: int, slack: int, level: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = table["size"].to_numpy()
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        members = table["members"].combine_chunks().take(pa.array(order))
        flat = members.flatten()
        lengths = pc.struct_field(flat, "length").to_numpy().astype(np.int64)
        in_item = np.diff(members.offsets.to_numpy())
        item_bin = bins[order]
        n_bins = int(bins.max()) + 1
        stops = np.cumsum(np.bincount(item_bin, weights=in_item, minlength=n_bins).astype(np.int64))
        offsets = pa.array(np.concatenate([[0], stops]), pa.int32())
        total = np.bincount(item_bin, weights=sizes[order], minlength=n_bins).astype(np.int64)
        place = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(total) - total, np.diff(np.concatenate([[0], stops])))
        group = table["group"][0].as_py()
        ids = (level << 56) + (group << 32) + np.arange(n_bins)
        return pa.table({
            "members": pa.ListArray.from_arrays(offsets, flat), "size": total,
            "offsets": pa.ListArray.from_arrays(offsets, pa.array(place, pa.int64())),
            "sequence_id": pa.array(ids, pa.int64(), mask=capacity - total > slack)})

    return run


def pack_tokens(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """(sequence_id, doc_ids, tokens) for each sequence packed from ``pieces`` (see ``token_pieces``).

    Only numbers and lengths are packed; the ids join them afterwards.  A full piece is a
    sequence by itself.
    """
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "pieces")
    full = pieces.filter(F.col("length") == capacity).select(
        (-1 - F.col("number")).alias("sequence_id"), F.array("doc_id").alias("doc_ids"), "tokens")
    short = pieces.filter(F.col("length") < capacity)
    placed = pack(short.select("number", "length"), capacity).select("number", "sequence_id", "offset")
    return full.unionByName(assemble(short.join(placed, "number")))


def assemble(placed: DataFrame) -> DataFrame:
    """One row per sequence with its token ids, from packed pieces that carry ``tokens``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens", "doc_id")))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts")["doc_id"].alias("doc_ids"),
                    F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["tokens"])).alias("tokens")))
