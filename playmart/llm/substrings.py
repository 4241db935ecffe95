"""Removing every byte string of a fixed length that occurs more than once.

Equal strings contain equal anchors (see ``anchors``), so the strings around one anchor are
all that must be compared with each other.  Where all bytes around an anchor occur again
unchanged, they are repeats as a whole.  The different surroundings of an anchor are laid
out in shards of bounded size; a suffix array, built by induced sorting, brings their equal
strings together, and its permuted common prefixes show which are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.llm.anchors import anchor_runs
from playmart.llm.packed import grow, joined, pack_hashes, runs, shrink, unpack_hashes
from playmart.llm.storage import stored, text_bytes
from playmart.llm.suffixes import common_prefixes, suffix_array
from playmart.llm.words import mix, text_bytes_of, text_slices, window_hashes

_FIELDS = ("docs", "starts", "counts", "places")
_PACKED = "bucket int, anchors binary, contents binary, " + ", ".join(f"{f} binary" for f in _FIELDS)
_SPOTS = "part bigint, again boolean, anchors binary, fine binary, single binary, " + ", ".join(f"{f} binary" for f in _FIELDS)
_REGION = "shard bigint, doc bigint, start bigint, count int, single boolean, region binary"
_SPANS = "part bigint, docs binary, starts binary, stops binary"
_KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
#: Ends each region; no UTF-8 text holds it.
_END = b"\xff"


def _find(width: int, gram: int, bits: int):
    """Anchors of all texts, dealt by hash.

    Of equal surroundings in a slice of text two are sent, which shows that they repeat.  The
    others are repeats already; they travel without anchors, each slice's to any one bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                part = batch.slice(a, b - a)
                data, offsets = text_bytes_of(part["text"])
                found = anchor_runs(data, offsets, width, gram)
                if not len(found.start):
                    continue
                doc = np.searchsorted(offsets, found.start, "right") - 1
                values = (part["doc_id"].to_numpy()[doc], found.start - offsets[doc], found.count, found.place)
                bucket = (found.anchor >> np.uint64(64 - bits)).astype(np.int32)
                alike = np.lexsort((found.content, found.anchor))
                anchor, content = found.anchor[alike], found.content[alike]
                known = alike[2:][(anchor[2:] == anchor[:-2]) & (content[2:] == content[:-2])]
                order = np.delete(np.arange(len(bucket)), known)
                order = order[np.argsort(bucket[order], kind="stable")]
                rows = [(int(bucket[order[lo]]), pack_hashes(found.anchor[at]), found.content[at].tobytes(), *[shrink(v[at]) for v in values])
                        for lo, hi in zip(*runs(bucket[order]), strict=True) for at in [order[lo:hi]]]
                if len(known):
                    spread = int(mix(values[0][:1].astype(np.uint64))[0] >> np.uint64(64 - bits))
                    rows.append((spread, None, None, *[shrink(v[known]) for v in values]))
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]],
                                                 ["bucket", "anchors", "contents", *_FIELDS])

    return run


def _compare(parts: int, bits: int, crowd: int):
    """Tell whole repeats from surroundings that need a closer look; drop what occurs once."""
    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        known = table.filter(pc.is_null(table["anchors"]))
        table = table.filter(pc.is_valid(table["anchors"]))
        anchor = joined([unpack_hashes(a) for a in table["anchors"].to_pylist()], np.uint64)
        anchor += np.uint64(bucket >> (bits - 8) << 56)
        content = joined([np.frombuffer(c, np.uint64) for c in table["contents"].to_pylist()], np.uint64)
        doc, start, count, place = (joined([grow(v, np.int64) for v in table[f].to_pylist()], np.int64) for f in _FIELDS)
        order = np.lexsort((start, doc, content, anchor))
        anchor, content, doc, start, count, place = (v[order] for v in (anchor, content, doc, start, count, place))
        n = len(anchor)
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[:n]
        new_variant = new_anchor | np.concatenate([[True], content[1:] != content[:-1]])[:n]
        first = np.flatnonzero(new_variant)
        copies = np.diff(np.append(first, n))
        group = np.cumsum(new_anchor[first]) - 1
        variants, alone = np.bincount(group), np.bincount(group, weights=copies == 1)
        single = copies == 1
        look = (variants[group] > 1) & (alone[group] > 0)
        again = np.repeat(~single, copies)
        chosen = first[look]  # one place stands for all copies
        fine, lone = variants[group][look] > crowd, single[look]
        doc, start, count, place = (
            np.concatenate([v, *[grow(k, np.int64) for k in known[f].to_pylist()]]) for f, v in zip(_FIELDS, (doc, start, count, place), strict=True))
        rows = []
        for whole, at in ((True, np.append(np.flatnonzero(again), np.arange(n, len(doc)))), (False, chosen)):
            part = doc[at] % parts
            by_part = np.argsort(part, kind="stable")
            for lo, hi in zip(*runs(part[by_part]), strict=True):
                k = by_part[lo:hi]
                more = (None,) * 3 if whole else (anchor[at[k]].tobytes(), fine[k].tobytes(), lone[k].tobytes())
                rows.append((int(part[k[0]]), whole, *more, *[shrink(v[at[k]]) for v in (doc, start, count, place)]))
        names = ["part", "again", "anchors", "fine", "single", *_FIELDS]
        types = [pa.int64(), pa.bool_()] + [pa.binary()] * 7
        columns = zip(*rows, strict=True) if rows else [()] * 9
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def _cut_out(width: int, shards: int, step: int = 32):
    """The bytes of the chosen surroundings.

    Where very many surroundings share an anchor, they are cut into groups of ``step``
    neighbouring strings, dealt by the bytes that all strings of the group share.
    """
    def run(texts: pa.Table, spots: pa.Table) -> pa.Table:
        row_of = {d: i for i, d in enumerate(texts["doc_id"].to_pylist())}
        out: list[tuple] = []
        for s in spots.to_pylist():
            doc, start, count, place = (grow(s[f], np.int64).tolist() for f in _FIELDS)
            anchors = np.frombuffer(s["anchors"], np.uint64)
            fine, single = np.frombuffer(s["fine"], bool), np.frombuffer(s["single"], bool)
            last, text = None, b""
            for i in np.argsort(doc, kind="stable").tolist():
                if doc[i] != last:
                    last, text = doc[i], texts["text"][row_of[doc[i]]].as_buffer().to_pybytes()
                if not fine[i]:
                    out.append((int(mix(anchors[i: i + 1])[0] % np.uint64(shards)), doc[i], start[i], count[i], bool(single[i]),
                                text[start[i]: start[i] + count[i] + width - 1]))
                    continue
                anchor_at, at, end = start[i] + place[i], start[i], start[i] + count[i]
                while at < end:
                    low = anchor_at - -(-(anchor_at - at) // step) * step  # where this group of strings begins
                    core = np.frombuffer(text[low + step: low + width], np.uint8).astype(np.uint64) + np.uint64(1)
                    key = mix(window_hashes(core, len(core)) + np.uint64((anchor_at - low) // step))[0]
                    stop = min(low + step, end)
                    out.append((int(key % np.uint64(shards)), doc[i], at, stop - at, bool(single[i]), text[at: stop + width - 1]))
                    at = stop
        columns = zip(*out, strict=True) if out else [()] * 6
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "doc", "start", "count", "single", "region"])

    return run


def _search(width: int, parts: int):
    """Spans of the strings in a shard that occur more than once."""
    def run(table: pa.Table) -> pa.Table:
        regions = table["region"].to_pylist()
        text = np.frombuffer(_END.join(regions) + _END, np.uint8)
        sizes = np.array([len(r) + 1 for r in regions])
        begin = np.cumsum(sizes) - sizes
        order = suffix_array(text, width)
        shared = common_prefixes(text, order) >= width
        twice = shared.copy()
        ranked = shared[order]
        twice[order[:-1][ranked[1:]]] = True
        doc, start, count = (table[c].to_numpy() for c in ("doc", "start", "count"))
        region = np.repeat(np.arange(len(regions)), sizes)
        inside = np.arange(len(text)) - begin[region]
        hit = np.flatnonzero(twice & (inside < count[region]) & table["single"].to_numpy()[region])
        new = np.concatenate([[True], np.diff(hit) != 1]) if len(hit) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(hit)))
        at = hit[first]
        return _spans(doc[region[at]], start[region[at]] + inside[at], length + width - 1, parts)

    return run


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, parts: int) -> pa.Table:
    part = doc % parts
    order = np.lexsort((start, doc, part))
    rows = [(int(part[at[0]]), shrink(doc[at]), shrink(start[at]), shrink(start[at] + size[at]))
            for lo, hi in zip(*runs(part[order]), strict=True) for at in [order[lo:hi]]]
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 3, strict=True)], names=["part", "docs", "starts", "stops"])


def _whole_spans(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stops = [shrink(grow(s, np.int64) + grow(c, np.int64) + width - 1)
                     for s, c in zip(batch["starts"].to_pylist(), batch["counts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["part"], batch["docs"], batch["starts"], pa.array(stops, pa.binary())],
                                             ["part", "docs", "starts", "stops"])

    return run


def _keep_rest(texts: pa.Table, spans: pa.Table) -> pa.Table:
    doc, start, stop = (joined([grow(v, np.int64) for v in spans[c].to_pylist()], np.int64) for c in ("docs", "starts", "stops"))
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    ids = texts["doc_id"].to_numpy()
    out = []
    for text, a, b in zip(texts["text"], np.searchsorted(doc, ids).tolist(), np.searchsorted(doc, ids, "right").tolist(), strict=True):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        kept, at, n_spans, reached = [], 0, 0, -1
        for lo, hi in zip(start[a:b].tolist(), stop[a:b].tolist(), strict=True):
            if lo > reached:
                n_spans += 1
                kept.append(data[at:lo])
            reached = max(reached, hi)
            at = reached
        rest = b"".join([*kept, data[at:]])
        out.append((len(data), len(data) - len(rest), n_spans, rest))
    n_bytes, n_removed, n_spans, kept = zip(*out, strict=True) if out else ((),) * 4
    found = pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                      "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return found.append_column("carried", texts["carried"]) if "carried" in texts.column_names else found


def remove_repeated_strings(docs: DataFrame, width: int = 400, bucket_bytes: int = 32 << 20, part_bytes: int = 8 << 20,
                            shard_bytes: int = 2 << 20, crowd: int = 2000, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (``doc_id``, ``text``).

    Each byte goes that lies in a string of ``width`` bytes which also starts elsewhere in
    the texts, the same text included.  ``kept`` holds the other bytes.  A null text is
    empty.  Rows without an id are left out, and an id names one text.  The columns in
    ``carry`` come along in a struct ``carried``, which saves joining the texts back.
    ``shard_bytes`` of text for each suffix array keep its memory small.
    """
    size = text_bytes(docs)
    bits, parts = max(8, int(size // bucket_bytes).bit_length()), max(1, -(-size // part_bytes))
    docs = docs.filter("doc_id is not null")
    columns = [F.col("doc_id").cast("bigint"), F.col("text").cast("string")]
    rows = docs.select(*columns)
    spots = stored(rows.mapInArrow(_find(width, width // 4, bits), _PACKED).groupBy("bucket")
                   .applyInArrow(_compare(parts, bits, crowd), _SPOTS), "anchors")
    part = F.pmod("doc_id", F.lit(parts)).cast("bigint").alias("part")
    texts = rows.select("*", part)
    regions = (texts.groupBy("part").cogroup(spots.filter("not again").groupBy("part"))
               .applyInArrow(_cut_out(width, max(1, -(-size // shard_bytes))), _REGION))
    found = regions.groupBy("shard").applyInArrow(_search(width, parts), _SPANS)
    whole = spots.filter("again").select("part", "docs", "starts", "counts").mapInArrow(_whole_spans(width), _SPANS)
    spans = stored(found.union(whole), "repeated-spans")
    shape = StructType.fromDDL(_KEPT)
    if carry:
        whole_rows = docs.select(*columns, F.struct(*carry).alias("carried"))
        texts, shape = whole_rows.select("*", part), shape.add(whole_rows.schema["carried"])
    return texts.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_keep_rest, shape)
