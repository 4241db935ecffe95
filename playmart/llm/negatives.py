"""Hard negatives: rows almost as close to an anchor as its own kind, but of another label.

All scores are exact integer inner products.  Candidates are stored as bit planes: one byte
holds one bit of eight neighbouring components.  For each anchor and eight components a
table holds the sums of all 256 subsets; a candidate's byte picks the sum of its set bits.
Sums of one plane are added, and the planes are combined by shifts (the Four-Russians method).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored

_SCORED_AT_ONCE = 512
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def labelled_vectors(vectors: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """(vec_id, label, v): each component x as floor(``scale`` * x).

    Rows without an id, label or vector, or with a null or non-finite component, are left
    out.  Repeated rows count once.
    """
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda e: F.floor(e.cast("double") * scale))
    kept = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", label.alias("label"), whole.alias("v")).filter("label is not null").distinct()


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled with zeros."""
    lists = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out, row = np.zeros((len(lists), width), np.int64), np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def bit_planes(v: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups) bytes: two's complement bits of eight components each."""
    bits = (v[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(v: np.ndarray, kind: type) -> np.ndarray:
    """(groups, 256, rows): for each eight components, the sums of all subsets of them."""
    groups = v.T.reshape(-1, 8, len(v)).astype(kind)
    out = np.zeros((len(groups), 256, len(v)), kind)
    for bit in range(8):
        out[:, 1 << bit: 2 << bit] = out[:, : 1 << bit] + groups[:, bit, None]
    return out


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(candidates, anchors): scores by table look-ups, from the highest plane down."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    picked = np.empty_like(total)
    for plane in range(planes.shape[1] - 1, -1, -1):
        total <<= 1
        for table, index in zip(tables, planes[:, plane].T, strict=True):
            np.take(table, index, axis=0, out=picked, mode="clip")
            # The highest bit of a two's complement number counts negative.
            total = np.subtract(total, picked, out=total) if plane == planes.shape[1] - 1 else np.add(total, picked, out=total)
    return total


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   candidate_rows: int = 8192, anchor_rows: int = 4096) -> DataFrame:
    """Negatives of each anchor and positive, best first.

    ``vectors`` is what ``labelled_vectors`` returns; ``is_anchor`` picks the anchors.  An
    anchor's positives are the ``positives`` rows of its label with the highest scores.  A
    negative has another label and ``low`` to ``high`` percent of the positive's score.
    Equal scores go to the smaller ``vec_id``; a row with the anchor's id is never its partner.
    All rows are scored against all anchors, in blocks of at most about ``candidate_rows`` by
    ``anchor_rows``.  Sums must fit in 64 bits.
    """
    vectors = stored(vectors, "labelled_vectors")
    facts = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("v")).alias("width"), F.max(F.aggregate(
        "v", F.lit(0).cast("bigint"), lambda s, e: F.greatest(s, F.abs(e)))).alias("largest")).first()
    if not facts["anchors"] or not facts["width"]:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    width, planes = -(-facts["width"] // 8) * 8, int(facts["largest"]).bit_length() + 1
    kind = np.int32 if width * facts["largest"] ** 2 < 2**30 and planes < 30 else np.int64
    n_blocks, n_anchor_blocks = -(-facts["rows"] // candidate_rows), -(-facts["anchors"] // anchor_rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(_matrix(batch["v"], width), planes).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in packed], pa.binary())], ["vec_id", "label", "planes"])

    def copies(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    label = vectors.schema["label"].dataType.simpleString()
    candidates = (vectors.mapInArrow(pack, f"vec_id long, label {label}, planes binary")
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn("anchors", copies(n_anchor_blocks)))
    anchors = vectors.filter(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "v",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_anchor_blocks)).cast("int").alias("anchors"))

    def scored(asked: pa.Table, held: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each anchor's place in ``asked`` with ids, labels and scores of the candidates, by id."""
        held = held.sort_by("vec_id")
        ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
        bits = np.frombuffer(b"".join(held["planes"].to_pylist()), np.uint8).reshape(len(held), planes, -1)
        for start in range(0, len(asked), _SCORED_AT_ONCE):
            tables = subset_sums(_matrix(asked["v"].slice(start, _SCORED_AT_ONCE), width), kind)
            scores = np.empty((tables.shape[2], len(held)), kind)
            for row in range(0, len(held), _SCORED_AT_ONCE):
                scores[:, row: row + _SCORED_AT_ONCE] = inner_products(tables, bits[row: row + _SCORED_AT_ONCE]).T
            for i, found in enumerate(scores):
                yield start + i, ids, labels, found.astype(np.int64)

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(asked) and len(held):
            own, label_of = asked["anchor_id"].to_numpy(), asked["anchor_label"].to_numpy()
            for i, ids, labels, scores in scored(asked, held):
                same = np.flatnonzero((labels == label_of[i]) & (ids != own[i]))
                top = same[_first(scores[same], positives)]
                out.append(np.stack([np.full(len(top), own[i]), ids[top], scores[top]]))
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score"])

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [np.zeros((5, 0), np.int64)]
        if len(asked) and len(held):
            own, label_of, pairs = asked["anchor_id"].to_numpy(), asked["anchor_label"].to_numpy(), asked["positives"].to_pylist()
            for i, ids, labels, scores in scored(asked, held):
                other = np.flatnonzero((labels != label_of[i]) & (ids != own[i]))
                reach = scores[other]
                for pair in pairs[i]:
                    limit = pair["positive_score"]
                    near = np.flatnonzero((reach >= -(-low * limit // 100)) & (reach <= high * limit // 100))
                    top = near[_first(reach[near], negatives)]
                    out.append(np.stack([np.full(len(top), x) for x in (own[i], pair["positive_id"], limit)] + [ids[other[top]], reach[top]]))
        return pa.table(list(np.concatenate(out, axis=1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def search(asked: DataFrame, find, schema: str) -> DataFrame:
        spread = asked.withColumn("block", copies(n_blocks))
        return spread.groupBy("block", "anchors").cogroup(candidates.groupBy("block", "anchors")).applyInArrow(find, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= positives)
    lists = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(lists, "anchor_id"), "anchors")
    found = search(asked, find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
