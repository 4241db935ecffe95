"""Exact search for the highest inner products with a pivot-distance index.

Vectors get one more component so that they all have the same length; the highest inner
products then belong to the nearest vectors.  The index keys each vector by its nearest
pivot and the distance to it, and cuts every pivot's list into annuli of bounded size.  A
query first searches the annuli nearest to it.  The distance of its k-th best match bounds,
by the triangle inequality, which other annuli can hold a better one; only those follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored

_HITS = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v): each component x as floor(``scale`` * x).

    Vectors that are null or hold a null or a non-finite component are left out, as are those without an id.
    """
    x = F.transform("embedding", lambda e: e.cast("double"))
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda e: F.floor(e * scale)).alias("v"))


def _rows(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled with zeros."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks else pa.array([], pa.list_(pa.int64()))
    offsets = column.offsets.to_numpy().astype(np.int64)
    out, sizes = np.zeros((len(column), width), np.int64), np.diff(offsets)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in floating point where no sum can be rounded."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**52 else a @ b.T


def top_k(vectors: DataFrame, is_query, k: int = 10, pivots: int = 64, annulus_rows: int = 2048, query_rows: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and an integer vector ``v``.  Equal scores go to the smaller
    ``vec_id``.  An id that repeats asks once, and each of its rows can be found.  ``pivots`` rows with the lowest id hashes serve as pivots; they steer the
    search only.  All products are exact as long as they fit in 64 bits.
    """
    vectors = stored(vectors.select("vec_id", "v"), "vectors")
    facts = vectors.agg(F.max(F.size("v")).alias("width"), F.max(F.aggregate(
        "v", F.lit(0.0), lambda s, e: s + e.cast("double") * e.cast("double"))).alias("longest")).first()
    width, longest = int(facts["width"] or 0), float(facts["longest"] or 0.0)
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    centre = np.zeros((len(chosen), width + 1))
    for row, picked in zip(centre, chosen, strict=True):
        row[: len(picked["v"])] = picked["v"]
        row[width] = np.sqrt(max(0.0, longest - row @ row))

    def to_pivots(batches):
        for batch in batches:
            v = _rows(pa.chunked_array([batch["v"]]), width).astype(np.float64)
            lift = np.sqrt(np.maximum(0, longest - (v * v).sum(1)))
            far = np.full(len(v), np.inf)
            near = np.zeros(len(v), np.int32)
            for p, c in enumerate(centre):
                d = np.sqrt(((v - c[:width]) ** 2).sum(1) + (lift - c[width]) ** 2)
                near[d < far] = p
                far = np.minimum(far, d)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(near), pa.array(far)], ["vec_id", "v", "pivot", "distance"])

    placed = "vec_id bigint, v array<bigint>, pivot int, distance double"
    # Equal vectors score alike, so only their k + 1 smallest ids can be among the best k others of any row.
    nth = F.dense_rank().over(Window.partitionBy("v").orderBy("vec_id"))
    keyed = vectors.withColumn("nth", nth).filter(F.col("nth") <= k + 1).select("vec_id", "v").mapInArrow(to_pivots, placed)
    # Annuli: runs of the index in the order of pivot and distance, whatever a pivot holds.
    pieces = -(-vectors.count() // annulus_rows)
    index = stored(keyed.repartitionByRange(pieces, "pivot", "distance", "vec_id").withColumn("piece", F.spark_partition_id()), "annuli")
    annuli = index.groupBy("pivot", "piece").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    asked = (vectors.filter(is_query).dropDuplicates(["vec_id"]).mapInArrow(to_pivots, placed)
             .select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "pivot", "distance"))
    blocks = max(1, -(-asked.count() // query_rows))
    queries = stored(asked.repartitionByRange(blocks, "pivot", "distance", "query_id").withColumn("block", F.spark_partition_id()), "queries")

    def to_reach(batches):
        """A row for each query and pivot, with the distance between them."""
        for batch in batches:
            v = _rows(pa.chunked_array([batch["q"]]), width).astype(np.float64)
            gone = (v * v).sum(1)
            d = np.sqrt(np.maximum(0, gone[:, None] + longest - 2 * v @ centre[:, :width].T))
            n = np.arange(len(v)).repeat(len(centre))
            yield pa.RecordBatch.from_arrays(
                [batch["query_id"].take(pa.array(n)), batch["block"].take(pa.array(n)), pa.array(np.tile(np.arange(len(centre), dtype=np.int32), len(v))),
                 pa.array(d.ravel()), pa.array(gone[n])], ["query_id", "block", "pivot", "reach", "norm"])

    reach = queries.select("query_id", "block", "q").mapInArrow(to_reach, "query_id bigint, block int, pivot int, reach double, norm double")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(left) and len(right):
            q, ids = left["query_id"].to_numpy(), right["vec_id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, v = ids[order], _rows(right["v"], width)[order]
            scores = _products(_rows(left["q"], width), v)
            for i, query in enumerate(q):
                own = np.flatnonzero(ids != query)
                s = scores[i, own]
                if len(s) > k:
                    own = own[s >= np.partition(s, len(s) - k)[len(s) - k]]
                    s = scores[i, own]
                top = np.argsort(-s, kind="stable")[:k]
                found.append(np.stack([np.full(len(top), query), ids[own[top]], s[top]]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "vec_id", "score"])

    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(spans: DataFrame) -> DataFrame:
        """The k best rows for each query in the annuli that its block's distance spans touch."""
        touched = (spans.join(annuli, "pivot").filter((F.col("low") <= F.col("upto")) & (F.col("high") >= F.col("since")))
                   .select("block", "piece", "pivot"))
        held = index.select("vec_id", "v", "pivot", "piece").join(touched, ["pivot", "piece"]).select(
            "vec_id", "v", F.col("block").alias("to_block"), F.col("pivot").alias("of_pivot"), F.col("piece").alias("of_piece"))
        asking = queries.select("query_id", "q", "block").join(touched, "block")
        hits = (asking.groupBy("block", "pivot", "piece").cogroup(held.groupBy("to_block", "of_pivot", "of_piece"))
                .applyInArrow(search, _HITS))
        return hits.withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)

    near = best(queries.groupBy("block", "pivot").agg(F.min("distance").alias("since"), F.max("distance").alias("upto")))
    limits = near.filter(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    radius = F.when(F.col("kth").isNull(), F.lit(float("inf"))).otherwise(
        F.sqrt(F.greatest(F.lit(0.0), F.col("norm") + longest - 2.0 * F.col("kth"))) + 1e-6 * (1 + longest ** 0.5))
    spans = (reach.join(limits, "query_id", "left").groupBy("block", "pivot")
             .agg(F.min(F.col("reach") - radius).alias("since"), F.max(F.col("reach") + radius).alias("upto")))
    return best(spans).select("query_id", "rank", "vec_id", "score")
