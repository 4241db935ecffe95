"""Two-pass external shuffle of records into shards.

The first pass scatters the records over buckets that fit in memory, by seeded hashes; the
second shuffles each bucket (Fisher-Yates) and writes it.  A record's shard depends only on
its id and the number of shards, and a further shard takes records only into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import text_bytes
from playmart.session import scratch_location


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the highest hash for this key (rendezvous hashing)."""
    weights = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)), F.lit(s)) for s in range(shards)]
    return F.array_max(F.array(*weights))["col2"].cast("int")


def shuffle_to_shards(docs: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = 24 << 20, path: str | None = None) -> DataFrame:
    """Write ``docs`` in random order into ``shards`` folders and return them read back.

    Needs ``doc_id`` and ``text``.  Adds ``shard``, ``bucket`` and ``slot``, the place in
    the shard counted from 0 without gaps; columns with these names are replaced.  The
    order depends on the records and the seed alone.  Rows without an id share a shard.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "bucket", "slot", "place")
    buckets = max(1, -(-text_bytes(docs) // (shards * bucket_bytes)))
    scattered = docs.withColumns({
        "shard": shard_of(F.col("doc_id"), shards, seed),
        "bucket": F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(seed), F.lit("bucket")), F.lit(buckets)).cast("int")})

    def fisher_yates(table: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, table["shard"][0].as_py(), table["bucket"][0].as_py()])
        table = table.take(_stable_order(table)).take(pa.array(rng.permutation(len(table))))
        return table.append_column("place", pa.array(np.arange(len(table)), pa.int64()))

    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scattered.schema) + ", place bigint"
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(fisher_yates, shape)
    path = path or scratch_location(spark, "shards")
    shuffled.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(shuffled.schema).parquet(path)
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return (written.join(firsts, ["shard", "bucket"])
            .withColumn("slot", F.col("first") + F.col("place")).drop("first", "place"))


def _stable_order(table: pa.Table) -> pa.Array:
    """An order of the rows that doesn't depend on how they arrived."""
    ids = table["doc_id"].to_pandas().to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        texts = table["text"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (str(ids[i]), texts[i] or "")))
    return pa.array(order)
