"""Byte-level BPE encoding and decoding of a text column.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.  The split
pattern never looks back, so once two neighbouring chunks agree on one match start inside
their overlap, they agree on all later ones: the text is divided there and the parts are
encoded in parallel.  Chunks that never agree (one match fills the overlap) stay together.
Decoding concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.tokens import as_list_array, code_points, encode_texts, load_ranks, pretoken_starts

#: A match is decided by what it covers and up to two characters after it.
_LOOKAHEAD = 3
#: Rows of a batch turned into Python objects at once; bounds a worker's memory.
_ROWS = 500


def encode_column(text: Column, rank_file: str) -> Column:
    """Ids of each text as ``array<int>``; null and empty texts give no ids."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, rank_file)

    return encode(text)


def decode_column(ids: Column, rank_file: str) -> Column:
    """The bytes that the ids stand for; null and empty arrays give no bytes."""
    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return _decoded(rows, rank_file)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def _both_columns(text: Column, rank_file: str) -> Column:
    """Ids of each text and the bytes that they decode to, from one worker per task."""
    @F.arrow_udf("ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, rank_file)
        return pa.StructArray.from_arrays([ids, _decoded(ids, rank_file)], ["ids", "decoded"])

    return both(text)


def _encoded(texts: pa.Array, rank_file: str) -> pa.ListArray:
    parts = [encode_texts(texts.slice(at, _ROWS).to_pylist(), rank_file) for at in range(0, max(1, len(texts)), _ROWS)]
    return as_list_array(*map(np.concatenate, zip(*parts, strict=True)))


def _decoded(rows: pa.ListArray, rank_file: str) -> pa.Array:
    token = load_ranks(rank_file)[1].__getitem__
    values, offsets = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    return pa.concat_arrays([
        pa.array([b"".join(map(token, values[a:b].tolist())) for a, b in zip(offsets[at:at + _ROWS], offsets[at + 1:at + _ROWS + 1])], pa.binary())
        for at in range(0, max(1, len(rows)), _ROWS)])


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", out_col: str = "ids",
           chunk_chars: int = 32_768, overlap: int = 1_024, decoded_col: str | None = None) -> DataFrame:
    """Add ``out_col`` with the token ids of the whole ``text_col``, and ``decoded_col`` with the bytes they decode to.

    Null and empty texts get an empty array, repeated rows each keep their own result, and
    an existing column called ``out_col`` is replaced.  Texts of at most ``chunk_chars``
    characters are encoded where they are read; equal longer ones are encoded once.
    """
    docs = docs.drop(*{out_col, decoded_col} - {text_col, None})
    text = F.col(text_col)
    is_long = F.coalesce(F.char_length(text) > chunk_chars, F.lit(False))
    short = docs.filter(~is_long)
    if decoded_col is None:
        short = short.withColumn(out_col, encode_column(text, rank_file))
    else:
        both = F.col("__both")
        short = short.withColumn("__both", _both_columns(text, rank_file)).withColumns(
            {out_col: both["ids"], decoded_col: both["decoded"]}).drop("__both")
    digest, key = F.sha2(text, 256), "__text_digest"
    long_texts = docs.filter(is_long).select(digest.alias("digest"), text.alias("text"))
    encoded = _encode_long(long_texts, rank_file, chunk_chars, overlap)
    long = (docs.filter(is_long).withColumn(key, digest)
            .join(encoded.withColumnsRenamed({"digest": key, "ids": "__ids"}), key, "left")
            .withColumn(out_col, F.col("__ids")))
    if decoded_col is not None:
        long = long.withColumn(decoded_col, decode_column(F.col("__ids"), rank_file))
    long = long.select(short.columns)
    return short.unionByName(long)


def _encode_long(texts: DataFrame, rank_file: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(digest, ids) of each different text."""
    chunks = _chunks(texts.groupBy("digest").agg(F.first("text").alias("text")), chunk_chars, overlap)
    # One very long text is spread over many tasks.
    spread = chunks.repartition("digest", "chunk")
    ends = spread.mapInArrow(_edge_starts(chunk_chars, overlap), "digest string, chunk int, head array<bigint>, tail array<bigint>")
    by_text = Window.partitionBy("digest").orderBy("chunk")
    agreed = F.array_min(F.array_intersect(F.lag("tail").over(by_text), F.col("head")))
    parts = (ends.select("digest", "chunk", agreed.alias("start"))
             .withColumn("part", F.count("start").over(by_text.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("stop", F.min("start").over(by_text.rowsBetween(1, Window.unboundedFollowing))))
    pieces = (chunks.join(parts, ["digest", "chunk"]).groupBy("digest", "part")
              .agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("chunks"),
                   F.min("start").alias("start"), F.max("stop").alias("stop")))
    body = F.concat_ws("", F.transform(
        F.col("chunks"), lambda c, i: F.when(i < F.size("chunks") - 1, F.substring(c["text"], 1, chunk_chars)).otherwise(c["text"])))
    base = F.col("chunks")[0]["chunk"].cast("bigint") * chunk_chars
    first = F.coalesce(F.col("start"), F.lit(0)) - base
    whole = F.when(F.col("stop").isNull(), F.substring(body, first.cast("int") + 1, F.lit(2**31 - 1))).otherwise(
        F.substring(body, first.cast("int") + 1, (F.col("stop") - base - first).cast("int")))
    return (pieces.select("digest", "part", encode_column(whole, rank_file).alias("ids"))
            .groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
            .select("digest", F.flatten(F.col("parts")["ids"]).alias("ids")))


def _chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Chunks of ``chunk_chars`` characters, each followed by ``overlap`` characters of the next."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"], strict=True):
                text = text.as_py()
                parts = [text[at: at + chunk_chars + overlap] for at in range(0, len(text), chunk_chars)]
                yield pa.RecordBatch.from_pydict(
                    {"digest": [digest.as_py()] * len(parts), "chunk": pa.array(range(len(parts)), pa.int32()), "text": parts})

    return texts.mapInArrow(cut, "digest string, chunk int, text string")


def _edge_starts(chunk_chars: int, overlap: int):
    """Match starts in the part a chunk shares with the one before, and with the one after."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for chunk, text in zip(batch["chunk"].to_pylist(), batch["text"], strict=True):
                cp = code_points(text.as_py())
                starts = pretoken_starts(cp, np.zeros(1, np.int64))
                starts = starts[starts <= len(cp) - _LOOKAHEAD]
                heads.append((starts[(starts > 0) & (starts <= overlap)] + chunk * chunk_chars).tolist())
                tails.append((starts[starts > chunk_chars] + chunk * chunk_chars).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["digest"], batch["chunk"], pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                ["digest", "chunk", "head", "tail"])

    return run
