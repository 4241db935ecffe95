"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept, as written Parquet, and all but
the last return the columns of ``documents``.  The last returns the sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import packing, quality, similar, substrings
from playmart.llm.queries import rank_file
from playmart.llm.storage import small_batches, stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    measured = stored(quality.measure(docs), "measured")
    cutoffs = quality.certified_cutoffs(measured.drop("text"), table(spark, folder, "labels"))
    return quality.judge(measured, cutoffs).filter("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    small_batches(spark)
    first = similar.similar_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 240 bytes and more that occur more than once; a text without rest goes."""
    small_batches(spark)
    others = [c for c in docs.columns if c != "text"]
    rest = F.col("kept").cast("string")
    cut = substrings.remove_repeated_strings(docs, width=240, carry=others).select(
        "carried.*", F.when(F.col("n_removed") == 0, rest)
        .otherwise(F.replace(F.make_valid_utf8(rest), F.lit("�"), F.lit(""))).alias("text"))
    return cut.filter("text <> ''").withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    small_batches(spark)
    return packing.pack_tokens(packing.token_pieces(docs, rank_file()))


STAGES = [
    ("quality_rules", keep_good),
    ("similar_documents", keep_one_of_similar),
    ("repeated_strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
