"""Each operator applied to a whole table of a folder: ``query(spark, folder) -> DataFrame``.

Texts and token ids are reported by size and digest, so that results stay small and can be
compared; the operators themselves return the texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, chat, packing, phrases, quality, repeats, sharding, similar, substrings, topk, toxicity, warc
from playmart.llm.storage import small_batches, stored, table


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, equal payloads once, and read back."""
    records = warc.archive_pages(table(spark, folder, "pages"))
    return records.select(_page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          _page_id("refers_to").alias("refers_to"), "target_uri")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, rank_file()).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(stored(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to token ids and decoded again."""
    small_batches(spark)
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), rank_file(), decoded_col="decoded")
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, among all vectors."""
    return topk.top_k(topk.integer_vectors(table(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 400-byte strings that occur more than once."""
    kept = substrings.remove_repeated_strings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or by links."""
    return similar.similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of all documents and whether the certified rules keep them."""
    measured = stored(quality.measure(table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text"), "measures")
    cutoffs = quality.certified_cutoffs(measured, table(spark, folder, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang")


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their turns repaired and rendered."""
    return chat.format_chats(table(spark, folder, "conversations"))


def without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the 13-word passages that a document with a smaller id holds."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in eight shards, and where they would go with a ninth."""
    shards = 8
    placed = sharding.shuffle_to_shards(table(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored for toxicity by a model that never saw a fifth of the labels."""
    docs = table(spark, folder, "documents")

    def held_out(column: str) -> Column:
        return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0

    model = toxicity.learn(docs, table(spark, folder, "labels").filter(~held_out("doc_id")))
    return toxicity.score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
