"""Reading the input tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import scratch_location


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand at most ``size`` of rows to a Python worker at once, in this session from now on.

    The usual bound lets a batch of texts take up much of an executor's memory, once in the
    executor and several times in the worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and return it read back.

    Later steps read the files, so a lost executor never repeats the work before them
    and every reader sees the same rows.
    """
    path = scratch_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """UTF-8 bytes of all texts; used to size buckets so that each fits in a task's memory."""
    total = docs.agg(F.sum(F.octet_length(F.col(text_col))).alias("n")).first()["n"]
    return int(total or 0)
