"""Dense surrogate keys: number rows 1..n without a single-partition window.

A global ``row_number()`` window moves every row through one task.  Here
the rows are range-partitioned and sorted on a total order and written
once as Parquet to the shared checkpoint folder (range bounds are sampled,
so the layout must be fixed before ids are derived from it).  Each write
task produces files named by its partition number, in key order, so a
row's id is the number of rows in earlier files plus its row index inside
its own file.  Only one count per file reaches the driver, a number
bounded by the file count, never by the data, and a recomputation after
an executor loss reads the same files and yields the same ids.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_location

_PART = re.compile(r"part-(\d+)(?:-[^.]*)?(?:\.c(\d+))?")


def sort_order(columns: list[str]) -> list[Column]:
    """Ascending order with NULLs last at every step."""
    return [F.col(c).asc_nulls_last() for c in columns]


def _file_rank(name: str) -> tuple[int, int, str]:
    m = _PART.search(name)
    if not m:
        return (1 << 62, 0, name)
    return (int(m.group(1)), int(m.group(2) or 0), name)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back."""
    folder = scratch_location(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def assign_dense_ids(
    rows: DataFrame,
    id_col: str,
    start: int | Column = 1,
    first: bool = True,
) -> DataFrame:
    """Give each row a dense id.

    Ids follow partition order, then row order inside each partition, so those of a
    range-partitioned, sorted frame follow its order.
    ``start`` is the first id (a literal or a scalar column).
    """
    spark = rows.sparkSession
    stored = written(rows, "dense-ids")
    cols = stored.columns
    tagged = stored.select(
        *cols,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    counts = tagged.groupBy("_file").agg(F.count("*").alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: _file_rank(r["_file"])):
        offsets.append((row["_file"], running))
        running += int(row["n"])
    offsets_df = spark.createDataFrame(offsets or [("", 0)], "_file string, _offset long")
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = tagged.join(F.broadcast(offsets_df), "_file").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_row")).cast("long")
    )
    out = [id_col] + cols if first else cols + [id_col]
    return numbered.select(*out)


def dense_ids_distinct(
    df: DataFrame,
    order_columns: list[str],
    id_col: str,
    start: int | Column = 1,
    first: bool = True,
) -> DataFrame:
    """Distinct rows of ``df`` numbered densely in ascending ``order_columns``.

    ``order_columns`` must cover every column of ``df`` so that the order is
    total after deduplication.  One range shuffle serves both the
    deduplication and the sort: range partitioning on all columns already
    clusters equal rows, so the aggregate needs no second exchange.
    """
    order = sort_order(order_columns)
    ordered = (
        df.select(*order_columns)
        .repartitionByRange(*order)
        .distinct()
        .sortWithinPartitions(*order)
    )
    return assign_dense_ids(ordered, id_col, start=start, first=first)
