"""Latest rows per key, ties included, without funnelling a hot key into one task.

A ``rank()`` window partitioned by the key sends all rows of a key to one
task, and one user can hold a large share of the log.  Instead the maximum
is a grouped aggregate (combined map-side, so a hot key shrinks to one row
per map task before the shuffle) and the rows are found by an equi-join on
``(key, order value)``, which spreads a hot key across many values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_per_key(df: DataFrame, key: str, order: str, max_col: str) -> DataFrame:
    """One row per non-null key with the largest non-null ``order`` value."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(order).alias(max_col))


def latest_per_key(
    df: DataFrame,
    key: str,
    order: str,
    maxima: DataFrame | None = None,
    max_col: str = "_max_order",
) -> DataFrame:
    """Every row whose ``order`` equals its key's maximum; ties and repeats kept.

    Rows with a NULL key or NULL order value never qualify.  ``maxima`` may
    be a precomputed ``(key, max_col)`` frame, such as a stored table.
    """
    m = maxima if maxima is not None else max_per_key(df, key, order, max_col)
    m = m.select(F.col(key).alias("_mk"), F.col(max_col).alias("_mv"))
    cond = (F.col(key) == F.col("_mk")) & (F.col(order) == F.col("_mv"))
    return df.join(m, cond, "inner").drop("_mk", "_mv")
