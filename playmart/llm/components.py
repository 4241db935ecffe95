"""Connected components of a link table, computed by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes.  Each joins a node's neighbours to the
    smallest of them: first the larger neighbours, then the smaller ones with the node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = edges.groupBy("a").agg(F.min("b").alias("b"))  # every node keeps a link to its smallest neighbour
        grown = large.union(own).filter("a > b").distinct()
        low = grown.groupBy("a").agg(F.min("b").alias("m"))
        small = grown.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
        edges = stored(small.filter("a > b").distinct(), "links")
        now = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(edges.select("b", "b").distinct())
