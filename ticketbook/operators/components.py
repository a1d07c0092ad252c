"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``, ``root`` being the smallest node it reaches.

    Alternates two steps until no edge changes: link a node's larger neighbours to
    its smallest one, then link all its smaller neighbours to the smallest.  Edges
    never outnumber the input, and minima are combined before each shuffle, so a
    node with very many edges costs no more than its rows.  An empty input gives an
    empty table.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state or not after[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = after
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = stored(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = stored(small.union(least.select("a", "low")).where("a != b").distinct())
