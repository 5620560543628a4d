"""Connected components of a graph of links, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm import tables


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); a component's name is its smallest node.

    Each round hangs all neighbours of a node on the smallest of them, in alternation from
    above and from below, until every node hangs on the smallest node of its component. The
    number of rounds grows with the logarithm of the longest path. Nodes with many links are
    handled by aggregates and joins, never as one group. Nulls and links to itself are void.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = tables.written(above.distinct())
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(smallest, "a")
        below = hung.select("a", F.col("least").alias("b")).union(hung.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = tables.written(below.distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
