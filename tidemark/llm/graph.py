"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two whole-number columns): the smallest node it reaches.

    Edges may repeat, point either way or join a node to itself.  Each round is written to the shared folder; the
    number of rounds grows with the logarithm of the longest path.  No node's neighbours are gathered in one row.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    alone = pairs.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    now, seen = stored(pairs.filter("a > b").distinct(), "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = stored(_small_star(_large_star(now)), "edges")
    joined = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.select(F.col("component").alias("node"), "component").distinct()
    found = joined.union(roots)
    return found.union(alone.distinct().join(found, "node", "left_anti"))
