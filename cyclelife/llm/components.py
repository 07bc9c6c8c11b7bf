"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelife.llm.tables import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    near = _both_ways(links)
    low = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return near.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(low, "b").select(F.col("low").alias("x"), F.col("a").alias("y"))
    own = low.select(F.col("low").alias("x"), F.col("b").alias("y"))
    return moved.union(own).where("x < y").distinct().toDF("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node in ``links`` (a, b); the component is its smallest node.

    Every round writes its links, so that a lost executor costs one round at most. The rounds grow
    with the logarithm of the longest chain.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b")
    edges = written(edges.distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        edges = written(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
