"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucose_engine.llm.staging import stage


def _large_star(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("b"), F.least("a", "least").alias("least"))
    return links.join(least, "b").select("a", F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) each node's component: rows (node, component), named by the smallest node.

    The two kinds of step take turns.  Neither parts anything or adds links, and together they
    leave only stars around the smallest nodes.  Nodes without a link have no row.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = stage(_small_star(_large_star(links)), "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
