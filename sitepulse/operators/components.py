"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.plans.storage import stage


def components(links: DataFrame) -> DataFrame:
    """For every end of a link (columns ``a``, ``b``) the smallest node it reaches: ``node``, ``component``.

    Each step links every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing changes. The
    number of steps grows with the logarithm of the number of nodes. The
    smallest neighbour is found by an aggregation that combines partially; it is
    then joined to the links, where adaptive execution splits a node that has
    very many. Nodes may be of any type that can be ordered.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())
        # Now to the smaller neighbours: each node and its smaller neighbours point to the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct())
        edges = stage(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
