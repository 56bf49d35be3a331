"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtrends.llm.texts import stored


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from each linked node, as ``node, root``.

    Large-star and small-star rounds hang every node below the smallest
    neighbour it knows, until nothing changes; the number of rounds grows with
    the logarithm of the graph. Nodes must be longs. A smallest node of its
    component has no row, nor has a node without links.
    """
    tree = _down(links.select(F.col(left).alias("u"), F.col(right).alias("v")))
    before = None
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _down(both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        tree = stored(_down(small.unionByName(least.withColumnRenamed("m", "v"))), "components")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return tree.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return (links.filter("u != v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
