"""Connected components of a link table, by repeated star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on its
smallest neighbour, until all links point from a node to the smallest of its
component.  Rounds grow with the logarithm of the number of nodes.  Both steps
are a grouped minimum, combined before the shuffle, and a join on the node.
The minimums are stored in between: a join that reused their partitioning could
not be split where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (node, other) after one star step; input links run from the larger
    end ``a`` to the smaller end ``b``."""
    if larger:
        links = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        links = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = stored(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "smallest-neighbours")
    joined = links.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return moved.filter("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every linked node."""
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = stored(_star(_star(links, True), False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
