"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakefold.llm.tables import stored


def _hang_on_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    ``larger``: only neighbours that are larger than the node move; else only
    smaller ones, and the node with them. Nodes with very many links are summed
    up before the shuffle, and the join's shuffles can be split.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        moved = both.where("b > a").join(stored(least, "least-neighbours"), "a").select("b", "to")
    else:
        least = stored(edges.groupBy("a").agg(F.min("b").alias("to")), "least-neighbours")
        moved = edges.join(least, "a").select("b", "to").unionByName(
            least.select(F.col("a").alias("b"), "to"))
    return moved.where("b > to").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of all linked nodes.

    ``links`` has two id columns of type long, in any order and with repeats.
    Nodes that are the smallest of their component have no row. Each step is
    written to the shared folder, and the number of steps grows with the
    logarithm of the graph's size.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now
        edges = stored(_hang_on_smallest(edges, larger=True), "links")
        edges = stored(_hang_on_smallest(edges, larger=False), "links")
