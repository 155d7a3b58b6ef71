"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import stored


def _towards_smallest(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each node, and the ``b`` of each of its ``rows``, to the smallest ``b`` that ``edges`` has for the node."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = rows.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest.select("a", F.col("root").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: ``node, root``, for nodes other than the root itself.

    ``edges`` has the columns ``a`` and ``b`` of one type; nulls, repeats, loops and either direction are allowed.
    Star contraction: every node hands its larger neighbours, then its smaller ones, to its smallest neighbour, until
    only stars are left. The rounds grow with the logarithm of the number of nodes, a node with very many
    neighbours is only ever joined with its one smallest neighbour, and each round is stored on shared storage.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(pairs.where("a > b").distinct(), "edges")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not mark[0] or tuple(mark) == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(mark)
        # Large step: larger neighbours of a node move to the smallest of the node and all its neighbours.
        both = current.union(current.select("b", "a"))
        closed = both.select("a", F.least("a", "b").alias("b"))
        large = _towards_smallest(closed, both.where("b > a"))
        # Small step: smaller neighbours of a node, and the node itself, move to the smallest of them.
        current = stored(_towards_smallest(large, large), "edges")
