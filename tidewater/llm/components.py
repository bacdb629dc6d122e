"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def _linked_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and all its neighbours to the smallest of them."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    around = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return around.union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component is named by its smallest node.

    Each round links a node and its neighbours to the smallest of them, which keeps
    the components and shortens every path, until each node is linked to the
    smallest node of its component alone.  Minima are combined before the shuffle,
    so a node with very many neighbours stays cheap.  Each round is cut off by a
    reliable checkpoint.  Edges with a null end or equal ends are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, edges = state, _linked_to_smallest(edges).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
