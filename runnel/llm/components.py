"""Connected components of a graph that is too large for one machine.

Rounds of two steps hang every node under smaller neighbours until each
component is a star around its smallest id.  Each step groups edges by node
with a partial minimum first, so a node with very many neighbours is no
burden on one task, and the rounds grow with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import checkpointed


def _hang(edges: DataFrame) -> DataFrame:
    """One round: link each node's larger neighbours, then its smaller ones, to the smallest of them."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    large = large.distinct()
    # Every edge now leads from a larger to a smaller id.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return small.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every id in ``edges`` but the smallest of each.

    ``edges`` has two columns of longs in any order and number; loops and
    repeats do no harm, and rows with nulls are left out.  Returns ``id`` and
    ``component``, the smallest id reachable.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges, before = checkpointed(_hang(edges)), state
