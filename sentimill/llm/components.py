"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.storage import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node's component by the least node in it.

    ``edges`` has the columns ``a`` and ``b`` (long). Returns ``node`` and
    ``component`` for every node that has an edge to another one.

    Every round points each node at its least neighbour and merges it into
    that one, so edges within a component vanish and the table shrinks fast.
    The pointers of the rounds are then followed from the last to the first.
    Only per-node minima are gathered, so a node with any number of edges is
    no burden to one task.
    """
    edges = settle(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter("a < b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        parents = settle(both.groupBy(F.col("e.a").alias("node"))
                         .agg(F.least(F.min("e.b"), F.col("node")).alias("parent")), "parents")
        rounds.append(parents)
        moved = parents.filter("parent < node")
        for end in ("a", "b"):
            edges = (edges.join(moved.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        edges = settle(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .filter("a < b").distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("parent", "component")
    while rounds:
        later = found.select(F.col("node").alias("parent"), "component")
        found = (rounds.pop().join(later, "parent", "left")
                 .select("node", F.coalesce("component", "parent").alias("component")))
    return found
