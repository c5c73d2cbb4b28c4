"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.staging import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b`` of one type).

    Each pass hangs every node below the smallest of itself and its neighbours and
    then contracts the graph to those parents, so at least half of the nodes go and
    a few passes suffice.  A component is named by one of its nodes.
    """
    both = edges.filter("a <> b").select("a", "b")
    left = stored(both.union(both.select("b", "a")).distinct(), "edges")
    parents = []
    while not left.isEmpty():
        parent = stored(left.groupBy("a").agg(F.min("b").alias("least"))
                        .select(F.col("a").alias("node"), F.least("a", "least").alias("parent")), "parents")
        parents.append(parent)
        left = stored(left.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("x")), "a")
                      .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("y")), "b")
                      .filter("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    if not parents:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = parents.pop().withColumnRenamed("parent", "component")
    while parents:
        above = found.withColumnsRenamed({"node": "parent", "component": "top"})
        found = parents.pop().join(above, "parent", "left").select("node", F.coalesce("top", "parent").alias("component"))
    return found
