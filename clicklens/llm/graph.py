"""Connected components of an undirected graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.stored import stored


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of every node to the smallest of them and the node itself."""
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = around.join(lowest, "u")
    if larger_only:
        out = linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(lowest.select("u", "m"))
    return out.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for the edges ``a``, ``b``.

    Alternates two local steps until nothing changes: hang a node's larger
    neighbours on the smallest one, then its smaller neighbours. The number of
    rounds grows with the logarithm of the component size, and no group is
    gathered in one task. Nodes that are their own component are left out.
    """
    current, before = stored(edges.select("a", "b").filter("a <> b").distinct()), None
    while True:
        current = stored(_toward_minimum(_toward_minimum(current, True), False))
        now = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
