"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node of its component.

    Each round hangs every node under its smallest neighbour, follows the links to the roots and shrinks
    the graph to edges between roots, so a few rounds do, whatever the degrees.
    """
    edges = saved(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = saved(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("up")), "components")
        while True:
            above = up.select(F.col("a").alias("_a"), F.col("up").alias("_up"))
            jumped = saved(up.join(above, F.col("up") == F.col("_a")).select(
                "a", F.col("_up").alias("up"), (F.col("up") != F.col("_up")).alias("moved")), "components")
            up = jumped.select("a", "up")
            if jumped.filter("moved").isEmpty():
                break
        roots = up.select(F.col("a").alias("_a"), F.col("up").alias("_up"))
        if labels is None:
            labels = up.select(F.col("a").alias("node"), F.col("up").alias("component"))
        else:
            labels = saved(labels.join(roots, F.col("component") == F.col("_a"), "left").select(
                "node", F.coalesce("_up", "component").alias("component")), "components")
        edges = saved(edges.join(roots, F.col("a") == F.col("_a")).select(F.col("_up").alias("a"), "b")
                      .join(roots, F.col("b") == F.col("_a")).select("a", F.col("_up").alias("b"))
                      .filter("a <> b").distinct(), "components")
    return labels if labels is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
