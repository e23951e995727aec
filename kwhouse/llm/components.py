"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kwhouse.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node in ``edges`` (``a``, ``b``): ``node`` and
    ``component``, the same for all nodes that edges join.

    Each round points every node at its smallest neighbour, follows those
    pointers to their roots and replaces the nodes by the roots.  That at
    least halves the nodes with edges left, whatever the graph's shape.  All
    steps are joins and partially aggregated minima; no neighbour lists are
    gathered.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct())
    both = edges.union(edges.select("b", "a"))
    labels = None
    while not edges.isEmpty():
        roots = _roots(both)
        if labels is None:
            labels = roots
        else:
            moved = labels.alias("l").join(roots.alias("r"), F.col("l.root") == F.col("r.node"), "left")
            labels = materialize(moved.select("l.node", F.coalesce("r.root", "l.root").alias("root")))
        of_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        edges = materialize(
            edges.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct()
        )
        both = edges.union(edges.select("b", "a"))
    if labels is None:
        labels = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels.withColumnRenamed("root", "component")


def _roots(both: DataFrame) -> DataFrame:
    """Each node's root when every node points at its smallest neighbour, or
    at itself if that is smaller."""
    pointers = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        .select("node", F.least("node", "root").alias("root"))
    )
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = materialize(pointers.join(onward, "root").select("node", "root", "next"))
        pointers = jumped.select("node", F.col("next").alias("root"))
        if jumped.where("next <> root").isEmpty():
            return pointers
