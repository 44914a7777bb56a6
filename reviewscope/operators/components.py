"""Connected components of a table of links, whatever the type of the linked values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.ordering import materialize


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) upwards until every node points at its root. Parents are smaller than
    their nodes, so there are no cycles; each step doubles the distance covered."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("__next"))
        jumped = materialize(parents.join(above, "parent").select("node", F.col("__next").alias("parent"),
                                                                  (F.col("__next") != F.col("parent")).alias("__moved")))
        parents = jumped.select("node", "parent")
        if jumped.where("__moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every value in ``links`` (columns a, b); component is the smallest value
    that a chain of links reaches. Rows with a null are no links.

    Each round hangs every node below its smallest neighbour, then merges each tree into its root.
    That at least halves the nodes left, so long chains take few rounds, and no task ever holds a
    whole component.
    """
    links = links.where("a is not null and b is not null")
    edges = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    found = None
    while not edges.isEmpty():
        roots = _to_roots(materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent"))))
        if found is None:
            found = roots.withColumnRenamed("parent", "component")
        else:
            above = roots.select(F.col("node").alias("component"), "parent")
            found = materialize(found.join(above, "component", "left").select("node", F.coalesce("parent", "component").alias("component")))
        edges = materialize(edges.join(roots.select(F.col("node").alias("a"), F.col("parent").alias("__a")), "a")
                            .join(roots.select(F.col("node").alias("b"), F.col("parent").alias("__b")), "b")
                            .where("__a <> __b").select(F.col("__a").alias("a"), F.col("__b").alias("b")).distinct())
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
