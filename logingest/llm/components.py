"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge to another one with the smallest
    node of its component.

    `edges` has columns a and b of one orderable type; nulls, loops, repeated
    and reversed edges are allowed. Each round replaces every node by its
    smallest neighbour, if that is smaller, and drops edges that became loops,
    so the graph shrinks until nothing is left. The replacements are then
    followed from the last round back to the first. Returns node, component.
    """
    work = Workspace(edges.sparkSession, "components")
    kind = edges.schema["a"].dataType
    rest = work.store(_undirected(edges.select("a", "b")))
    rounds: list[DataFrame] = []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = work.store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
                             .select("node", F.least("node", "parent").alias("parent")))
        rounds.append(nearest)
        rest = work.store(_undirected(
            rest.join(nearest.select(F.col("node").alias("a"), F.col("parent").alias("new_a")), "a")
            .join(nearest.select(F.col("node").alias("b"), F.col("parent").alias("new_b")), "b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))))
    if not rounds:
        work.clear()
        return edges.sparkSession.createDataFrame([], f"node {kind.simpleString()}, component {kind.simpleString()}")
    labels = rounds[-1].withColumnRenamed("parent", "component")
    for earlier in reversed(rounds[:-1]):
        later = labels.select(F.col("node").alias("parent"), "component")
        labels = earlier.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    result = Workspace(edges.sparkSession, "component-labels").store(labels)
    work.clear()
    return result


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
