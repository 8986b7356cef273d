"""Connected components of large graphs by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import materialize


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link nodes to the smallest node around each (a > b in every edge).

    Upwards, every node hands its larger neighbours to its smallest one; else its
    smaller neighbours and itself.  The smallest is found by a partial aggregate
    and joined back, so a node with very many neighbours burdens no single task.
    """
    if upwards:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    met = edges.join(least, edges["a"] == least["node"])
    if upwards:
        linked = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = met.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component
    is named by its smallest node.  Isolated nodes have no edge and no row."""
    state = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = materialize(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, edges.agg(*state).first()
    while now != before:
        edges = materialize(_to_smallest(_to_smallest(edges, True), False), "edges")
        before, now = now, edges.agg(*state).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
