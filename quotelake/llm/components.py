"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose columns are ``a`` and ``b``.

    The component is the smallest node reachable.  Each pass links every
    neighbour of a node to the smallest node of its neighbourhood: first the
    larger neighbours, then the smaller ones.  A chain shortens geometrically,
    and the table never grows past its number of links.  Rows go through
    aggregates with partial sums and joins that Spark can split, so a node with
    very many links does not gather in one task.  Links of a node to itself,
    repeated links and nulls are ignored; no links give an empty table.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _relink(both, larger=True)
        edges = checkpointed(_relink(edges, larger=False))
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each ``a`` to its smallest neighbour.

    The smallest neighbour counts ``a`` itself.  When relinking the smaller
    neighbours, ``edges`` must hold each link once, with ``a`` above ``b``.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    joined = edges.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    linked = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        linked = linked.union(least.select("a", F.col("low").alias("b")))
    return linked.where("a <> b").distinct()
