"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendledger.llm.tables import Steps


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """``node`` and ``component``, the least node that can be reached, for every node in ``links`` (``a``, ``b``).

    Each round attaches every node's larger neighbours to its least neighbour,
    then every node's smaller neighbours likewise, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is no bottleneck: its least neighbour is a partial
    aggregate, and Spark splits its rows in the join.
    """
    edges = steps.step(
        links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links-0")
    done, turn = False, 0
    while not done:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach(both, F.col("v") > F.col("u"), steps, f"least-large-{turn}")
        small = _attach(large, F.lit(True), steps, f"least-small-{turn}")
        after = steps.step(small, f"links-{turn}")
        done = edges.exceptAll(after).isEmpty() and after.exceptAll(edges).isEmpty()
        edges = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _attach(edges: DataFrame, moved: F.Column, steps: Steps, name: str) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` for which ``moved`` holds, and ``u``, to the least of them all."""
    least = steps.step(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), name)
    linked = edges.filter(moved).join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return linked.unionByName(least.select("u", F.col("low").alias("v"))).filter("u != v").distinct()
