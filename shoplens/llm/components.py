"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import stored


def _step(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours onto its smallest one: all the larger neighbours, or all the smaller ones and itself."""
    if larger_only:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        moved = near.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        moved = edges.join(least, "a").filter("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionAll(least.select("a", F.col("root").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` to one row per linked node: ``node`` and ``root``, the smallest node it is connected with.

    Large-star and small-star steps alternate until nothing changes. Each step is an aggregation and
    a join, and no step has more links than the one before it by more than the nodes. Links
    with a null end, or from a node to itself, count for nothing.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(ordered, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = stored(_step(_step(edges, True), False), "links")
