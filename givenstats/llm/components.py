"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givenstats.scratch import staged


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``larger_only``, only neighbours larger than the node move; else the node
    and its smaller neighbours do.
    """
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    smallest = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    moved = around.join(smallest, "a")
    if larger_only:
        moved = moved.filter("b > a").select("b", "least")
    else:
        moved = moved.select("b", "least").union(smallest.select("a", "least"))
    return moved.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """``id`` and ``smallest``: the smallest id that links lead to, for every id that has a smaller one.

    ``pairs`` holds links ``a``, ``b`` in either direction. Each round ties the
    neighbours of a node to their smallest, which turns every component into a star
    around its smallest id in few rounds; edges are only ever counted on the driver.
    """
    edges = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
        state = now
        edges = staged(_towards_smallest(_towards_smallest(edges, True), False), "links")
