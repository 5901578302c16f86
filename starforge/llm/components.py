"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import tables


def _toward_least(edges: DataFrame) -> DataFrame:
    """Link the neighbours of every node, and the node itself, to the least of them."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(edges.select(F.col("b"), F.col("a")))
    least = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
    linked = both.join(least, "node")
    moved = linked.select(F.col("other").alias("a"), F.col("root").alias("b")).unionAll(least.select("node", "root"))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``) the least node it is connected with, as ``node`` and ``root``.

    Each round hooks neighbourhoods onto their least node, so paths shorten by
    about half; every node of a finished component points at its root.  Rounds
    are written out, and only a count and a checksum reach the driver.
    """
    now = tables.stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, state(now)
    while before != after:
        now = tables.stored(_toward_least(now), "links")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(now.select("b", "b").distinct())
