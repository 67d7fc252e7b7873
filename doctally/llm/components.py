"""Connected components of a link table, as a few distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctally.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """The smallest reachable node for every linked node.

    ``links`` has columns ``a`` and ``b`` of one ordered type; nulls, repeated
    links and links of a node to itself are ignored.  Returns ``node`` and
    ``component``; an empty link table gives no rows.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones.  Links become stars around the smallest
    nodes after about log(n) rounds.  Minima are combined before the shuffle
    and no neighbour list is gathered, so a node may have any number of links.
    """
    edges = space.keep(_downward(links), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = space.keep(_downward(hung), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = space.keep(_downward(hung.union(least)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
