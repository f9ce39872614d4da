"""Connected components of a graph that no task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.common import saved


def _starred(edges: DataFrame) -> DataFrame:
    """Each node's neighbours, and itself, linked to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all linked nodes.

    ``edges`` holds pairs ``node`` and ``other`` in either direction; loops and
    nulls are ignored.  Alternates between linking each node's larger and its
    smaller neighbours to the smallest one, until every component is a star.
    Only minima are gathered by node, so a node may have any number of links.
    """
    pair = [F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")]
    edges = saved(edges.where("node <> other").select(*pair).distinct(), "component-links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        larger = _starred(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        smaller = _starred(larger)
        edges = saved(
            smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node <> other").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")), F.lit(0))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
