"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from experiment_analytics.llm.text import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of an edge.

    Two steps alternate until nothing changes, about log2 of the nodes times: every node hands
    its larger neighbours, then its smaller ones, to the smallest node it knows. Edges never
    become more than there were, and no node's neighbours are gathered in one place. Nodes may
    be of any type that sorts. Loops and repeated edges are allowed; without edges the result
    is empty.
    """
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, seen = stored(links, "component-links"), None
    while (now := _fingerprint(links)) != seen:
        seen = now
        links = stored(_to_smallest(_to_smallest(links, upward=True), upward=False), "component-links")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Link each node's larger neighbours (``upward``), or its smaller ones and itself, to the
    smallest of its neighbours and itself."""
    down = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if upward:
        known = down.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = known.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = known.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        smallest = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = (down.join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
                 .unionByName(smallest.select(F.col("node").alias("high"), F.col("least").alias("low"))))
    return moved.where("high > low").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """A row count and a sum of hashes that only equal sets of links share."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
