"""Connected components of a graph whose links lie in a table.

Nodes are numbers; the result names each node's component by its smallest node.
Each round links every node to the smallest node it can see, first among its
larger neighbours and then among its smaller ones, which halves long chains and
leaves stars.  Every round is written to the shared work folder, so a lost
executor costs at most one round.  The minimum per node is aggregated in parts
and saved before it is joined, so that Spark can split the links of a hub over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.work import join_side, saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the least node near it."""
    seen = _both_ways(links) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = saved(seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    joined = join_side(seen, least, ["a"], "inner", 32)
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a long, b long``)."""
    now, state = saved(links.select("a", "b").filter("a != b").distinct(), "links"), None
    while True:
        now = saved(to_least(to_least(now, larger=True), larger=False), "links")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b"), F.col("b")).distinct()
            )
        state = after
