"""Connected components of large graphs by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costwise.session import freeze


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or other) neighbours to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select("a", F.col("m").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least ``component`` node reachable from it, for edges ``a``, ``b``.

    Every round replaces edges by shorter ones without changing what is
    connected, until all point to the least node; rounds grow with the
    logarithm of the longest chain.  Each is written to the shared folder, so
    lost executors repeat one round at most.  Nodes without an edge to another
    aren't listed; repeated edges and loops change nothing.
    """
    links = edges.select("a", "b").where("a <> b").distinct()
    state = None
    while True:
        links = freeze(_star(_star(links, large=True), large=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
