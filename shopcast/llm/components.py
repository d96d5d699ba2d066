"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the smallest node among its neighbours and itself."""
    both = edges.select(F.inline(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))))
    least = both.groupBy("x").agg(F.min("y").alias("_m"))
    return both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.least("x", "_m").alias("y"))


def _from_greatest(edges: DataFrame) -> DataFrame:
    """Link each node ``x`` and its neighbours ``y``, which are all smaller, to the smallest of these."""
    least = edges.groupBy("x").agg(F.min("y").alias("_m"))
    moved = F.when(F.col("y") == F.col("_m"), F.col("x")).otherwise(F.col("y"))
    return edges.join(least, "x").select(moved.alias("x"), F.col("_m").alias("y"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every node of ``edges`` (columns ``x`` and ``y``).

    The two steps alternate until no edge changes, which takes a number of
    rounds that grows with the logarithm of the graph's diameter. A step turns
    each edge into one other, so their number stays the same and repeated ones
    need no removal on the way. Each round's edges are checkpointed; only their
    count and checksum reach the driver. Loops and repeated edges are harmless;
    no edges give no rows.
    """
    now, before = edges.select("x", "y").where("x != y"), None
    while True:
        now = _from_greatest(_to_smallest(now)).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.explode(F.array("x", "y")).alias("id"), F.col("y").alias("component")).distinct()
