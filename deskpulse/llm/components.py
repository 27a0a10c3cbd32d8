"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of edges (a, b); root is the smallest node reachable.

    Nodes are of any orderable type. Edges with a null end and loops are
    ignored, repeated edges count once; no edges give no rows. Each pass links
    the neighbours of a node to the smallest of them, first those above the
    node, then those below it, until only stars around the roots remain. A
    pass sees each node's smallest neighbour through a partial minimum, so no
    task gathers the neighbours of a hub.
    """
    a, b = F.col("a"), F.col("b")
    current = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = current.unionByName(current.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        above = stored(above, "links")
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        current = stored(below.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        # The sum is over 96-bit-safe decimals, as hashes of many edges overflow a long.
        now = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        if now == before:
            break
        before = now
    return current.select(a.alias("node"), b.alias("root")).unionByName(
        current.select(b.alias("node"), b.alias("root")).distinct()
    )
