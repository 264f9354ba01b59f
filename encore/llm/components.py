"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (src, dst).

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: each node links its larger neighbours to its smallest
    neighbour, then each node links its smaller neighbours to the smallest.
    Both keep the number of edges bounded and need few passes even on long
    chains. Self links and repeated edges are fine; no edges give no rows.
    """
    edges = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = stored(edges.distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("dst", "src"))
        low = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        edges = both.where("dst > src").join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        edges = edges.distinct()
        low = edges.groupBy("src").agg(F.min("dst").alias("low"))
        linked = edges.join(low, "src")
        edges = linked.select(F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("low").alias("dst"))
        edges = stored(edges.where("src != dst").distinct(), "components")
        state = edges.agg(F.count("*"), F.expr("sum(cast(src as decimal(38,0)) * 3 + dst)"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if state == before:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        before = state
