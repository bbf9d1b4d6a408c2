"""Connected components of an undirected graph with integer node ids.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
set stops changing; it then links every node to the smallest node of its
component, after O(log^2 n) rounds instead of one round per hop of the
longest chain. Each step is a group-by and a join on the node id. The edge
set is checkpointed every round (spark.checkpoint.dir) so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = oriented.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    j = oriented.join(m, "u")
    out = (j.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(j.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and two digests of them: equal for equal edge sets."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.bit_xor(F.xxhash64(h, "v"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `nodes` (column `node`); component = smallest node id in it.

    `edges` has long columns u, v (either direction; self loops ignored).
    """
    e = edges.select(F.col("u").cast("long"), F.col("v").cast("long")).where(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    before, state = None, _state(e)
    while state[0] and state != before:
        e = _small_star(_large_star(e)).checkpoint()
        before, state = state, _state(e)
    link = e.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("c"))
    link = link.groupBy("node").agg(F.min("c").alias("c"))
    return (nodes.select(F.col("node").cast("long")).join(link, "node", "left")
            .select("node", F.coalesce("c", "node").alias("component")))
