"""Embedding near-duplicates: links between vectors of high cosine similarity, found on a robust-pruned flat graph.

1. Equal vectors become one node. Cluster centres are fitted on a bounded sample; every node joins its nearest
   cluster and the next few that are nearly as near, so the shards overlap and close vectors meet. How many
   a node joins doesn't grow with the number of clusters, so what moves is in proportion to the vectors.
2. The task that holds a shard builds a robust-pruned graph of its nodes.
3. There every node of the shard searches the graph, from the shard's medoid and its own place, over the whole range of
   the threshold. Links are verified in double precision and counted in one shard only.
4. An audit compares a sample of nodes with all others by brute force. If too few of their links were found,
   the shards overlap more and the search is repeated with a wider beam.

Links never leave a task as pairs: it reports each node's number of links and a spanning forest. Clusters above
`SHARD_SIZE` are cut into parts; each part has a graph, which the nodes of all parts search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthgrid.llm import graph
from hearthgrid.llm.text import row_key
from hearthgrid.operators.components import connected_components

MIN_COSINE = 0.95
#: Mean cluster size aimed at, largest part of a cluster, and most clusters.
CLUSTER_SIZE, SHARD_SIZE, MAX_CLUSTERS = 1_000, 8_000, 4_096
#: Vectors that the centres are fitted on, at most, and nodes that the audit compares with all others.
FIT_SAMPLE, AUDIT_SAMPLE = 20_000, 1_000
MIN_RECALL = 0.99
#: Clusters that a node joins at first: those whose centre's cosine is within `MARGIN` of the best, the nearest `OVERLAP` of them.
MARGIN, OVERLAP = 0.12, 6


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _units(vectors: pd.Series) -> pd.Series:
    """Vectors of length 1; null for those that have no direction."""
    out = []
    for v in vectors:
        x = np.zeros(0) if v is None else np.asarray(v, float)  # a null component becomes NaN
        largest = np.abs(x).max(initial=0)
        x = x / largest if 0 < largest < np.inf else None
        out.append(None if x is None else x / np.linalg.norm(x))
    return pd.Series(out, dtype=object)


def _nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vec_id, node) of every vector, node null for those without a direction; (node, copies, first, unit) of distinct ones."""
    rows = vectors.select(F.col("vec_id").alias("vec_id"), _units(F.col("embedding").cast("array<double>")).alias("unit"))
    rows = rows.select("vec_id", "unit", F.when(F.col("unit").isNotNull(), row_key("unit")["a"]).alias("node"))
    distinct = (rows.where(F.col("node").isNotNull()).groupBy("node")
                .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.first("unit").alias("unit")))
    return rows.select("vec_id", "node"), distinct


def _centres(nodes: DataFrame, count: int) -> dict[int, np.ndarray]:
    """Cluster centres by number of dimensions, from spherical k-means on a sample."""
    sample = nodes.select("node", "unit").orderBy("node").limit(FIT_SAMPLE).toPandas()["unit"]
    out, k = {d: None for d in nodes.select(F.size("unit").alias("d")).distinct().toPandas()["d"].tolist()}, min(MAX_CLUSTERS, -(-count // CLUSTER_SIZE))
    for d in out:
        x = np.array([u for u in sample if len(u) == d]).reshape(-1, d)
        centres = x[:k] if len(x) else np.ones((1, d)) / d ** 0.5
        for _ in range(10 * (len(x) > k)):
            sums = np.zeros_like(centres)
            np.add.at(sums, np.argmax(x @ centres.T, axis=1), x)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
        out[d] = centres
    return out


def _members(nodes: DataFrame, centres: dict[int, np.ndarray], margin: float, overlap: int) -> DataFrame:
    """Adds the sorted clusters of each node: the nearest `overlap` of those whose centre's cosine is within the margin of the best."""
    first = dict(zip(centres, np.cumsum([0, *[len(c) for c in centres.values()]]).tolist(), strict=False))

    @F.pandas_udf("array<int>")
    def clusters(units: pd.Series) -> pd.Series:
        out = []
        for u in units:
            cosine = centres[len(u)] @ u
            near = np.flatnonzero(cosine >= cosine.max() - margin)
            if len(near) > overlap:
                near = np.sort(near[np.argpartition(-cosine[near], overlap)[:overlap]])
            out.append((first[len(u)] + near).astype(np.int32))
        return pd.Series(out, dtype=object)

    return nodes.select("node", "copies", "unit", clusters("unit").alias("clusters"))


def _parts(members: DataFrame, size: int) -> DataFrame:
    """One row per node and cluster, with the node's own part of the cluster and the number of parts."""
    rows = members.withColumn("cluster", F.explode("clusters"))
    large = (rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
             .select("cluster", F.ceil(F.col("n") / size).cast("int").alias("parts")))
    rows = rows.join(large, "cluster", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))


def _searched(shards: DataFrame, min_cosine: float, beam: int) -> DataFrame:
    """(node, links, root): links counted in this shard, and a node that stands for those linked with it here."""
    def find(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        asking = np.flatnonzero(shard["asks"])
        ids, x = shard["node"].to_numpy(), np.stack(shard["unit"])
        base = np.flatnonzero(shard["indexed"])
        if not len(base) or not len(asking):
            return pd.DataFrame({"node": ids[:0], "links": ids[:0], "root": ids[:0]})
        lower = [[c for c in clusters if c < key[0]] for clusters in shard["clusters"]]
        column = {c: k for k, c in enumerate(sorted(set().union(*lower)))}
        shared = np.zeros((len(shard), len(column)), bool)
        for k, clusters in enumerate(lower):
            shared[k, [column[c] for c in clusters]] = True
        copies, place = shard["copies"].to_numpy(), {int(b): k for k, b in enumerate(base)}
        group, links, y = np.arange(len(shard)), [], x[base]
        edges, start = graph.build(y), graph.medoid(y)

        for q in asking.tolist():
            entries = [start, place[q]] if q in place else [start]
            found = base[graph.search(x[q], y, edges, entries, min_cosine, beam)]
            found = found[found != q]
            links.append(int(copies[found[~(shared[found] & shared[q]).any(1)]].sum()))
            if (group[found] != group[q]).any():
                met = np.unique(group[np.append(found, q)])
                group[np.isin(group, met)] = met[0]
        roots = pd.DataFrame({"node": ids, "links": 0, "root": ids[group]})
        roots.loc[asking, "links"] = links
        return roots

    own, other = F.col("own"), F.col("other")
    role = lambda a, b, indexed, asks: F.struct(a.alias("a"), b.alias("b"), F.lit(indexed).alias("indexed"), F.lit(asks).alias("asks"))
    roles = F.when(own == other, F.array(role(own, own, True, True))).otherwise(F.array(role(own, other, True, False), role(other, own, False, True)))
    rows = (shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("role", F.explode(roles)).select("cluster", "role.*", "node", "copies", "unit", "clusters"))
    return rows.groupBy("cluster", "a", "b").applyInPandas(find, "node long, links long, root long")


def _audit(nodes: DataFrame, links: DataFrame, min_cosine: float) -> float:
    """The share of a sample's links to all nodes that the search has found, over all links or as the mean per node, whichever is lower."""
    sample = nodes.select("node", "unit").orderBy(F.xxhash64("node")).limit(AUDIT_SAMPLE).toPandas()
    ids, units = sample["node"].to_numpy(), sample["unit"].tolist()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            size = batch["unit"].map(len)
            for d in size.unique():
                some, asked = batch[size == d], [k for k, u in enumerate(units) if len(u) == d]
                if asked:
                    near = np.stack([units[k] for k in asked]) @ np.stack(some["unit"]).T >= min_cosine
                    near &= ids[asked][:, None] != some["node"].to_numpy()
                    total[asked] += near @ some["copies"].to_numpy()
        yield pd.DataFrame({"node": ids, "there": total})

    there = nodes.select("node", "copies", "unit").mapInPandas(compare, "node long, there long").groupBy("node").agg(F.sum("there").alias("there"))
    both = F.least("there", "links")
    total, found, each = there.join(links, "node").where("there > 0").agg(F.sum("there"), F.sum(both), F.avg(both / F.col("there"))).first()
    return min(found / total, each) if total else 1.0


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_size: int = SHARD_SIZE) -> DataFrame:
    """vec_id, n_links, component_id and kept per row of `vectors` (vec_id, embedding), and the audit's recall.

    n_links counts the other vectors with a cosine of at least `min_cosine`; component_id is the smallest vec_id that links
    reach, and kept marks the vector that has it. Equal vectors are linked. Vectors that are null, empty or
    zero, or hold nulls or numbers that aren't finite, link with nothing, nor do vectors of different lengths.
    """
    ids, nodes = _nodes(vectors)
    nodes = nodes.checkpoint()
    centres = _centres(nodes, nodes.count())
    margin, overlap, beam, most = MARGIN, OVERLAP, 8, max(map(len, centres.values()), default=0)
    while True:
        shards = _parts(_members(nodes, centres, margin, overlap).checkpoint(), shard_size)
        found = _searched(shards, min_cosine, beam).checkpoint()
        links = found.groupBy("node").agg(F.sum("links").alias("links")).checkpoint()
        recall = _audit(nodes, links, min_cosine)
        if recall >= MIN_RECALL or (margin >= 2 and overlap >= most):  # then every shard holds all nodes
            break
        margin, overlap, beam = 2 * margin, 2 * overlap, 2 * beam
    edges = found.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v"))
    groups = connected_components(nodes.select("node"), edges)
    named = nodes.select("node", "copies", "first").join(groups, "node").join(links, "node")
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(firsts, "component").select("node", (F.col("copies") - 1 + F.col("links")).alias("n_links"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (ids.join(named, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"), F.lit(recall).alias("recall")))
