"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

A fingerprint's bit is set if more than half of the text's word shingles have it set in
their hash. Two fingerprints with at most r differing bits agree in at least three of r + 3
blocks of bits. So fingerprints meet in a shard for the values of any three blocks, and every link is
found in some shard. With r = 3, a shard's fingerprints have about 32 bits in common, which keeps
shards small however large the corpus is. Each shard's fingerprints form a BK-tree, whose children are keyed
by their Hamming distance to the parent; a search follows only edges within the radius
of its own distance. Trees travel with their shard by shuffle instead of broadcast, since a
corpus's fingerprints have no size bound.

Documents with equal fingerprints are one node from the start, and a shard reports a
spanning forest of its links instead of all pairs. Shards above `SHARD_SIZE` are cut into
parts that meet in pairs, so no task holds more than two parts of one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.text import row_key
from hearthgrid.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_SIZE = 2048
SHARED_BLOCKS = 3
SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned integer; 0 for null or a text without words."""
    words = (text or "").encode().lower().split()  # on bytes both are ASCII only
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size])) if len(words) > size else np.zeros(1, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1:] - 1).tolist(), strict=True)]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        some = np.array(hashes[k:k + 4096], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint's 64 bits as a signed long."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return run(text)


def forest(values: list[int], radius: int) -> list[int]:
    """For each value the smallest-numbered position it is linked with, directly or by others; links differ in at most `radius` bits."""
    parent = list(range(len(values)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    root: tuple[int, int, dict] | None = None
    for i, value in enumerate(values):
        if root is None:
            root = (value, i, {})
            continue
        todo = [root]
        while todo:  # search
            other, j, children = todo.pop()
            far = (value ^ other).bit_count()
            if far <= radius:
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
            if children:
                todo += [children[d] for d in range(max(far - radius, 0), far + radius + 1) if d in children]
        node = root
        while True:  # insert
            far = (value ^ node[0]).bit_count()
            if far not in node[2]:
                node[2][far] = (value, i, {})
                break
            node = node[2][far]
    return [top(i) for i in range(len(values))]


def _masks(max_bits: int) -> list[int]:
    """The bits of each choice of `SHARED_BLOCKS` blocks, as signed 64-bit integers."""
    blocks = max_bits + SHARED_BLOCKS
    edges = [64 * b // blocks for b in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(bits, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _shards(prints: DataFrame, max_bits: int, size: int) -> DataFrame:
    """(shard, print): each distinct fingerprint in the shard of each choice of its blocks, large shards as pairs of their parts."""
    shards = [F.struct(F.lit(k).alias("choice"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("value")) for k, m in enumerate(_masks(max_bits))]
    rows = prints.select("print", F.explode(F.array(*shards)).alias("shard"))
    large = (rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
             .select("shard", F.ceil(F.col("n") / size).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1))).cast("int")
    return (rows.join(large, "shard", "left").withColumn("own", own)
            .select("print", "shard", "own", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
            .select("print", F.struct("shard", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("shard")))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """(u, v): links that connect all distinct fingerprints (column `print`) at most `max_bits` apart, directly or through others."""
    @F.pandas_udf("array<long>")
    def roots(shards: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(s)[forest([x & 0xFFFFFFFFFFFFFFFF for x in s.tolist()], max_bits)] for s in shards])

    met = _shards(prints, max_bits, shard_size).groupBy("shard").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return (met.select("prints", roots("prints").alias("roots")).select(F.explode(F.arrays_zip("prints", "roots")).alias("link"))
            .select(F.col("link.prints").alias("u"), F.col("link.roots").alias("v")).where("u != v"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, doc_id, print, component_id, first) per row of `docs` (doc_id, text).

    component_id is the smallest doc_id among all documents that links reach; it is null only if none of
    them has an id. `first` is the row key of the one document that stands for the group (see
    `text.row_key`). Texts without words have fingerprint 0 and are linked like others.
    """
    prints = docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").alias("doc_id"), fingerprint("text", shingle_words).alias("print")).checkpoint()
    distinct = (prints.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first"))).checkpoint()
    groups = connected_components(distinct.select(F.col("print").alias("node")), near_links(distinct.select("print"), max_bits))
    named = distinct.join(groups, distinct["print"] == groups["node"]).select("print", "component", "first")
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = named.select("print", "component").join(firsts, "component").select("print", "first")
    return prints.join(groups, "print").select("key", "doc_id", "print", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("first"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of `docs`, all columns, of which one per group of near-duplicates stays."""
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where(F.col("key") == F.col("first")).groupBy("key").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key")).join(kept, "key")
    repeated = rows.where(F.col("copies") > 1).groupBy("key").agg(F.first("row").alias("row"))  # the same row several times
    return rows.where(F.col("copies") == 1).select("row.*").unionByName(repeated.select("row.*"))
