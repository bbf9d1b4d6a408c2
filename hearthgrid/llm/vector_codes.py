"""Vector compression: each part of a vector is replaced by the number of its nearest entry in a codebook.

Vectors are cut into equal consecutive parts, and each part position has a codebook of its own. Codebooks start with the
vectors of the smallest ids and are refined in rounds: every part of the table is assigned to its nearest entry, which then becomes the mean of
its parts. All numbers are integers, so the result doesn't depend on how Spark deals the rows.

Nearest entries come from a tree over each codebook (`neighbour_tree`). A task adds up its own rows, so a round shuffles
one sum per task and component, and the driver sees the codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.neighbour_tree import Tree
from hearthgrid.llm.text import broadcast_below
from hearthgrid.llm.vectors import whole_vectors

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Labels whose error sums may be broadcast; more are joined by a shuffle.
BROADCAST_LABELS = 100_000


def _parts(vectors: pd.Series, parts: int) -> np.ndarray:
    """(part, row, component)"""
    x = np.stack(vectors.to_numpy()).astype(np.int64)
    return x.reshape(len(x), parts, -1).transpose(1, 0, 2)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that no part is nearest to stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, total = [Tree(b) for b in books], np.zeros((parts, entries, width + 1), np.int64)
        for batch in filter(len, batches):
            for into, tree, x in zip(total, trees, _parts(batch["v"], parts), strict=True):
                np.add.at(into, tree.nearest(x)[0], np.column_stack((x, np.ones(len(x), np.int64))))
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "total": total.ravel()[place]})

    sums = rows.select("v").mapInPandas(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[sums["place"]] = sums["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """(part, entry, component) for rows (vec_id, v); all zero dimensions if there is no row."""
    first = rows.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    if len(first["v"].iloc[0]) % parts:
        raise ValueError(f"vectors of {len(first['v'].iloc[0])} components can't be cut into {parts} equal parts")
    books = _parts(first["v"], parts)
    for _ in range(rounds):
        books = _refined(rows, books)
    return books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimals, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, label, code, error, label_error and codebooks_sha256 per usable row of `vectors` (vec_id, embedding, label).

    `code` has the entry of each part as two hex digits, `error` the squared distance to those entries, and `label_error`
    the errors' sum over all rows of the label, null being one. Vectors that are null or hold a component that is null or not finite are left
    out; an empty table gives no rows. Repeated rows count and are returned each. All usable vectors must have one length. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit in two hex digits")
    rows = whole_vectors(vectors)
    books = codebooks(rows, parts, entries, rounds)

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [Tree(b) for b in books]
        for batch in filter(len, batches):
            number, square = zip(*(t.nearest(x) for t, x in zip(trees, _parts(batch, parts), strict=True)), strict=True)
            codes = np.stack(number, axis=1).astype(np.uint8)
            yield pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(square)})

    coded = rows.select("vec_id", "label", encode("v").alias("c")).select("vec_id", "label", "c.*").checkpoint()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    found = coded.join(broadcast_below(errors, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "label", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
