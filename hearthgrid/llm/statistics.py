"""Sums of large numeric tables over a whole corpus, and bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.text import broadcast_below, held_out

_CHUNK = 1 << 14
_FAN_IN = 64
#: Labels that may be broadcast; more of them are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


def summed(df: DataFrame, count: Callable[[Iterator[pd.DataFrame]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of the table of `size` numbers that `count` makes from a task's rows.

    Tables are dealt out in chunks and added up in two steps while they stream, so a task holds few
    chunks however many tables there are. Only the sum, whose size is fixed, reaches the driver.
    """
    schema = "chunk int, part int, at binary, value binary"

    def emit(chunk: int, part: int, at: np.ndarray, value: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"chunk": [chunk], "part": [part], "at": [at.astype("<i4").tobytes()], "value": [value.astype("<f8").tobytes()]})

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, part = count(batches), TaskContext.get().partitionId() % _FAN_IN
        for start in range(0, size, _CHUNK):
            some = table[start:start + _CHUNK]
            if len(at := np.flatnonzero(some)):
                yield emit(start // _CHUNK, part, at, some[at])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for chunk, part, at, value in batch.itertuples(index=False):
                into = sums.setdefault((chunk, part), np.zeros(_CHUNK))
                into[np.frombuffer(at, "<i4")] += np.frombuffer(value, "<f8")
        for (chunk, part), total in sums.items():
            at = np.flatnonzero(total)
            yield emit(chunk, part, at, total[at])

    rows = df.mapInPandas(tables, schema).repartition("chunk", "part").mapInPandas(add, schema)
    rows = rows.withColumn("part", F.lit(0)).repartition("chunk").mapInPandas(add, schema)
    out = np.zeros(-(-size // _CHUNK) * _CHUNK)
    for row in rows.toLocalIterator():
        out[row["chunk"] * _CHUNK + np.frombuffer(row["at"], "<i4")] = np.frombuffer(row["value"], "<f8")
    return out[:size]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int | None = None) -> DataFrame:
    """(text, label) of the labelled documents that are not held out, or of at most `rows` of them, chosen by a hash of their ids.

    Documents without an id, or whose label is null, are left out; of several labels of a document one counts.
    """
    order: Column = F.xxhash64("doc_id")
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    chosen = F.broadcast(chosen.orderBy(order, "doc_id").limit(rows)) if rows else broadcast_below(chosen.checkpoint(), BROADCAST_LABELS)
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")
