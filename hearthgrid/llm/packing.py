"""Packing of documents into training sequences of one length, with next to no padding.

A document's ids are followed by an end id and cut at the sequence length; full pieces
are sequences of their own. The rests are gathered into groups that fill a fixed number of windows exactly. Multiway
differencing deals a group's pieces to its windows so that their sums are nearly
equal, and the few ids by which a window exceeds its capacity are cut off and moved to
windows with room. More ids than the windows hold raise the number of windows. What a task has left at its end fills
windows whose lengths are powers of two, which need no padding.

Packing is one pass without a shuffle: each task packs the documents of its input
partition and holds one group at a time. A task that runs again packs alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hearthgrid.llm.differencing import partition
from hearthgrid.llm.tokens import ID_TYPE, encoded

SEQUENCE_LENGTH = 1024
GROUP_WINDOWS = 64

#: (document, start in the document, length)
Piece = tuple[object, int, int]


def _cut(pieces: list[Piece], room: int) -> tuple[list[Piece], list[Piece]]:
    """The first pieces up to `room` ids, cutting the piece at the edge, and the others."""
    for k, (doc, start, length) in enumerate(pieces):
        if length >= room:
            rest = [(doc, start + room, length - room)] if length > room else []
            return [*pieces[:k], *([(doc, start, room)] if room else [])], rest + pieces[k + 1:]
        room -= length
    return pieces, []


def balanced(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Deals pieces to as few windows as hold them; only ids above a window's capacity move to another one."""
    total = sum(p[2] for p in pieces)
    windows = [[pieces[i] for i in part] for part in partition([p[2] for p in pieces], -(-total // capacity))]
    kept, over = [], []
    for window in windows:
        fit, rest = _cut(window, capacity)
        kept.append(fit)
        over += rest
    for window in kept:
        if over and (room := capacity - sum(p[2] for p in window)):
            fit, over = _cut(over, room)
            window += fit
    return kept


def powers(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Windows of descending powers of two that hold all pieces without a gap."""
    while total := sum(p[2] for p in pieces):
        window, pieces = _cut(pieces, 1 << (total.bit_length() - 1))
        yield window


def windows(lengths: Iterable[tuple[object, int]], capacity: int, group: int = GROUP_WINDOWS) -> Iterator[list[Piece]]:
    """Packs (document, length) pairs; holds at most one group of rests."""
    pending, held = [], 0
    for doc, length in lengths:
        full = length - length % capacity
        for start in range(0, full, capacity):
            yield [(doc, start, capacity)]
        if length > full:
            pending.append((doc, full, length - full))
            held += length - full
        if held >= group * capacity:
            some, pending = _cut(pending, group * capacity)
            held -= group * capacity
            yield from balanced(some, capacity)
    some, pending = _cut(pending, held - held % capacity)
    if some:
        yield from balanced(some, capacity)
    yield from powers(pending)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of a document (doc_id, text): sequence_id, offset, doc_id, start, length, doc_tokens, ids.

    `ids` are the piece's ids as little-endian unsigned 32-bit integers; `offset` is its place in
    the sequence, `start` its place in the document, whose ids with the end id number
    doc_tokens. Other columns are ignored. A null or empty text is the end id alone; rows that
    repeat a document are packed each; `tokenizer` is a vocabulary file that every executor can open.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
                           T.StructField("doc_id", kind), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.DataType] = []

        def lengths():
            for batch in batches:
                types[:] = [batch.schema.field(0).type]
                for doc, ids in zip(batch.column(0).to_pylist(), encoded(batch.column(1).to_pylist(), tokenizer, end_id), strict=True):
                    yield (doc, ids), len(ids) // ID_TYPE.itemsize

        first, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for number, window in enumerate(windows(lengths(), length)):
            offset, size = 0, ID_TYPE.itemsize
            for (doc, ids), start, n in window:
                rows.append((first + number, offset, doc, start, n, len(ids) // size, ids[start * size:(start + n) * size]))
                offset += n
            held += offset
            if held >= 1 << 20:
                yield _batch(rows, names, types[0])
                rows, held = [], 0
        if rows:
            yield _batch(rows, names, types[0])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], doc_type: pa.DataType) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), doc_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
