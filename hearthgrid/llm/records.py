"""Token files: length-delimited binary records with an offset index for shuffled reads.

A record is framed as

    payload's length      unsigned 64 bits
    its checksum          unsigned 32 bits
    payload               one document's ids
    its checksum          unsigned 32 bits

in little-endian order. Checksums are CRC-32, rotated by 15 bits and offset by a constant,
so that a checksum of data that itself holds checksums stays meaningful. A payload has a flag byte (the width of an id in
bytes; 128 is added if the document has no id), the document's id as a signed 64-bit
integer, and the token ids. Vocabularies of up to 65,536 ids take two bytes an id.

Records stand in ascending order of documents, over files of bounded size. Each attempt of a task writes files with names of
their own. The manifest, a Parquet table beside them, numbers the files of the tasks that ended, so what a lost executor
leaves behind is never read. The index, another table, says where each record is.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthgrid.llm.tokens import ID_TYPE, encoded, encoder

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<Bq")
NO_ID = 0x80
FILE_BYTES = 1 << 28
BUFFER_BYTES = 1 << 20
MANIFEST = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string())])


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record; `ids` are little-endian unsigned 32-bit integers."""
    if width != ID_TYPE.itemsize:
        ids = np.frombuffer(ids, ID_TYPE).astype(f"<u{width}").tobytes()
    payload = _HEAD.pack(width | NO_ID * (doc_id is None), doc_id or 0) + ids
    length = _LENGTH.pack(len(payload))
    return b"".join((length, _CHECK.pack(masked(length)), payload, _CHECK.pack(masked(payload))))


def parse(stream: io.BufferedIOBase) -> tuple[int | None, bytes, int] | None:
    """(doc_id, ids, size) of the next record, None at the end; raises ValueError if it is damaged."""
    head = stream.read(_LENGTH.size + _CHECK.size)
    if not head:
        return None
    if len(head) < _LENGTH.size + _CHECK.size or masked(head[:_LENGTH.size]) != _CHECK.unpack_from(head, _LENGTH.size)[0]:
        raise ValueError("damaged length of a record")
    length = _LENGTH.unpack_from(head)[0]
    payload, check = stream.read(length), stream.read(_CHECK.size)
    if len(check) < _CHECK.size or masked(payload) != _CHECK.unpack(check)[0]:
        raise ValueError("damaged record")
    flags, doc_id = _HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{flags & ~NO_ID}", offset=_HEAD.size).astype(ID_TYPE).tobytes()
    return None if flags & NO_ID else doc_id, ids, len(head) + length + len(check)


def _saved(frames: Iterator[bytes], folder: str, part: int, file_bytes: int) -> Iterator[dict]:
    """Writes records to files of at most `file_bytes`, or of one record, and gives each complete file's row of the manifest."""
    (files, root), out, row = fs.FileSystem.from_uri(f"{folder}/records"), None, {"part": part, "number": -1}
    for data in frames:
        if out and out.tell() + len(data) > file_bytes:
            out.close()
            yield row
            out = None
        if not out:
            row = {"part": part, "number": row["number"] + 1, "file": f"{part:08d}-{row['number'] + 1:06d}-{uuid4().hex}"}
            out = files.open_output_stream(f"{root}/{row['file']}", compression=None, buffer_size=BUFFER_BYTES)
        out.write(data)
    if out:
        out.close()
        yield row


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, file_bytes: int = FILE_BYTES) -> None:
    """Encodes every document (long doc_id, text) into token files in `folder`/records and indexes them in `folder`/index.

    A null text is empty; documents without an id come first; repeated rows are written each. No
    documents give no records and an empty index. `tokenizer` is a vocabulary file that every executor can open,
    and `folder` a new one that all of them reach.
    """
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if encoder(tokenizer)._tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        first = next(batches, None)
        if first is None or not first.num_rows:
            return

        def frames() -> Iterator[bytes]:
            for batch in chain([first], batches):
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch["text"].to_pylist(), tokenizer, end_id), strict=True):
                    yield frame(doc_id, ids, width)

        yield pa.RecordBatch.from_pylist(list(_saved(frames(), folder, first["part"][0].as_py(), file_bytes)), MANIFEST)

    location, root = fs.FileSystem.from_uri(f"{folder}/records")
    location.create_dir(root)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (rows.select(F.spark_partition_id().alias("part"), "doc_id", "text")
     .mapInArrow(save, "part int, number int, file string").write.parquet(f"{folder}/manifest"))
    _index(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def _index(spark: SparkSession, folder: str) -> DataFrame:
    """Reads all files back and checks every record."""
    names = ["position", "size", "doc_id", "before", "n_tokens", "ids_crc32"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(f"{folder}/records")
        for place in (p for batch in batches for p in batch.to_dict("records")):
            with files.open_input_stream(f"{root}/{place['file']}", compression=None) as raw:
                stream, rows, at, before = io.BufferedReader(raw, BUFFER_BYTES), [], 0, 0
                while found := parse(stream):
                    doc_id, ids, size = found
                    rows.append((at, size, doc_id, before, len(ids) // ID_TYPE.itemsize, zlib.crc32(ids)))
                    at, before = at + size, before + len(ids) // ID_TYPE.itemsize
                    if len(rows) == 50_000:
                        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"}).assign(**place)
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"}).assign(**place)

    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = "part int, number int, file string, position long, size long, doc_id long, before long, n_tokens long, ids_crc32 long"
    return manifest.repartition(max(1, manifest.count())).mapInPandas(scan, schema)


def index(spark: SparkSession, folder: str) -> DataFrame:
    """file, position, size, doc_id, start, n_tokens, ids_crc32 of each record; `start` counts the ids of all records before it."""
    rows = spark.read.parquet(f"{folder}/index")
    files = rows.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))  # a row per file: one task can order them
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    return (rows.join(files, ["part", "number"])
            .select("file", "position", "size", "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def read(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """(doc_id, ids) of the records that rows of the index name, such as a random batch; only their bytes are read."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(f"{folder}/records")
        for batch in batches:
            for name, places in batch.groupby("file"):
                with files.open_input_file(f"{root}/{name}") as data:
                    for at, size in zip(places["position"].tolist(), places["size"].tolist(), strict=True):
                        doc_id, ids, _ = parse(io.BytesIO(data.read_at(size, at)))
                        yield pd.DataFrame({"doc_id": pd.array([doc_id], "Int64"), "ids": [ids]})

    return wanted.select("file", "position", "size").repartition("file").mapInPandas(pick, "doc_id long, ids binary")


def new_folder(spark: SparkSession, kind: str = "tokens") -> str:
    """The path of a new folder in the place that the driver and all executors share."""
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{shared}/{kind}-{uuid4().hex}"
