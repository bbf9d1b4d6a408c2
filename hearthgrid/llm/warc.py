"""Web archives: pages written as WARC files that come out the same on every run, and read back.

1. Pages are sorted by id over shards. The borders come from the ids with the smallest hashes, so they depend on the
   table alone and not on how Spark deals its rows.
2. Each shard writes files in turn and starts a new one when the compressed size is reached. Every record is a gzip
   member of its own, with headers and digests made anew from the page.
3. A file gets its name when it is complete. A task that runs again writes the same files under the same names.
4. A manifest table, written last, names the files of the archive. Whatever an interrupted run left behind isn't in it.

Equal payloads are stored once: the page with the largest id holds them, the others are revisit records that refer to it.
Which page that is travels to the shards as small rows of its own, so payloads are shuffled once.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES, SHARD_BYTES = 1 << 30, 1 << 28
#: Smaller payloads are stored with every page that has them.
MIN_REVISIT = 1_000
BORDER_SAMPLE = 50_000
#: Payloads with more than this share of all pages are few, so they are broadcast.
HOT_SHARE = 1 / 1_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SIGNS = "%:/?#[]@!$&'()*+,;=~"
MANIFEST = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())])


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit has the headers of the HTTP response without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
               "WARC-Target-URI": _name(page_id)[1:-1] if url is None else quote(url, safe=_URL_SIGNS), "WARC-Payload-Digest": _digest(payload)}
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(refers_to)}
    headers |= {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an uncompressed stream; raises ValueError if one is damaged."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"no record where one should start: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or headers["WARC-Block-Digest"] != _digest(block):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


class _Archive:
    """The files of one shard, each complete before it gets its name."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.root, self.shard, self.file_bytes, self.made, self.out = root.rstrip("/"), shard, file_bytes, 0, None

    def add(self, data: bytes) -> Iterator[tuple[str, int, int, str]]:
        if self.out and self.size + len(data) > self.file_bytes:
            yield self.close()
        if not self.out:
            self.temporary = f"{self.root}/unfinished-{uuid4().hex}"
            self.out, self.size, self.count, self.sha = self.files.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha1()
        self.out.write(data)
        self.sha.update(data)
        self.size, self.count = self.size + len(data), self.count + 1

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        name = f"pages-{self.shard:06d}-{self.made:04d}.warc.gz"
        try:
            self.files.move(self.temporary, f"{self.root}/{name}")
        except OSError:  # some stores don't replace the equal file of an earlier attempt
            if self.files.get_file_info(f"{self.root}/{name}").size != self.size:
                raise
        self.made, self.out = self.made + 1, None
        return name, self.count, self.size, self.sha.hexdigest()


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload a page with a larger id has too."""
    rows = (pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= MIN_REVISIT))
            .select("page_id", F.unhex(F.sha2("html", 256)).alias("payload")).checkpoint())
    shared = rows.groupBy("payload").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).checkpoint()
    hot = F.broadcast(shared.where(F.col("n") > HOT_SHARE * rows.count()).drop("n"))  # no more than 1 / HOT_SHARE rows
    other = rows.join(hot, "payload", "left_anti").join(shared.drop("n"), "payload")
    found = rows.join(hot, "payload").unionByName(other)
    return found.where(F.col("page_id") < F.col("refers_to")).select("page_id", "refers_to").distinct()


def _borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The largest page_id of every shard but the last."""
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    ids = pages.select("page_id").where(F.col("page_id").isNotNull()).orderBy(F.xxhash64("page_id"), "page_id").limit(BORDER_SAMPLE).toPandas()["page_id"]
    ids = np.unique(ids.to_numpy(np.int64))
    shards = min(-(-size // shard_bytes), len(ids))
    return ids[np.arange(1, shards) * len(ids) // max(shards, 1)]


def write(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> None:
    """Writes `pages` (page_id, url, html) as WARC files in a new folder that all executors reach, with its manifest.

    `date` is the capture time that the records state. A null html is an empty payload, a null url gives way to the page's own
    name, and pages without an id come first and hold their payload. Repeated rows are written each. An empty table gives an
    archive without files. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    borders = _borders(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(borders, ids.fillna(0).to_numpy(np.int64))), dtype="int32")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, known, done = None, (None, None), []
        for batch in batches:
            for part, page_id, refers_to, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if refers_to is not None:  # stands before its page
                    known = page_id, refers_to
                    continue
                if archive is None or archive.shard != part:
                    done += [archive.close()] if archive else []
                    archive = _Archive(folder, part, file_bytes)
                source = known[1] if page_id is not None and known[0] == page_id else None
                done += archive.add(gzip.compress(record(page_id, url, html.encode(), source, date), 6, mtime=0))
        done += [archive.close()] if archive else []
        yield pa.RecordBatch.from_pylist([dict(zip(MANIFEST.names, f, strict=True)) for f in done], MANIFEST)

    links = revisits(pages).select("page_id", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = links.unionByName(pages.withColumn("refers_to", F.lit(None).cast("long"))).select(shard("page_id").alias("shard"), "page_id", "refers_to", "url", "html")
    order = ["shard", F.asc_nulls_first("page_id"), F.desc_nulls_last("refers_to"), "url", "html"]
    location, root = fs.FileSystem.from_uri(folder)
    location.create_dir(root)
    (rows.repartitionById(len(borders) + 1, F.col("shard")).sortWithinPartitions(*order)
     .mapInArrow(save, "file string, records long, bytes long, sha1 string").write.parquet(f"{folder}/manifest"))


def read(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest (hexadecimal SHA-1), file and, if asked for, payload of every record.

    Digests are checked; a damaged record fails the read. The payload of a revisit is null.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (f for batch in batches for f in batch["file"]):
            files, root = fs.FileSystem.from_uri(folder)
            rows, held = [], 0
            with files.open_input_stream(f"{root.rstrip('/')}/{file}", compression=None) as raw, gzip.open(io.BufferedReader(raw)) as stream:
                for headers, block in records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    own = headers["WARC-Type"] == "response"
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    if own and (headers["WARC-Payload-Digest"] != _digest(payload) or size != len(payload)):
                        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
                    digest = b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], page(headers.get("WARC-Refers-To")),
                                 size, digest, file, *([payload if own else None] if payloads else [])))
                    held += len(block) if payloads else 100
                    if held > 1 << 24:
                        yield _frame(rows, names)
                        rows, held = [], 0
            yield _frame(rows, names)

    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, file string"
              + ", payload binary" * payloads)
    names = [c.split()[0] for c in schema.split(", ")]
    return manifest.repartition(max(1, manifest.count())).mapInPandas(scan, schema)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
