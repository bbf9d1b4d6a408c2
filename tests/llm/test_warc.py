"""Web archives: round trips, references between equal payloads, and files that don't depend on the run."""

import gzip
import hashlib
from pathlib import Path

import pytest

from hearthgrid.llm import warc

DATE = "2026-01-01T00:00:00Z"
LONG, OTHER = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 80, "x" * 999
# Made-up pages: equal long payloads, equal short ones, nulls, a url that would break a header, a repeated row and a long text.
PAGES = [(5, "http://a.test/ö b\r\nWARC-Type: x", LONG, 1), (9, "http://b.test", LONG, 1), (7, None, LONG, None), (1, "u", OTHER, 1), (2, "u", OTHER, 1),
         (3, "u", None, 1), (4, "u", "", 1), (None, "u", LONG, 1), (9, "http://b.test", LONG, 1), (-6, "u", "z" * 3_000_000, 1)]
PAGES += [(k, f"http://c.test/{k}", f"page {k} " * (k % 50), 1) for k in range(100, 400)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, file int")


def files(folder):
    return {f.name: f.read_bytes() for f in Path(folder).glob("*.warc.gz")}


def test_pages_round_trip_with_one_copy_of_each_long_payload(spark, pages, scratch):
    warc.write(pages, f"{scratch}/a", DATE, file_bytes=4_000, shard_bytes=200_000)
    rows = warc.read(spark, f"{scratch}/a", payloads=True).collect()
    largest = {}
    for page_id, _, html, _ in PAGES:
        if page_id is not None and len((html or "").encode()) >= 1_000:
            largest[html] = max(page_id, largest.get(html, page_id))
    want = []
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        source = None if page_id is None or largest.get(html, page_id) == page_id else largest[html]
        want.append((str(page_id), len(data), hashlib.sha1(data).hexdigest(), "revisit" if source else "response", source, None if source else data))
    found = [(str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
              r["payload"] if r["payload"] is None else bytes(r["payload"])) for r in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r["page_id"]: r["url"] for r in rows}[5] == "http://a.test/%C3%B6%20b%0D%0AWARC-Type:%20x"
    made = files(f"{scratch}/a")
    assert len(made) > 5 and sum(len(data) > 4_000 for data in made.values()) <= 1  # only the long page needs more
    manifest = spark.read.parquet(f"{scratch}/a/manifest").collect()
    assert {r["file"]: r["sha1"] for r in manifest} == {name: hashlib.sha1(data).hexdigest() for name, data in made.items()}
    ids = [r["page_id"] for r in sorted(rows, key=lambda r: r["file"]) if r["page_id"] is not None]
    assert [r for r in ids if r >= 100] == sorted(r for r in ids if r >= 100)

    warc.write(pages.repartition(5), f"{scratch}/b", DATE, file_bytes=4_000, shard_bytes=200_000)
    assert files(f"{scratch}/b") == made


def test_damage_is_found(scratch):
    data = warc.record(1, "u", b"some text", None, DATE)
    for at in (3, data.index(b"some")):
        broken = bytearray(data)
        broken[at] ^= 1
        path = Path(scratch) / f"{at}.gz"
        path.write_bytes(gzip.compress(bytes(broken)))
        with gzip.open(path) as stream, pytest.raises(ValueError):
            list(warc.records(stream))


def test_empty_table_gives_an_archive_without_files(spark, pages, scratch):
    warc.write(pages.limit(0), f"{scratch}/e", DATE)
    assert warc.read(spark, f"{scratch}/e").count() == 0
