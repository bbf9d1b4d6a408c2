"""Encoding, token files and packing against the tokenizers library and exact round trips."""

import os
import zlib
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthgrid.llm import packing, records
from hearthgrid.llm.differencing import partition
from hearthgrid.llm.tokens import ID_TYPE, Encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", " ", "  two  blanks ", "a\n\n b \n c", "Don't stop\t now", "tab \tafter blank", "<|endoftext|> is text", "Größe ñandú 東京 12 3.5",
         " no-break   blanks line", "\x1c odd \x85 marks \x00", "word " * 3000, "x" * 5000, " lead", "trail ", "\r\n windows\r\n"]
ROWS = [(k, t) for k, t in enumerate(TEXTS)] + [(99, None), (None, "no id"), (3, TEXTS[3]), (3, TEXTS[3])]


def reference(texts):
    t = Tokenizer.from_file(PATH)
    t.encode_special_tokens = True
    return [np.array(e.ids, ID_TYPE).tobytes() for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_encoder_equals_the_library():
    encode = Encoder(PATH)
    assert encode(TEXTS) == reference(TEXTS)
    assert encode(TEXTS[::-1]) == reference(TEXTS[::-1])  # with words kept from before


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("row", F.lit("clash"))


def test_token_files_round_trip(spark, docs, scratch):
    records.write(docs, f"{scratch}/t", PATH, file_bytes=200)
    index = records.index(spark, f"{scratch}/t")
    ends = index.groupBy("file").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    assert len(ends) > 4 and all(r["bytes"] <= 200 or r["n"] == 1 for r in ends)
    rows = sorted(index.collect(), key=lambda r: r["start"])
    want = dict(zip([r[0] for r in ROWS], reference([r[1] for r in ROWS]), strict=True))
    end = b"\0" * 4
    assert [r["doc_id"] for r in rows] == sorted((r[0] for r in ROWS), key=lambda d: (d is not None, d or 0))
    start = 0
    for r in rows:
        ids = want[r["doc_id"]] + end
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r["n_tokens"]
    some = records.read(spark, f"{scratch}/t", index.where("doc_id in (4, 10)")).collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in some} == {d: want[d] + end for d in (4, 10)}


def test_damaged_records_are_found():
    data = bytearray(records.frame(5, b"\1\0\0\0\2\0\0\0", 2))
    assert records.parse(BytesIO(data)) == (5, b"\1\0\0\0\2\0\0\0", len(data))
    for at in range(len(data)):
        data[at] ^= 4
        with pytest.raises(ValueError):
            records.parse(BytesIO(data))
        data[at] ^= 4


def test_empty_table_gives_no_records(spark, docs, scratch):
    records.write(docs.limit(0), f"{scratch}/e", PATH)
    assert records.index(spark, f"{scratch}/e").count() == 0
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_packing_covers_every_id_without_padding(docs):
    rows = packing.pack(docs.coalesce(1), PATH, length=256).collect()
    want = dict(zip([r[0] for r in ROWS], reference([r[1] for r in ROWS]), strict=True))
    places, sequences = {}, {}
    for r in rows:
        places.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] and r["doc_tokens"] == len(want[r["doc_id"]]) // 4 + 1
    for doc, found in places.items():
        if doc == 3:  # three equal rows, cut at different places
            assert sum(len(ids) for _, ids in found) == 3 * len(want[doc] + b"\0" * 4)
        else:
            assert b"".join(ids for _, ids in sorted(found)) == want[doc] + b"\0" * 4
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_differencing_balances_better_than_dealing_in_turn():
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 1000, 300)]
    parts = partition(sizes, 20)
    assert sorted(i for p in parts for i in p) == list(range(300))
    sums = [sum(sizes[i] for i in p) for p in parts]
    dealt = [sum(sizes[k::20]) for k in range(20)]
    assert max(sums) - min(sums) < (max(dealt) - min(dealt)) / 20
    assert partition([], 2) == [[], []]
    assert sorted(sorted(p) for p in partition([8, 7, 6, 5, 4], 2)) == [[0, 2], [1, 3, 4]]  # sums 14 and 16, as the method gives
