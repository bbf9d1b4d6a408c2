"""Decontamination, line and SimHash deduplication and licence scans against brute-force versions."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from hearthgrid.llm import decontamination, licences, lines, simhash

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def frame(spark, rows, schema="doc_id long, text string, source string"):
    return spark.createDataFrame(rows, schema).withColumn("row", F.lit("clash")).withColumn("key", F.lit(1))


def test_contained_windows_equal_brute_force(spark):
    docs = [(1, SONG.upper()), (2, "x, " + SONG + " y " + SONG), (3, SONG.replace("seven", "7")), (4, None), (5, ""), (6, "Short ITEM here; short item"),
            (7, "É é straße"), (7, "É é straße"), (None, SONG), (8, "w " * 5000 + SONG), (9, "!!")]
    items = [(1, SONG), (10, "short item"), (2, "é"), (3, None), (4, "..."), (5, SONG), (6, " ".join(SONG.split()[:13]))]
    found = decontamination.contained_items(frame(spark, [(*d, "s") for d in docs]), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r["row"]["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect()), key=str)
    want = []
    for doc, text in docs:
        words, hit, names = WORD.findall(lower(text)), set(), set()
        for item, other in items:
            w = WORD.findall(lower(other))
            for window in [w[k:k + 13] for k in range(max(1, len(w) - 12))] if w else []:
                for k in range(len(words)):
                    if words[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        names.add(str(item))
        want.append((doc, len(words), len(hit), sorted(names)))
    assert got == sorted(want, key=str)


def test_windows_that_items_share_are_searched_once(spark):
    # 300 made-up items with one opening and endings of their own
    items = spark.createDataFrame([(k, f"{SONG} ending{k}") for k in range(300)], "item_id long, text string")
    windows = decontamination.item_windows(items, 13)
    assert windows.count() == 3 + 300 and windows.where("size(items) = 300").count() == 3
    row = decontamination.contained_items(frame(spark, [(1, SONG, "s")]), items).first()
    assert (row["n_hit"], row["items"]) == (15, sorted(map(str, range(300))))


def test_decontamination_of_empty_tables(spark):
    docs, items = frame(spark, [(1, SONG, "s")]), spark.createDataFrame([(1, SONG)], "item_id long, text string")
    assert decontamination.contained_items(docs.limit(0), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).select("n_words", "n_hit").collect() == [(15, 0)]


def test_shared_lines_stay_in_one_document(spark):
    shared, rare = "All of our pages end with this line.", "Only a few pages have this other line."
    rows = [(k, f"Text of page {k}, which is its own.\n {shared}\nok" + (f"\n{rare}" if k < 4 else ""), f"site{k}") for k in range(1, 9)]
    rows += [(20, shared, "site1"), (21, None, "site2"), (22, "", None), (23, f"{shared}\n\n{shared}", None), (20, shared, "site1")]
    got = {r["row"]["doc_id"]: r for r in lines.drop_boilerplate(frame(spark, rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[1]["n_removed"] == 0
    for k in range(2, 9):
        assert got[k]["text"] == rows[k - 1][1].replace(f"\n {shared}\nok", "")
    assert (got[20]["text"], got[21]["text"], got[22]["text"], got[23]["text"]) == ("", None, "", "")
    assert [got[k]["n_lines"] for k in (1, 20, 21, 23)] == [4, 1, 0, 3]
    assert lines.drop_boilerplate(frame(spark, rows).limit(0)).count() == 0


def test_short_lines_go_and_blank_lines_stay(spark):
    rows = [(k, f"Page {k}.\n\nMenu\n\t\n\u00a0\r\nLog in\r", f"site{k}") for k in range(5)]
    got = {r["row"]["doc_id"]: r for r in lines.drop_boilerplate(frame(spark, rows)).collect()}
    assert got[0]["text"] == rows[0][1]
    assert [(got[k]["text"], got[k]["n_removed"]) for k in range(1, 5)] == [(f"Page {k}.\n\n\t\n\u00a0\r", 2) for k in range(1, 5)]


def test_white_space_around_a_line_makes_no_other_line(spark):
    ends = ["", "\r", "\t", " \u00a0", "\u3000\t", "\x0b"]
    rows = [(k, f"Text {k}\n{end}Sign up for news{end}\nEnd {k}", f"site{k}") for k, end in enumerate(ends)]
    got = {r["row"]["doc_id"]: r["text"] for r in lines.drop_boilerplate(frame(spark, rows)).collect()}
    assert got == {0: rows[0][1], **{k: f"Text {k}\nEnd {k}" for k in range(1, 6)}}


@pytest.mark.parametrize("sites,removed", [(4, 0), (5, 1), (6, 1), (7, 1), (40, 1)])
def test_threshold_of_sites_is_exact(spark, sites, removed):
    rows = [(k, "A line that several sites have in common.", f"site{k % sites}") for k in range(2 * sites)]
    got = lines.drop_boilerplate(frame(spark, rows)).agg(F.sum("n_removed")).first()[0]
    assert got == removed * (2 * sites - 1)


def brute_simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard_size", [2048, 2])
def test_simhash_groups_equal_brute_force(spark, shard_size, monkeypatch):
    monkeypatch.setattr(simhash.near_links, "__defaults__", (3, shard_size))
    base = " ".join(f"w{k * k % 997}" for k in range(400))
    texts = [base, base.upper(), base + " end", base.replace("w4 ", "v4 ", 1), "Ärger", "ärger", "a b", "A  b", None, "", " \n", "other words entirely here"]
    rows = [(10 + k, t, "s") for k, t in enumerate(texts)] + [(None, "a b", "s"), (None, "no id at all", "s")]
    prints = [brute_simhash(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    want = []
    for k, (doc, _, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        want.append((doc, prints[k], min(ids, default=None)))
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert sorted([(r["doc_id"], r["print"] % 2**64, r["component_id"]) for r in got], key=str) == sorted(want, key=str)


def test_near_fingerprints_share_bits():
    rng = random.Random(3)
    masks = simhash._masks(3)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ sum({1 << rng.randrange(64) for _ in range(3)})
        assert any(a & m % 2**64 == b & m % 2**64 for m in masks)
    assert all(30 <= (m % 2**64).bit_count() <= 34 for m in masks)


def test_one_near_duplicate_stays(spark):
    rows = [(3, "a b c d", "s"), (1, "A B c d", "s"), (1, "A B c d", "s"), (2, None, "s"), (4, "", "s"), (None, "something else", "s")]
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "row", "key"]
    assert sorted([(r["doc_id"], r["text"]) for r in kept.collect()], key=str) == [(1, "A B c d"), (2, None), (None, "something else")]
    assert simhash.drop_near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_bk_forest_links_what_is_near():
    assert simhash.forest([0, 0b111, 0b1111111, 1 << 63], 3) == [0, 0, 2, 0]


@pytest.mark.parametrize("template,text,end", [
    ("a [b] c", "a b c", 3), ("a [b] c", "a c", 2), ("a [b] c", "a x c", None), ("a <2> c", "a c c", 3), ("a <2> c", "a x y c", 4),
    ("a <2> c", "a x y z c", None), ("[x] a [b [c]]", "a b c d", 3), ("[x] a", "x a", 2), ("a b", "a", None),
    ("a (b|c d) e", "a b e", 3), ("a (b|c d) e", "a c d e", 4), ("a (b|c d) e", "a e", None), ("a (b|c d) e", "a b d e", None)])
def test_templates(template, text, end):
    assert licences.Automaton(template).end(text.encode().split(), 0) == end


def test_licence_places(spark):
    rows = [(1, "Released UNDER the MIT-License. Under the mit license!", "s"), (2, None, "s"), (3, "", "s"), (4, "under the mit\nlicenses", "s"),
            (5, "MIT License\n\nCopyright (c) 2020 Some Body\n\nPermission is hereby granted, free of charge, to anyone", "s")]
    got = {r["row"]["doc_id"]: r for r in licences.scan(frame(spark, rows)).withColumn("score", licences.coverage()).collect()}
    assert [(p["label"], p["start"], p["end"]) for p in got[1]["places"]] == [("mit", 1, 5), ("mit", 5, 9)]
    assert got[1]["score"] == 8 / 9 and [got[k]["score"] for k in (2, 3, 4)] == [0, 0, 0]
    assert [(p["label"], p["start"]) for p in got[5]["places"]] == [("mit", 0)]


def test_openings_equal_brute_force():
    rng = random.Random(4)
    for _ in range(500):
        places = sorted(((rng.randrange(4), a := rng.randrange(30), a + rng.randint(1, 9)) for _ in range(8)), key=lambda p: p[1])
        labels = ["mit", "isc", "mit", "isc"]
        want = [t >= 2 and not any(u < 2 and labels[u] == labels[t] and a < end and start < b for u, start, end in places) for t, a, b in places]
        assert licences._only_openings(places, labels, 2) == want


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_changed_licences_count_as_openings(spark):
    json = MIT.replace("\n\nTHE", "\n\nThe Software shall be used for Good, not Evil.\n\nTHE")
    texts = [MIT, "The MIT License\n\nCopyright (c) 2020 Some Body\n\n" + MIT, json, MIT.replace("substantial", "small"), json + MIT]
    got = {r["row"]["doc_id"]: r["places"] for r in licences.scan(frame(spark, [(k, t, "s") for k, t in enumerate(texts)])).collect()}
    assert [sorted({(p["label"], p["opening"]) for p in got[k]}) for k in range(5)] == [
        [("mit", False)], [("mit", False)], [("mit", True)], [("mit", True)], [("mit", False), ("mit", True)]]
