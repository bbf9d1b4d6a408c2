"""Benchmark decontamination: which documents contain passages of evaluation items.

An item is cut into windows of consecutive words. A document holds an item's window
if the same words stand in it one after the other. Since a window must be contained
whole, its prefix in the order of rarity is a single word: the one that the corpus
uses least. Only places of these words are joined; the word's offset in the window
then fixes where the window would start, places too near the document's edges fall
out, and the window's words are compared with the document's.

All steps are DataFrame operations. The work is three passes over the texts: one
counts how often the corpus uses the items' words, one finds candidate places, one
compares. Windows that several items share are searched for once; the items are attached
to what was found. Hashes of prefix words are broadcast up to `BROADCAST_WORDS` of them, windows
and item ids up to `BROADCAST_BYTES`; larger ones are joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.text import broadcast_below, computed_once, row_key, words

WINDOW = 13
#: Hashes of this many words take some 32 MB on each executor.
BROADCAST_WORDS = 2_000_000
BROADCAST_BYTES = 64 << 20


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(window, items): each distinct window with the ids, as sorted text, of the items that hold it."""
    w = items.select(F.struct(F.col("item_id").cast("string").alias("item_id")).alias("item"), words("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    cut = w.select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, window))).alias("window"))
    return cut.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))


def _prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(owners, window, hash, offset): each window with its rarest word's hash and offset."""
    cut = windows.select("owners", "window", F.posexplode("window").alias("offset", "word")).withColumn("hash", F.xxhash64("word")).checkpoint()
    known = cut.select("hash").distinct().checkpoint()
    used = (docs.select(F.explode(words("text")).alias("word")).select(F.xxhash64("word").alias("hash"))
            .join(broadcast_below(known, BROADCAST_WORDS), "hash").groupBy("hash").agg(F.count(F.lit(1)).alias("uses")))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "hash", "offset")).alias("rarest")
    return (cut.join(used, "hash", "left").groupBy("owners", "window").agg(rarest)
            .where(F.col("rarest.uses") > 0)
            .select("owners", "window", "rarest.hash", "rarest.offset").checkpoint())


def _small(df: DataFrame, texts: Column) -> DataFrame:
    """Marks a stored table for broadcast if its rows, which hold these texts, take at most `BROADCAST_BYTES`."""
    size = F.octet_length(F.array_join(texts, "")) + 40 * F.size(texts) + 100
    return F.broadcast(df) if (df.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else df


def _covered(places: Column) -> Column:
    """Words inside any of the places (start, end), which may overlap."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, p: F.struct((a["n"] + F.greatest(p["end"] - F.greatest(a["end"], p["start"]), F.lit(0))).alias("n"),
                                 F.greatest(a["end"], p["end"]).alias("end"))
    return F.aggregate(F.array_sort(F.array_distinct(places)), zero, step)["n"]


def contained_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of `docs` (doc_id, text, any others) as `row`, with n_words, n_hit and items.

    n_words counts the document's words, n_hit those inside any occurrence of an
    item's window, and items lists the ids of the items with occurring windows, sorted as text.
    An item shorter than a window is one window; an item or document without words (null,
    empty, punctuation only) matches nothing. Repeated rows each get their result.
    """
    windows = item_windows(items, window).withColumn("owners", row_key("items")).checkpoint()
    owners = windows.groupBy("owners").agg(F.first("items").alias("items")).checkpoint()
    prefixes = _prefixes(docs, windows)
    keyed = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    places = (keyed.select("key", F.posexplode(words("row.text")).alias("place", "word"))
              .select("key", "place", F.xxhash64("word").alias("hash"))
              .join(broadcast_below(prefixes.select("hash").distinct().checkpoint(), BROADCAST_WORDS), "hash"))
    start = F.col("place") - F.col("offset")
    candidates = (places.join(_small(prefixes, F.col("window")), "hash").where(start >= 0)
                  .groupBy("key", "owners").agg(F.collect_set(F.struct(start.alias("start"), "window")).alias("places"))
                  .join(_small(owners, F.col("items.item_id")), "owners")
                  .groupBy("key").agg(F.collect_list(F.struct("items", "places")).alias("candidates")))
    occurs = lambda c: ((c["start"] + F.size(c["window"]) <= F.size("w"))
                        & (F.slice("w", c["start"] + 1, F.size(c["window"])) == c["window"]))
    place = lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end"))
    found = F.transform("candidates", lambda g: F.struct(g["items"].alias("items"), F.transform(F.filter(g["places"], occurs), place).alias("places")))
    found = F.filter(found, lambda g: F.size(g["places"]) > 0)
    return (keyed.join(candidates, "key", "left")
            .select("row", words("row.text").alias("w"), "candidates")
            .select("row", F.size("w").cast("long").alias("n_words"), F.coalesce(found, F.array()).alias("found"))
            .transform(lambda df: computed_once(df, "row", n_words=F.col("n_words"),
                                                n_hit=F.coalesce(_covered(F.flatten("found.places")), F.lit(0)).cast("long"),
                                                items=F.array_sort(F.array_distinct(F.flatten("found.items")["item_id"])))))


def contaminated(n_words: str = "n_words", n_hit: str = "n_hit") -> Column:
    """A document is contaminated if at least a twentieth of its words, and one at least, lies in items' windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
