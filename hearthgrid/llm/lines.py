"""Line deduplication: removal of boilerplate lines that many sites share.

A line's spread is the number of distinct sites it stands on. One aggregation by line
merges HyperLogLog sketches of the sites, so a line on millions of pages costs one
small sketch per task. Sketches are inexact, so lines whose estimate is near the
threshold have their sites counted exactly. A boilerplate line stays in one document,
the one with the smallest id among those that hold it, and goes from all others: no wording is lost from
the corpus.

All steps are DataFrame operations. Lines are shuffled as 128-bit hashes; texts move
once, to meet the numbers of the lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.text import computed_once, row_key

MIN_SITES = 5
#: 2^10 registers: a relative standard error of about 3 %.
SKETCH_BITS = 10
NEAR = 0.1
#: All characters that Unicode calls white space; a line is told apart without those at its ends.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """(key, doc_id, site, place, line): one row per line that isn't blank; `line` is a hash of it without outer white space."""
    rows = docs.select(row_key("doc_id", "text").alias("key"), F.col("doc_id").alias("doc_id"), F.col(site).alias("site"),
                       F.posexplode(F.split("text", "\n")).alias("place", "raw"))
    return (rows.withColumn("raw", F.btrim("raw", F.lit(BLANKS))).where(F.col("raw") != "")
            .select("key", "doc_id", "site", "place", row_key("raw").alias("line")))


def boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, keeper): the lines that stand on at least `min_sites` sites, and the smallest doc_id that has them."""
    margin = max(1.0, NEAR * min_sites)
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS)).alias("sketch"),
                                        F.min("doc_id").alias("keeper"))
              .select("line", "keeper", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites - margin).checkpoint())
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")).where(F.col("exact") >= min_sites))
    return (spread.where(F.col("sites") > min_sites + margin).select("line", "keeper")
            .unionByName(near.join(exact, "line").select("line", "keeper")))


def _without(text: Column, places: Column) -> Column:
    all_lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), places)
    return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Each row of `docs` (doc_id, text, the site column, any others) as `row`, with text, n_lines and n_removed.

    `text` is the text without the boilerplate lines that another document keeps; a null text
    stays null and has no lines. Lines of any length count, but blank ones always stay, as they part
    paragraphs. Sites that are null count for none. Rows that repeat a
    document get the same result each.
    """
    lines = _lines(docs, site)
    lost = (lines.join(boilerplate(lines, min_sites), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("key").agg(F.collect_set("place").alias("places")))
    keyed = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    text = F.col("row.text")
    return computed_once(keyed.join(lost, "key", "left"), "row",
                         text=F.when(F.col("places").isNull(), text).otherwise(_without(text, F.col("places"))),
                         n_lines=F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long"),
                         n_removed=F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long"))
