"""Preparation of a training corpus, from raw documents to packed token sequences.

The stages run one after the other, each on all that the one before it kept, and hand over
the columns of the documents table (doc_id, text, lang, source, n_chars). Every stage's
result is written as Parquet before the next one reads it, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm import decontamination, language, lines, packing, simhash
from hearthgrid.llm.jobs import PIECES, TOKENIZER
from hearthgrid.llm.text import held_out


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; null texts and texts without a letter go."""
    known = docs.where(~held_out()).select("text", "lang")
    found = language.identify(docs, known, os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; those of which nothing remains go, since another document keeps their text."""
    found = lines.drop_boilerplate(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without substantial passages of the benchmark's items."""
    found = decontamination.contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~decontamination.contaminated()).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, dealt to training sequences of one length; one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", keep_identified),
    ("lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of `sf_dir` and returns the last one's rows.

    Stages are written below spark.checkpoint.dir, a folder that the driver and all executors share.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
