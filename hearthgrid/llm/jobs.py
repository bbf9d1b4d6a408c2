"""The corpus operators applied to the tables of a corpus folder; one function of (spark, folder) per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm import decontamination, embeddings, licences, lines, packing, quality, records, simhash, toxicity, vector_codes, warc
from hearthgrid.llm.language import identify
from hearthgrid.llm.text import held_out

#: Files in the folder of public vocabularies that TOKENIZER_DIR names.
TOKENIZER, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share: doc_id, text, n_lines, n_removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return lines.drop_boilerplate(docs).select("row.doc_id", "text", "n_lines", "n_removed")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, the items' digest and the verdict."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contained_items(docs, _table(spark, folder, "benchmark").select("item_id", "text"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold: doc_id, start, n_tokens, ids_crc32."""
    target = records.new_folder(spark)
    records.write(_table(spark, folder, "documents").select("doc_id", "text"), target, _tokenizer())
    return records.index(spark, target).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, learned from the documents that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), docs.where(~held_out()), os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def _scored(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that its quality is good, and whether it reaches 0.3."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _scored(quality.score(docs, _table(spark, folder, "labels")), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic, and whether it reaches 0.5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _scored(toxicity.score(docs, _table(spark, folder, "labels")), 0.5)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places and labels of the phrases that mark a licence, all labels found, the licences that only begin in it, and the share of licence wording."""
    found = licences.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.filter("places", lambda p: p["template"] < len(licences.PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(phrases, lambda p: p["start"])
    return found.select("row.doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.filter("places", lambda p: ~p["opening"])).alias("labels"),
                        labels(F.filter("places", lambda p: p["opening"])).alias("openings"),
                        licences.coverage().alias("score"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its links of high cosine similarity, the smallest id they reach, and whether the vector stays."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as web archives and returns what their records hold; the pages carry no capture time of their own."""
    target = records.new_folder(spark, "archive")
    warc.write(_table(spark, folder, "pages").select("page_id", "url", "html"), target, date="1970-01-01T00:00:00Z")
    return warc.read(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable vector: its code, the error of that code and of all codes of its label, and the codebooks' digest."""
    found = vector_codes.compress(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
