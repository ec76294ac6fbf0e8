"""The operators applied to whole tables, as functions of ``(spark, folder)``.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source, ...), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names, on every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import (importance, lsh_forest, main_text, mixing, order_minhash, packing, simhash, site_lines,
                            text_divergence, token_counts, url_rules)

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
CONTEXT_TOKENS = 2048
# The letters of a source's name tell its domain; no column holds one.
MIX_LEVELS = {"domain": "regexp_extract(source, '^[a-z]+', 0)", "lang": "lang", "source": "source"}
MIX_WEIGHTS = {"lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0}}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the component of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``URL_RULES`` on every page's url; a url that no rule fits is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's Order MinHash beside that of a half-replaced text and of the next document."""
    return order_minhash.edit_sensitivity(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in training windows, with a checksum of their token ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a corpus as large as the table, with ``MIX_WEIGHTS`` of languages
    and equal weights of sources; scarce sources are read up to four times."""
    drawn = mixing.mix(_table(spark, folder, "documents"), MIX_LEVELS, 1.0, MIX_WEIGHTS, max_epochs=4.0)
    return drawn.select("row.doc_id", "row.lang", "row.source", "epoch", "place", mixing.estimated_tokens(F.col("row.text")).alias("tokens"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    found = lsh_forest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are common on its source, and how many went."""
    cleaned = site_lines.drop_boilerplate(_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "row.source", "text", "dropped")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resampling towards the labelled clean text keeps, with their weights."""
    kept = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return kept.select("row.doc_id", "log_weight", "sampling_key")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, how far it lies from its language, and whether it is kept."""
    return text_divergence.judge_texts(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
