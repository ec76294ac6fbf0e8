"""From raw documents to packed training windows.

``STAGES`` run in order. Each takes the session, the documents its predecessor kept and the
folder of tables, and returns documents with the same columns; the last returns the pieces of
training windows. ``run`` writes every stage's result to the session's shared work folder and
reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricevault.llm import importance, mixing, packing, queries, simhash, site_lines
from pricevault.session import fresh_location


def keep_target_like(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble the labelled clean text; junk and toxic text goes."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return importance.resample(docs, labels).select("row.*")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source."""
    cleaned = site_lines.drop_boilerplate(docs)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(F.when(F.col("dropped") > 0, row).otherwise(F.col("row")).alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each component of near-duplicates, the document with the smallest id.

    Rows are told apart by id and text: different texts under one id, or without an id, are
    judged each on its own. A row without an id stays only where no other has one.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    found = simhash.near_duplicates(keyed, "key", "row.text").select(F.col("id").alias("key"), "component").distinct()
    ids = keyed.select("key", F.col("row.doc_id").alias("id")).distinct()
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    first = found.join(ids, "key").groupBy("component").agg(F.min(order).alias("first")).select("first.key")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Nine tenths of the tokens, with languages and sources nearer to their target weights.

    No document is drawn twice, as that would bring back the copies that the stage before removed.
    """
    return mixing.mix(docs, queries.MIX_LEVELS, 0.9, queries.MIX_WEIGHTS, max_epochs=1.0).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training windows, with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_target_like),
    ("line dedup", drop_site_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        written = fresh_location(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
