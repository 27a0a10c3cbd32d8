"""From raw documents to training tokens, in stages that are each written to Parquet.

A stage takes (spark, docs, folder) and returns the documents that go on, with
their columns; folder holds the tables that it needs besides. The last one
returns tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import benchmark_overlap, byte_pairs, credential_links, language_gru
from deskpulse.llm.coarse_filter import CoarseFilter
from deskpulse.llm.near_duplicates import near_duplicates
from deskpulse.llm.storage import small_batches, stored


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The documents (column row) with a new text and its length."""
    new = F.col(text)
    columns = [new.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.select("row.*").columns]
    changed = docs.select(*columns)
    if "n_chars" not in changed.columns:
        return changed
    kind = changed.schema["n_chars"].dataType
    return changed.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text")).otherwise(F.col("n_chars")).cast(kind))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; those without text or letters go.

    Without any labelled text no language can be learnt, and all texts with a letter go on.
    """
    small_batches(spark)
    learnt = language_gru.learn_languages(docs)
    if not learnt["languages"]:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    model = spark.sparkContext.broadcast(learnt)
    found = docs.select(F.struct("*").alias("row"), language_gru.language_of(F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang") != language_gru.UNKNOWN).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id; one without an id only if none has one."""
    small_batches(spark)
    # Ids may repeat or be missing, so rows are told apart by a number of their own.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    texts = rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    found = near_duplicates(texts, words=5, percent=80).select(F.col("doc_id").alias("number"), "component_id")
    ids = rows.select("number", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"]
    found = stored(found.join(ids, "number"), "found")
    kept = found.groupBy("component_id").agg(first.alias("number")).select("number")
    copies = stored(found.select("number").join(kept, "number", "left_anti"), "copies")
    # Whole documents are shuffled only if they may be copies.
    among = CoarseFilter(copies, "number")
    return among.unlikely(rows).unionByName(among.likely(rows).join(copies, "number", "left_anti").select(*rows.columns)).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; those that held nothing else go.

    Null and empty texts stay as they are, and so do all texts if the benchmark is empty.
    """
    small_batches(spark)
    rows = docs.select("text", F.struct("*").alias("row"))
    # Passages are found and removed in one pass, so that a task needs one Python worker, not two.
    found = benchmark_overlap.find_benchmark_text(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), coverage=100)
    found = found.select("row", "passages.spans", F.col("passages.rest").alias("rest"))
    return _with_text(found.where((F.size("spans") == 0) | F.col("rest").isNotNull()), "rest")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    # The text is kept in the row only, as all that is kept is written to disk.
    found = credential_links.find_secrets(docs.select("text", F.struct("*").alias("row")), keep=["row"])
    return _with_text(found.withColumn("cut", credential_links.redact(F.col("row.text"), F.col("secrets"))), "cut")


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers) and whether they decode to its text."""
    small_batches(spark)
    vocabulary = byte_pairs.shared_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made = byte_pairs.encode_and_decode(F.col("text"), vocabulary)
    tokens = docs.select("doc_id", "lang", "source", "text", made.alias("made")).select("*", "made.*")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    count = (F.octet_length("ids") / 4).cast("long")
    return tokens.select("doc_id", "lang", "source", count.alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_copies),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
