"""The operators with production parameters over the tables of one folder; each takes (spark, folder), or the table itself."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (
    balanced_shards,
    benchmark_overlap,
    byte_pairs,
    chat_format,
    credential_links,
    hard_negatives,
    language_gru,
    pivot_search,
    repetition,
    url_policy,
    warc_bundles,
)
from deskpulse.llm import collocations as phrases
from deskpulse.llm import near_duplicates as duplicates
from deskpulse.llm.storage import small_batches
from deskpulse.session import scratch_path

URL_RULES = (
    url_policy.Rule("block", "net", "/"),
    url_policy.Rule("allow", "example.net", "/en/"),
    url_policy.Rule("block", "example.com", "/de/"),
    url_policy.Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives, as it reads from there: equal payloads are stored once."""
    archive = scratch_path(spark, "archive")
    # The pages tell no time of their crawl.
    index = warc_bundles.write_archive(_table(spark, folder, "pages"), archive, date="1970-01-01T00:00:00Z")
    records = warc_bundles.read_archive(index, archive)
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them, so that the rest measures accuracy."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_gru.learn_languages(documents.where(~held_out))
    found = language_gru.language_of(F.col("text"), spark.sparkContext.broadcast(model))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of the certain kinds, a digest of their spans, and all spans."""
    found = credential_links.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = ("assign", "access", "hex")
    counts = [count(kind) for kind in certain]
    base = F.filter("secrets", lambda s: s["kind"].isin(*certain))
    digest = F.sha2(listed(base).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL policy allows, aliases included."""
    pages = _table(spark, folder, "pages")
    return url_policy.judge_urls(pages, url_policy.alias_links(pages), URL_RULES)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = byte_pairs.shared_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (
        _table(spark, folder, "documents")
        .select("doc_id", byte_pairs.encode_and_decode(F.col("text"), vocabulary).alias("made"))
        .select("doc_id", "made.*")
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        )
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_benchmark_text(documents, _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "passages").select(
        "doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return duplicates.near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, as digests of what is read back from the output."""
    formatted = chat_format.format_conversations(conversations.select("conv_id", "turn", "role", "text"))
    turns, under = chat_format.turns_of(F.col("formatted")), chat_format.loss_text(F.col("formatted"), F.col("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), under.alias("under")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("under").cast("long").alias("loss_chars"),
        F.sha2(F.col("under").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts, copies of a text together."""
    text = F.col("text").cast("binary")
    documents = _table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("").cast("binary"))).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"),
    )
    placed = balanced_shards.balanced_shards(documents, F.col("digest"), shards=24)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown)


def _fixed_point(embedding: Column, scale: int) -> Column:
    """The components as integers; null where one is missing or not finite."""
    finite = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every 20th embedding with all others, in fixed point."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    rows = rows.select("vec_id", _fixed_point(F.col("embedding"), 64).alias("vector"))
    return pivot_search.top_products(rows, rows.where("vec_id % 20 = 0"), k=20)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language among those that occur at least 100 times."""
    found = phrases.collocations(_table(spark, folder, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three hard negatives for each of the five positives of every 50th embedding.

    Every seventh label is moved on by one, so that close rows of other labels exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(
        "vec_id", moved.alias("label"), _fixed_point(F.col("embedding"), 256).alias("vector")
    )
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long enough and repeat little, with the counts that tell."""
    measures = _table(spark, folder, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("found"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("found.n_words") < 50) | (100 * F.col("found.n_repeat_words") > 50 * F.col("found.n_words"))
    kept = ~failed & repetition.repeats_little(F.col("found"))
    return measures.select("doc_id", *[f"found.{c}" for c in counts], failed.alias("base_failed"), kept.alias("kept"))
